import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lineloom.llm.repeats import MAX_BUCKET, bytes_outside_spans, remove_repeats
from tests.llm.corpus import ODD_TEXTS, collect_sorted_by_id, documents


def brute_force_deduplicate(texts, min_length, min_words):
    def get_word_windows(data):
        words = list(re.finditer(rb"\S+", data))
        ngrams = (words[i : i + min_words] for i in range(len(words) - min_words + 1))
        return [
            (tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
            for ngram in ngrams
        ]

    def get_byte_windows(data):
        return [
            (data[i : i + min_length], i, i + min_length)
            for i in range(len(data) - min_length + 1)
        ]

    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in encoded for window, _, _ in get_byte_windows(data)
    )
    counts.update(
        window
        for data in encoded
        for window in {window for window, _, _ in get_word_windows(data)}
    )
    for data in encoded:
        windows = get_byte_windows(data) + get_word_windows(data)
        removed_offsets = {
            i
            for window, start, end in windows
            if counts[window] > 1
            for i in range(start, end)
        }
        shared_spans = [
            (start, end)
            for window, start, end in get_word_windows(data)
            if counts[window] > 1
        ]
        starts, ends = {start for start, _ in shared_spans}, {
            end for _, end in shared_spans
        }
        gaps = (
            gap.span()
            for gap in re.finditer(rb"\s+", data)
            if gap.start() in ends and gap.end() in starts
        )
        removed_offsets.update(i for gap in gaps for i in range(*gap))
        yield bytes(byte for i, byte in enumerate(data) if i not in removed_offsets)


@pytest.mark.parametrize("max_bucket", [MAX_BUCKET, 4])
def test_word_and_byte_deduplication_matches_brute_force(spark, max_bucket):
    rng = random.Random(1)
    texts = [
        "".join(
            word + rng.choice([" "] * 8 + ["\n", " \t"])
            for word in rng.choices(["a", "é", "longer"], k=60)
        )
        for _ in range(60)
    ]
    texts += [*ODD_TEXTS, "1 2 3 4 5 6 7 8 9 0 x 1 2 3 4 5 6 7 8 9 0"]
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), 45, max_bucket, min_shared_words=10)
    )
    assert [row.kept_bytes for row in rows] == list(
        brute_force_deduplicate(texts, 45, 10)
    )
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in rows
    )
    assert rows[-1].n_removed == 0


def test_bytes_outside_spans_can_split_multibyte_characters(spark):
    spans = F.expr(
        "transform(array(0L, 3L, 8L), start -> named_struct('start', start, 'end', start + 1))"
    )
    kept_bytes = (
        documents(spark, ["é日😀"])
        .withColumn("spans", spans)
        .select(bytes_outside_spans("spans"))
        .first()[0]
    )
    assert kept_bytes == bytes(
        byte for i, byte in enumerate("é日😀".encode()) if i not in (0, 3, 8)
    )

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.llm import repeats
from lineloom.llm.queries import repeated_passages
from lineloom.llm.repeats import remove_repeats, find_repeat_groups
from lineloom.llm.suffix_intervals import find_maximal_repeats, iter_lcp_intervals
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_shared_column,
)
from tests.llm.test_shared_words import brute_force_deduplicate
from tests.support import assert_same_rows, get_data_dir


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text by counting every byte window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    for data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [run.span() for run in re.finditer(b"\1+", removal_mask)], kept_bytes


def make_near_duplicates(text, count, seed):
    rng = random.Random(seed)
    positions = (rng.randrange(len(text)) for _ in range(count))
    return [f"{text[:pos]}<{rng.randrange(9)}>{text[pos + 1 :]}" for pos in positions]


def test_lcp_intervals_for_banana():
    # The sorted suffixes are a, ana, anana, banana, na and nana.
    assert list(iter_lcp_intervals([1, 3, 0, 0, 2])) == [
        (3, 1, 2),
        (1, 0, 2),
        (2, 4, 5),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)), max_size=9
    ),
    st.integers(1, 6),
)
def test_finds_each_maximal_repeat_once_with_all_occurrences(entries, min_length):
    entries = sorted(
        (f"#{suffix}".encode(), prefix.encode()) for suffix, prefix in entries
    )
    expected = set()
    for (suffix, prefix), (other_suffix, other_prefix) in combinations(entries, 2):
        right, left = (
            commonprefix([suffix, other_suffix]),
            commonprefix([prefix[::-1], other_prefix[::-1]])[::-1],
        )
        members = tuple(
            i
            for i, (s, p) in enumerate(entries)
            if s.startswith(right) and p.endswith(left)
        )
        if len(left + right) >= min_length:
            expected.add((len(left), len(right), members))
    actual = find_maximal_repeats(
        [prefix for _, prefix in entries], [suffix for suffix, _ in entries], min_length
    )
    assert sorted(
        (left, right, tuple(sorted(members))) for left, right, members in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    "length, max_bucket", [(2, 1000), (9, 3), (40, 1000), (40, 2), (400, 5)]
)
def test_removal_matches_brute_force_for_any_bucket_size(spark, length, max_bucket):
    rng = random.Random(length)
    passage = generate_text(1, length // 3 + 1, "de")
    texts = [
        *ODD_TEXTS,
        *("".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(20)),
        *make_near_duplicates(generate_text(2, length), 40, seed=length),
        *(
            f"{generate_text(10 + i, i)}{passage}{generate_text(50 + i, i)}"
            for i in range(30)
        ),
        *(letter * (length + delta) for letter, delta in zip("xyz", (-1, 0, 1))),
        f"{generate_text(3, length)}|{generate_text(3, length)}",
        generate_text(4, 12_000) + passage,
    ]
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), length, max_bucket)
    )
    assert [(list(map(tuple, row.spans)), row.kept_bytes) for row in rows] == list(
        brute_force_remove_repeats(texts, length)
    )


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    texts = [
        "same row twice",
        "same row twice",
        "first of an id",
        "ä-shared part-ö",
        "Ä-shared part-ü",
    ]
    result_df = remove_repeats(documents(spark, texts, [1, 1, 1, None, None]), 8)
    result_df = result_df.select("doc_id", "kept_text", "n_removed")
    assert_same_rows(
        result_df,
        [
            (1, "", 14),
            (1, "", 14),
            (1, "first of an id", 0),
            (None, "ä", 14),
            (None, "Ä", 14),
        ],
    )


def test_groups_are_maximal_repeats_with_all_occurrences(spark):
    passage = generate_text(5, 300)
    extension = generate_text(6, 100)
    texts = [
        f"A{passage}B",
        f"CC{passage}{extension}D",
        f"EEE{passage}{extension}F",
        f"G{passage}H{passage}",
        generate_text(7, 99),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(documents(spark, texts), 60).collect():
        groups[row.group_id, row.length, row.n_occurrences].add((row.doc_id, row.start))
    assert sorted(
        (length, count, sorted(occurrences))
        for (_, length, count), occurrences in groups.items()
    )[-1] == (len(passage), 5, [(0, 1), (1, 2), (2, 3), (3, 1), (3, len(passage) + 2)])
    assert len(groups) == 2


def test_groups_exactly_cover_removed_spans(spark):
    texts = [*make_near_duplicates(generate_text(8, 60), 12, seed=1), "ab" * 30, None]
    groups, covered = defaultdict(list), set()
    for row in find_repeat_groups(documents(spark, texts), 30, max_bucket=3).collect():
        groups[
            texts[row.doc_id][row.start : row.start + row.length], row.group_id
        ].append((row.doc_id, row.start))
        covered |= {
            (row.doc_id, pos) for pos in range(row.start, row.start + row.length)
        }
    for (substring, _), occurrences in groups.items():
        pattern = re.compile(f"(?={re.escape(substring)})")
        matches = [
            (i, match.start())
            for i, text in enumerate(texts)
            for match in pattern.finditer(text or "")
        ]
        assert sorted(occurrences) == matches
    removed_spans = [spans for spans, _ in brute_force_remove_repeats(texts, 30)]
    assert covered == {
        (i, pos)
        for i, spans in enumerate(removed_spans)
        for span in spans
        for pos in range(*span)
    }


def test_repeated_passages_query_matches_brute_force(spark):
    texts = read_shared_column("documents", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_remove_repeats(texts.values(), 400)
        )
    ]
    rows = collect_sorted_by_id(repeated_passages(spark, get_data_dir("sf0.001")))
    assert_same_rows([row[:5] for row in rows], expected)
    deduplicated = brute_force_deduplicate(
        read_shared_column("documents", "text").values(), 400, 51
    )
    assert [row.text.split() for row in rows] == [
        data.decode(errors="ignore").split() for data in deduplicated
    ]


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    max_bucket_sizes = []
    original_scan = repeats._scan

    def scan_spy(contexts_df, *args):
        max_bucket_sizes.append(
            contexts_df.groupBy("bucket").count().groupBy().max("count").first()[0]
        )
        return original_scan(contexts_df, *args)

    monkeypatch.setattr(repeats, "_scan", scan_spy)
    texts = [
        f"{generate_text(i, 12)}{generate_text(-1000, 10)}{generate_text(1000 + i, 12)}"
        for i in range(300)
    ]
    texts += ["one more copy " * 9] * 150
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), 24, max_bucket=10)
    )
    assert [row.kept_bytes for row in rows] == [
        kept_bytes for _, kept_bytes in brute_force_remove_repeats(texts, 24)
    ]
    assert max_bucket_sizes[0] <= 10

"""Exact token counts for texts of any size, using overlap resynchronization.

A long text is split at arbitrary offsets into chunks, which separate tasks encode with offset tracking. A chunk may
start mid-word, so its first tokens may be wrong. Each chunk therefore overlaps the next, and the two are spliced at
the first pre-token boundary that is both common and stable:

- **Common.** The tokenizer splits text into pre-tokens from left to right, has no lookbehind, and merges only within
  a pre-token. Two encodings that start a pre-token at the same offset are identical from there to the end of the text.
- **Stable.** Ending a pre-token takes at most two characters of lookahead, plus enough to recognize an added token.
  A boundary at least that far from the end of a chunk is unaffected by the text that follows.

A chunk contributes its token count before the splice minus the next chunk's token count before the splice. This
equals the difference between encoding from its start and encoding from the next chunk's start, so the contributions
sum to the count for the whole text. If an overlap has no such boundary, only that overlap is widened and retried.
"""

import json
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineloom.llm.columns import (
    lengths_to_offsets,
    to_valid_unicode,
    share,
    text_buffers,
    temp_column_name,
    with_block_results,
)
from lineloom.plans.joins import union_all
from lineloom.plans.staging import stage_and_count, stage_and_measure

_LOOKAHEAD = 2
_OVERLAP_GROWTH_FACTOR = 8
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_CHUNKS_PER_BATCH = 64
_CHUNK_SCHEMA = "document long, start long, stop long, closes boolean, chunk string"


def _supports_splicing(config: dict) -> bool:
    """Return whether the tokenizer config meets the assumptions required for exact splicing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class ChunkEncoder:
    """Wrapper for a byte-level ``tokenizers`` tokenizer, with truncation, padding and BOS/EOS tokens disabled.

    Special tokens in the text count as one token each. Tokenizers that normalize text or pre-tokenize it
    differently are rejected, because splicing is not guaranteed to be exact for them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _supports_splicing(config):
            raise ValueError(f"{path} is not a plain byte-level vocabulary.")
        self._settings = json.dumps(
            config | dict.fromkeys(["truncation", "padding", "post_processor"])
        )
        self._reach = _LOOKAHEAD + max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._word_counts: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"_settings": self._settings, "_reach": self._reach, "_word_counts": {}}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._settings)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each chunk, for chunks that need no splicing.

        A pre-token never spans a visible character followed by a space, so the text is split at those positions
        and each distinct word is encoded only once.
        """
        data, text_offsets = text_buffers(texts)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        after_ascii = (data[spaces - 1] > 0x20) & (data[spaces - 1] < 0x7F)
        after_two_byte_letter = (data[spaces - 2] >= 0xC3) & (data[spaces - 2] <= 0xDF)
        word_offsets = np.sort(
            np.concatenate([text_offsets, spaces[after_ascii | after_two_byte_letter]])
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        counts = self._count_words(words.dictionary.to_numpy(zero_copy_only=False))
        return np.diff(
            lengths_to_offsets(counts[words.indices.to_numpy()])[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        cache = self._word_counts
        counts = np.array([cache.get(word, -1) for word in words], np.int64)
        if uncached := words[counts < 0].tolist():
            encoding = self._tokenizer.encode(
                uncached, is_pretokenized=True, add_special_tokens=False
            )
            counts[counts < 0] = new_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(uncached)
            )
            if len(cache) < _MAX_CACHED_WORDS:
                cache.update(
                    entry
                    for entry in zip(uncached, new_counts.tolist())
                    if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
                )
        return counts

    def _stable_boundaries(self, chunk: str, closes: bool) -> Iterator[tuple[int, int]]:
        """Yield the offset and preceding token count of each stable boundary, in reverse order."""
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        word_ids = encoding.word_ids
        if closes:
            yield len(chunk), len(word_ids)
        for token_index in reversed(range(len(word_ids))):
            if not token_index or word_ids[token_index] != word_ids[token_index - 1]:
                offset, _ = encoding.token_to_chars(token_index)
                if closes or offset + self._reach <= len(chunk):
                    yield offset, token_index

    def splice(
        self, chunk: str, next_start: int, closes: bool
    ) -> tuple[int, int] | None:
        """Align a chunk with the next one, which begins at offset ``next_start``.

        Return the splice offset and this chunk's token contribution, or ``None`` if the chunks do not align.
        ``closes`` indicates that the chunk reaches the end of its text, where all encodings align.
        """
        next_boundaries = {
            next_start + offset: n_tokens
            for offset, n_tokens in self._stable_boundaries(chunk[next_start:], closes)
        }
        earliest_splice = None
        for offset, n_tokens in self._stable_boundaries(chunk, closes):
            if offset < next_start:
                break
            if offset in next_boundaries:
                earliest_splice = offset, n_tokens - next_boundaries[offset]
        return earliest_splice


def _merge_adjacent_spans(spans: Iterable[dict]) -> list[tuple[int, int]]:
    """Merge adjacent spans so that a pre-token covering many chunks is not re-encoded for each of them."""
    merged = []
    for span in spans:
        start = (
            merged.pop()[0]
            if merged and merged[-1][1] == span["start"]
            else span["start"]
        )
        merged.append((start, span["stop"]))
    return merged


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each ``text``, or only its ``unaligned`` spans, into chunks and repartition them across tasks."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            text = row["text"]
            spans = _merge_adjacent_spans(row.get("unaligned", ())) or list(
                pairwise([*range(0, len(text), chunk_chars), len(text)])
            )
            for batch_start in range(0, len(spans), _CHUNKS_PER_BATCH):
                starts, stops = zip(
                    *spans[batch_start : batch_start + _CHUNKS_PER_BATCH]
                )
                yield pa.record_batch(
                    {
                        "document": [row["document"]] * len(starts),
                        "start": starts,
                        "stop": stops,
                        "closes": [stop + overlap >= len(text) for stop in stops],
                        "chunk": [
                            text[start : stop + overlap]
                            for start, stop in zip(starts, stops)
                        ],
                    }
                )

    return texts.mapInArrow(split_batches, _CHUNK_SCHEMA).repartition(
        "document", "start"
    )


def _splice_chunks(chunks: DataFrame, encoder: Broadcast) -> DataFrame:
    """Return ``document, start, stop, splice, tokens`` for each chunk. The last two are null if alignment failed."""

    def align_batch(
        texts: pa.Array, next_starts: pa.Array, end_flags: pa.Array
    ) -> Iterable:
        def align_chunk(index: int, text: str, next_start: int, closes: bool) -> tuple:
            if next_start == len(text):
                return next_start, encoder.value.count(texts.slice(index, 1))[0]
            return encoder.value.splice(text, next_start, closes) or (None, None)

        return zip(
            *map(
                align_chunk,
                range(len(texts)),
                texts.to_pylist(),
                next_starts.to_pylist(),
                end_flags.to_pylist(),
            )
        )

    inputs = [F.col("chunk"), F.col("stop") - F.col("start"), F.col("closes")]
    aligned = with_block_results(
        chunks, inputs, "offset long, tokens long", align_batch
    )
    return aligned.selectExpr(
        "document", "start", "stop", "start + offset AS splice", "tokens"
    )


def _iter_aligned_chunks(
    texts: DataFrame, encoder: Broadcast, chunk_chars: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield the aligned chunks from each pass over ``document, text``, retrying failures with a wider overlap.

    The end of a text always aligns, so the loop terminates.
    """
    pending = texts
    while True:
        spliced = _splice_chunks(
            _split_into_chunks(pending, chunk_chars, overlap), encoder
        ).withColumn("overlap", F.lit(overlap))
        spliced, unaligned_count = stage_and_measure(
            spliced, F.count_if(F.isnull("splice"))
        )
        yield spliced.where("splice IS NOT NULL")
        if not unaligned_count:
            return
        unaligned = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
            "unaligned"
        )
        pending = texts.join(
            spliced.where("splice IS NULL").groupBy("document").agg(unaligned),
            "document",
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def count_tokens(
    documents: DataFrame,
    encoder: ChunkEncoder,
    chunk_chars: int = 16384,
    overlap: int = 64,
) -> DataFrame:
    """Add each text's token count (``n_tokens``), chunk count (``n_chunks``) and the largest ``overlap`` used.

    The count matches encoding the whole text at once, regardless of ``chunk_chars`` and ``overlap``. A text of up
    to ``chunk_chars`` code points is a single chunk with overlap 0 and is not shuffled. Longer texts are distributed
    across the cluster, but an unbroken run of letters, digits, symbols or spaces is always encoded whole.

    Null and empty texts have zero tokens. Rows are counted independently, so ids may be null or duplicated, and
    heavily duplicated texts do not create hot keys.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("chunk_chars and overlap must be positive.")
    broadcast_encoder = share(documents.sparkSession, encoder)
    join_key = temp_column_name()
    df = documents.drop("n_tokens", "n_chunks", "overlap")
    is_long = F.length(to_valid_unicode()) > chunk_chars

    def count_short_texts(texts: pa.Array) -> Iterable:
        return (
            broadcast_encoder.value.count(texts),
            np.ones(len(texts), np.int64),
            np.zeros(len(texts), np.int64),
        )

    schema = "n_tokens long, n_chunks long, overlap long"
    short_docs = with_block_results(
        df.where(~is_long), [to_valid_unicode()], schema, count_short_texts
    )
    long_docs, long_doc_count = stage_and_count(
        df.where(is_long).withColumn(join_key, F.monotonically_increasing_id())
    )
    if not long_doc_count:
        return short_docs
    texts = long_docs.select(
        F.col(join_key).alias("document"), to_valid_unicode().alias("text")
    )
    totals = (
        union_all(_iter_aligned_chunks(texts, broadcast_encoder, chunk_chars, overlap))
        .groupBy(F.col("document").alias(join_key))
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.max("overlap").alias("overlap"),
        )
    )
    return short_docs.unionByName(long_docs.join(totals, join_key).drop(join_key))

import random
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
    tokenize_into_pieces,
)
from lineloom.llm.queries import packed_pieces, word_codec
from tests.llm.corpus import documents, library_tokenizer, read_shared_column
from tests.support import assert_same_rows, get_data_dir, make_df


def compute_min_bins(lengths, capacity):
    packings = {()}
    for length in lengths:
        with_new_bin = {(*bins, length) for bins in packings}
        with_existing_bin = {
            (*bins[:i], load + length, *bins[i + 1 :])
            for bins in packings
            for i, load in enumerate(bins)
        }
        packings = {
            tuple(sorted(bins))
            for bins in with_new_bin | with_existing_bin
            if max(bins) <= capacity
        }
    return min(map(len, packings))


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 4, 7, 5, 3]), 10).tolist() == [
        1,
        1,
        0,
        1,
        0,
    ]


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([80] * 6 + [25] * 4), 100) == 7


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9), st.integers(12, 15))
def test_packing_respects_capacity_and_lower_bound_does_not_exceed_optimum(
    lengths, capacity
):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= lower_bound(np.array(lengths), capacity)
        <= compute_min_bins(lengths, capacity)
    )


def test_repacks_partitions_with_optimality_gap_and_reports_correct_gaps(spark):
    rng = random.Random(1)
    lengths = [rng.randint(20, 60) for _ in range(900)]
    rows = pack_pieces(
        make_df(spark, "length int", zip(lengths)), 100, partition_size=150
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(validate_sequences(rows, 100)) <= 1.08 * sum(lengths) / 100
    partitions = defaultdict(list)
    for row in rows:
        partitions[row.partition].append(row)
    assert len(partitions) > 6
    for pieces in partitions.values():
        gap = len({piece.sequence_id for piece in pieces}) - lower_bound(
            np.array([p.length for p in pieces]), 100
        )
        assert {piece.gap for piece in pieces} == {gap}


def test_rows_with_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_pieces(make_df(spark, "length int", zip([None, 0, 11, 5, 5])), 10)
    assert_same_rows(
        packed_df.select("length", "offset"),
        [(None, None), (0, None), (11, None), (5, 0), (5, 5)],
    )


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    df = documents(spark, ["a a a", "a a a a", None, "a", "a"], [1, 2, None, 3, 3])
    packed_df = pack_pieces(tokenize_into_pieces(df, word_codec(), 4, 1), 4)
    expected = [
        (1, 0, 0, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 1),
        (None, 0, 0, 1),
        (3, 0, 0, 2),
        (3, 0, 0, 2),
    ]
    assert_same_rows(packed_df.select("doc_id", "piece", "start", "length"), expected)
    sequences = sorted(
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    )
    assert sequences == [
        [1, 1],
        [320, 1, 320, 1],
        [320, 320, 320, 1],
        [320, 320, 320, 320],
    ]


def test_packs_entire_corpus_into_minimum_number_of_sequences(spark):
    tokenizer, expected = library_tokenizer(), []
    for doc_id, text in read_shared_column("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), crc32(piece.tobytes()))
            )
    rows = packed_pieces(spark, get_data_dir("sf0.001")).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert len(validate_sequences(rows, 4096)) == -(
        -sum(row.length for row in rows) // 4096
    )

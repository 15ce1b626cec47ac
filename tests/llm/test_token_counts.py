import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lineloom.llm.queries import byte_encoder, token_counts
from lineloom.llm.token_counts import ChunkEncoder, count_tokens
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_text,
    read_shared_column,
)
from tests.support import assert_same_rows, get_data_dir

get_byte_encoder = cache(byte_encoder)

# Fragments whose tokenization depends on context: contractions, whitespace runs and the special token.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "'",
    "'s",
    "'re",
    "l",
    "e",
    "é",
    "7",
    "!",
    "😀",
    "日本",
    "the",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|end", "oftext|>"]), max_size=40
).map("".join)


@cache
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def in_one_piece(text):
    return len(library().encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=2, max_size=5))
def test_per_word_counting_matches_reference_tokenizer(texts):
    assert get_byte_encoder().count(pa.array(texts)[1:]).tolist() == [
        in_one_piece(text) for text in texts[1:]
    ]


@settings(deadline=None, max_examples=150)
@given(EDGE_CASE_TEXTS, st.integers(1, 30))
def test_splice_is_correct_at_any_boundary_regardless_of_text_after_overlap(
    text, overlap
):
    for boundary in range(1, len(text)):
        reaches_end = boundary + overlap >= len(text)
        splice = get_byte_encoder().splice(
            text[: boundary + overlap], boundary, reaches_end
        )
        assert splice or not reaches_end
        assert not splice or splice[1] == in_one_piece(text) - in_one_piece(
            text[boundary:]
        )


def test_splice_uses_first_common_boundary_away_from_chunk_end():
    chunk = "He said!!'some of the words stay far from the cut"
    # The next chunk starts at the apostrophe and splits into 's and ome, so the tokenizations only align at " of".
    assert get_byte_encoder().splice(chunk, chunk.index("'"), closes=False)[
        0
    ] == chunk.index(" of")
    assert get_byte_encoder().splice("word   <|endof", 5, closes=False) is None
    assert get_byte_encoder().splice("x" * 200, 100, closes=False) is None


@pytest.mark.parametrize("chunk_chars, overlap", [(7, 1), (50, 20)])
def test_token_counts_are_independent_of_chunking(spark, chunk_chars, overlap):
    texts = [
        *ODD_TEXTS,
        generate_text(1, 300, "de"),
        "".join(FRAGMENTS) * 9,
        "a  <|endoftext|>'s" * 20,
        " " * 500 + "x",
    ]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), get_byte_encoder(), chunk_chars, overlap)
    )
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, in_one_piece(text)) for text in texts
    ]


def test_overlap_grows_only_at_chunk_boundaries_inside_long_word(spark):
    regular_text = generate_text(1, 400)[:2000]
    texts = [regular_text, f"{regular_text} {'ab' * 1000} {regular_text}", "short"]
    rows = collect_sorted_by_id(
        count_tokens(
            documents(spark, texts), get_byte_encoder(), chunk_chars=100, overlap=40
        )
    )
    assert [row.n_tokens for row in rows] == [in_one_piece(text) for text in texts]
    # 19 of the 61 chunks end inside the long word and are re-encoded as a single chunk.
    assert [(row.n_chunks, row.overlap) for row in rows] == [
        (20, 40),
        (61 - 19 + 1, 320),
        (1, 0),
    ]


def test_rows_with_duplicate_or_null_ids_are_counted_separately(spark):
    texts = [
        generate_text(1, 90),
        generate_text(1, 90),
        generate_text(2, 70),
        generate_text(3, 50),
        None,
    ]
    ids = [4, 4, 4, None, None]
    counts_df = count_tokens(
        documents(spark, texts, ids), get_byte_encoder(), chunk_chars=64
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), zip(ids, map(in_one_piece, texts))
    )


def test_short_texts_are_not_shuffled(spark):
    short_docs_df = spark.read.parquet(
        f"{get_data_dir('sf0.001')}/documents.parquet"
    ).where("length(text) < 9000")
    assert "Exchange" not in get_physical_plan(
        count_tokens(short_docs_df, get_byte_encoder())
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_query_matches_reference_tokenizer(spark):
    texts = read_shared_column("documents", "text", "sf0.01")
    rows = collect_sorted_by_id(token_counts(spark, get_data_dir("sf0.01")))
    counts = {i: in_one_piece(text) for i, text in texts.items()}
    assert [row[:4] for row in rows] == [
        (i, len(texts[i].encode()), n, n > 512) for i, n in counts.items()
    ]
    assert any(row.n_chunks > 1 for row in rows)

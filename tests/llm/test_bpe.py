import os
import random
from functools import cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from lineloom.llm.columns import lengths_to_offsets
from lineloom.llm.merges import Merges
from lineloom.llm.queries import token_digests, word_codec
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    library_tokenizer,
    generate_text,
    read_shared_column,
)
from tests.support import assert_same_rows, get_data_dir

codec = cache(word_codec)
tokenizer = cache(library_tokenizer)

FRAGMENTS = [
    "<|endoftext|>",
    "<|StartOfText|>",
    "'s",
    "'LL",
    "</w>",
    "aa",
    *"'!Σİ́ \néЖ",
]


def library_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def apply_merges_sequentially(word, rules):
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_flags_exactly_the_incorrect_proposals_and_reencodes_them(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 14:
        pairs.setdefault(
            tuple(min(rng.choices(range(2 + len(pairs)), k=2)) for _ in "lr"),
            2 + len(pairs),
        )
    rules = [(*pair, token) for pair, token in pairs.items()]
    merges = Merges(rules, 2 + len(rules), {})
    words = [
        rng.choices([0, 1], k=rng.choice([*range(12), 48, 49, 120])) for _ in range(300)
    ]
    symbols = np.fromiter(chain(*words), np.int32)
    offsets = lengths_to_offsets(list(map(len, words)))

    def split_by_word(encoding):
        return [
            [token for token in encoding[start:end] if token >= 0]
            for start, end in pairwise(offsets)
        ]

    expected = [apply_merges_sequentially(word, rules) for word in words]
    proposal = merges.propose(symbols, offsets)
    assert merges.failing_words(proposal, offsets).tolist() == [
        a != b for a, b in zip(split_by_word(proposal), expected)
    ]
    assert split_by_word(merges.encode(symbols, offsets)) == expected


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_reference_tokenizer(texts):
    assert codec().encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(library_ids, texts)
    )


def test_encoding_and_decoding_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *ODD_TEXTS,
        "".join(FRAGMENTS),
        generate_text(1, 100_000),
        generate_text(2, 9000).replace(" ", ""),
        "a" * 20_001,
    ]
    rows = collect_sorted_by_id(
        decode_ids(encode_texts(documents(spark, texts), codec()), codec())
    )
    assert [row.ids for row in rows] == list(map(library_ids, texts))
    assert [row.decoded for row in rows] == [
        tokenizer().decode(row.ids, skip_special_tokens=False) for row in rows
    ]


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.createDataFrame(
        [(0, [320, None, -1, 10**6, 49407]), (1, None), (2, [])],
        "doc_id int, ids array<int>",
    )
    assert [row.decoded for row in collect_sorted_by_id(decode_ids(df, codec()))] == [
        "a</w> <|endoftext|>",
        "",
        "",
    ]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_corpus_token_digests_match_reference_tokenizer(spark):
    expected = []
    for doc_id, text in read_shared_column("documents", "text").items():
        ids = library_ids(text)
        hash_inputs = " ".join(map(str, ids)), tokenizer().decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    assert_same_rows(token_digests(spark, get_data_dir("sf0.001")), expected)

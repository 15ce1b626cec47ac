"""Byte-pair encoding (BPE) and decoding that matches the output of the ``tokenizers`` library.

The vocabulary is a ``tokenizers`` JSON file defining a byte-level BPE that lowercases text, uses an end-of-word suffix
and drops whitespace. Words are deduplicated per block of texts, then encoded by :mod:`lineloom.llm.merges`.
"""

import json
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineloom.llm.columns import (
    lengths_to_offsets,
    to_valid_unicode,
    share,
    with_block_results,
)
from lineloom.llm.merges import MAX_TOKENS, Merges

# Larger than the default block size, because larger blocks have fewer distinct words per byte.
ENCODING_BLOCK_BYTES = 2 << 20

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_TO_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), start=256)
)

# Fast path: most runs are letters followed by punctuation and are pre-tokenized in Arrow. The rest use the library.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ"
_PLAIN_PUNCTUATION = string.punctuation.translate(str.maketrans("", "", "'<"))
_PLAIN_RUN = f"^[{_PLAIN_LETTERS}]*[{re.escape(_PLAIN_PUNCTUATION)}]*$"

# This byte never occurs in valid UTF-8, so it is a safe sentinel prefix for special tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_TO_BYTES).encode("latin-1")


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class BytePairCodec:
    """A BPE codec loaded from a file on the driver. The vocabulary size is validated because it is broadcast."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        if not self._supports(config):
            raise ValueError(
                "Expected a byte-level BPE that lowers case, marks word ends and drops white space."
            )

        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        alphabet = sorted(map(chr, [*_PRINTABLE, *_TO_BYTES]), key=_token_to_bytes)
        self._inner = np.array([vocab[byte] for byte in alphabet], np.int32)
        self._final = np.array(
            [vocab[byte + word_suffix] for byte in alphabet], np.int32
        )

        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        special_sequences = {
            tuple(
                self.symbols(pa.array([_SPECIAL_TOKEN_MARKER + token.encode()]))[
                    0
                ].tolist()
            ): token_id
            for token, token_id in self._special.items()
        }
        self.merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs],
            len(self._spellings),
            special_sequences,
        )

    def _supports(self, config: dict) -> bool:
        model = config["model"]
        letters = "".join(
            re.findall(f"[{_PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
        )
        return bool(
            model["type"] == "BPE"
            and model["end_of_word_suffix"]
            and max([*model["vocab"].values(), *self._special.values()]) < MAX_TOKENS
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and not any(
                token["normalized"] or token["single_word"]
                for token in config["added_tokens"]
            )
            and all(re.fullmatch(r"<\S+", token) for token in self._special)
            and config["normalizer"]
            and config["pre_tokenizer"]
            and not config["decoder"]
            and list(self._words(f" {letters}{_PLAIN_PUNCTUATION}\n"))
            == [letters.lower().encode(), _PLAIN_PUNCTUATION.encode()]
        )

    def _words(self, text: str) -> Iterator[bytes]:
        """Split arbitrary text into words using the tokenizer's own normalizer and pre-tokenizer."""
        for part in self._special_pattern.split(text):
            if part in self._special:
                yield _SPECIAL_TOKEN_MARKER + part.encode()
            else:
                for word, _ in self._pre_tokenizer.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                ):
                    yield _token_to_bytes(word)

    def symbols(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with one token id per byte of ``words``, and the word offsets into it."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(
            pa.concat_arrays([words]).buffers()[2], np.uint8, offsets[-1]
        )
        symbols = self._inner.take(data)
        last_positions = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_positions] = self._final.take(data[last_positions])
        return symbols, offsets

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        distinct = words.dictionary_encode()
        symbols, offsets = self.symbols(distinct.dictionary)
        merged_ids = self.merges.encode(symbols, offsets)
        is_token = merged_ids >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], merged_ids[is_token]
        ).take(distinct.indices)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        """Return the token ids for each run of non-whitespace characters."""
        is_plain = pc.match_substring_regex(runs, _PLAIN_RUN).to_numpy(
            zero_copy_only=False
        )
        plain_runs = pc.utf8_lower(runs.filter(is_plain))
        offsets = (
            lengths_to_offsets(pc.binary_length(plain_runs).to_numpy())
            .astype(np.int32)
            .repeat(2)[:-1]
        )
        offsets[1::2] += pc.binary_length(
            pc.ascii_rtrim(plain_runs, _PLAIN_PUNCTUATION)
        ).to_numpy()
        plain_words = pa.Array.from_buffers(
            pa.binary(),
            2 * len(plain_runs),
            [None, pa.py_buffer(offsets), plain_runs.buffers()[2]],
        )
        fallback_words = pa.array(
            [list(self._words(run)) for run in runs.filter(~is_plain).to_pylist()],
            pa.list_(pa.binary()),
        )

        ids = self._encode_words(pa.concat_arrays([plain_words, fallback_words.values]))
        ids = _concat_lists(
            ids,
            np.append(
                np.arange(0, len(plain_words), 2),
                len(plain_words) + fallback_words.offsets.to_numpy(),
            ),
        )
        return ids.take(
            np.where(
                is_plain, is_plain.cumsum(), len(plain_runs) + (~is_plain).cumsum()
            )
            - 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. ``texts`` must not contain nulls."""
        runs = pc.ascii_split_whitespace(texts)
        distinct = runs.flatten().dictionary_encode()
        return _concat_lists(
            self._encode_runs(distinct.dictionary).take(distinct.indices), runs.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, as ``tokenizers`` does when no decoder is configured."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(valid_offsets[offsets], tokens.drop_null()), " "
        )


def encode_texts(
    documents_df: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Special tokens in the text are encoded, but none are inserted.

    If ``decode`` is set, the output of :func:`decode_ids` is added in the same pass, avoiding a second Python worker
    per task. Null or empty text yields an empty array. Texts and words are never truncated. No shuffle is required,
    and duplicate rows produce identical results.
    """
    broadcast_codec = share(documents_df.sparkSession, codec)

    def encode_block(texts: pa.Array) -> Iterable:
        ids = broadcast_codec.value.encode(texts)
        return [ids, broadcast_codec.value.decode(ids)] if decode else [ids]

    schema = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_block_results(
        documents_df, [to_valid_unicode()], schema, encode_block, ENCODING_BLOCK_BYTES
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    Special tokens are preserved. Null and unknown ids are skipped, and a null array yields an empty string.
    """
    broadcast_codec = share(df.sparkSession, codec)
    return with_block_results(
        df,
        [F.col("ids")],
        "decoded string",
        lambda ids: [broadcast_codec.value.decode(ids)],
    )

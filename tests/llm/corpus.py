"""Helpers for small test corpora. All text and personal data in these tests is synthetic."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.support import get_data_dir, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "1234 !?",
    "a\0b\x1cc\x85d\xa0e",
    "İß ΣΑΣ é 日本語 😀",
    "the the " * 40,
]

_SYLLABLES = {
    "en": "th an er on re wh ing ly sh ed".split(),
    "de": "sch ung keit ver ü pf tz ein ö lich".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts, ids=None) -> DataFrame:
    """Create a documents DataFrame with three partitions. By default, ids are sequential from 0."""
    rows = [
        (doc_id, text, "en", "test", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def read_shared_column(table: str, column: str, scale: str = "sf0.001") -> dict:
    """Read one column of a shared table into a dict keyed and ordered by ``doc_id``."""
    arrow_table = pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").sort_by(
        "doc_id"
    )
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def library_tokenizer() -> Tokenizer:
    """Load a reference tokenizer from the ``tokenizers`` library with the vocabulary used by the queries."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

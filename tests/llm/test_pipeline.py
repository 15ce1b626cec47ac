import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lineloom.llm.pseudonyms import pseudonymize
from lineloom.llm.queries import KEY_SETTING, read_documents
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    library_tokenizer,
    generate_text,
)
from tests.support import make_arrow_table, get_data_dir


def test_packed_token_ids_reflect_every_pipeline_stage(spark, settings, tmp_path):
    # The key and card number are synthetic test data.
    settings({KEY_SETTING: "made-up key"})
    pii_text, passage = (
        f"{generate_text(1, 40)} 4111 1111 1111 1111",
        f"#{generate_text(2, 90)}#",
    )
    expected_texts = {
        i: generate_text(100 + i, 50, "de" if i % 2 else "en") for i in range(40)
    } | {40: generate_text(3, 5000)}
    texts = expected_texts | {
        42: expected_texts[0],
        44: expected_texts[40] + " more",
        46: "1234 5678",
        48: None,
        50: f"{generate_text(4, 200)}({passage}){generate_text(5, 9)}",
        52: f"{generate_text(6, 200)}[{passage}",
        54: passage,
        56: pii_text,
    }
    rows = [(i, text, "de" if i % 2 else "en", "test", 0) for i, text in texts.items()]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), tmp_path / "documents.parquet"
    )

    token_ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    expected_texts |= {i: texts[i].replace(passage, "") for i in (50, 52)}
    expected_texts[56] = (
        pseudonymize(documents(spark, [pii_text]), "made-up key").first().text
    )
    tokenizer = library_tokenizer()
    assert expected_texts[56] != pii_text
    assert token_ids_by_doc == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in expected_texts.items()
    }


def test_removes_duplicate_passages_of_at_least_51_words_below_byte_threshold(spark):
    above_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(num_words))
        for letter, num_words in (("é", 51), ("b", 50))
    )
    assert len(above_limit.encode()) < 400
    texts = [
        f"one {above_limit} two",
        "three " + above_limit.replace(" ", "\n"),
        above_limit,
        f"four {at_limit} five",
        f"six {at_limit} seven",
    ]
    rows = collect_sorted_by_id(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "unused")
    )
    assert [(row.doc_id, row.text) for row in rows] == [
        (0, "one  two"),
        (1, "three "),
        (3, texts[3]),
        (4, texts[4]),
    ]


def test_drops_texts_in_scripts_absent_from_training_data(spark):
    unknown_script_texts = [
        "今日は天気がとても良いので散歩に行きます。",
        "الطقس جميل اليوم ولذلك سنذهب في نزهة",
        "Ο καιρός είναι πολύ καλός σήμερα.",
    ]
    corpus_df = read_documents(spark, get_data_dir("sf0.01"))
    mixed_df = corpus_df.union(documents(spark, unknown_script_texts, [-1, -2, -3]))
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, mixed_df, "unused"
        ).collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * corpus_df.count()


@pytest.mark.filterwarnings("ignore:.*pseudonyms protect nothing")
def test_replace_personal_data_adds_no_columns(spark):
    df = documents(spark, ["some text"]).select("doc_id", "text")
    assert corpus_pipeline.replace_personal_data(spark, df, "unused").columns == [
        "doc_id",
        "text",
    ]

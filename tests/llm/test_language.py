from zlib import crc32

import numpy as np
import pytest

from lineloom.llm.language import (
    WINDOW_BYTES,
    ByteNetwork,
    identify_languages,
    train_language_network,
)
from lineloom.llm.queries import document_languages
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_shared_column,
)
from tests.support import get_data_dir, make_df


def labelled(spark):
    rows = [
        (i, generate_text(i, 30, lang), lang)
        for i, lang in enumerate(["en", "en", "de"] * 60)
    ]
    return make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [*rows, (None, None, "xx"), (1, "text", None)],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(["a", "b", "c"], 2, rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(256, size=(5, WINDOW_BYTES))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        baseline_loss = compute_loss()
        network.weights[name] += 1e-6 * gradient
        assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )
        network.weights[name] -= 1e-6 * gradient


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    network = train_language_network(labelled(spark), steps=200)
    mixed_text = f"{generate_text(1, 10_000)} {generate_text(2, 30_000, 'de')}"
    texts = [
        generate_text(900, 8),
        generate_text(901, 8, "de"),
        mixed_text,
        None,
        "",
        "12 + 3 😀",
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), network))
    assert [row.lang_pred for row in rows] == ["en", "de", "de", "und", "und", "und"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 0.8, 0, 0, 0], abs=0.08)


def test_training_does_not_depend_on_partitioning(spark):
    first, second = (
        train_language_network(labelled(spark).repartition(n), max_examples=50, steps=5)
        for n in (1, 4)
    )
    assert first.languages == ["de", "en"]
    assert all(
        np.array_equal(first.weights[name], second.weights[name])
        for name in first.weights
    )


def test_prediction_is_undetermined_without_training_labels(spark):
    network = train_language_network(labelled(spark).where("lang IS NULL"))
    assert identify_languages(documents(spark, ["text"]), network).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_held_out_accuracy_meets_threshold(spark):
    languages = read_shared_column("documents", "lang", "sf0.01")
    rows = document_languages(spark, get_data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_predictions_match_reference_forward_pass(spark):
    rng = np.random.default_rng(2)
    network = ByteNetwork(["a", "b", "c"], 2, rng)
    for name in ("filter_bias", "output_bias"):
        network.weights[name] += rng.normal(0, 0.5, network.weights[name].shape).astype(
            np.float32
        )
    weights = network.weights

    def predict_window_probs(window):
        embedded = [
            weights["embedding"][byte] for byte in window.ljust(WINDOW_BYTES + 3, b"\0")
        ]
        pooled = []
        for filter_index, width in enumerate([1, 1, 2, 2, 3, 3, 4, 4]):
            kernel = weights["filters"][:, filter_index].reshape(4, -1)
            max_activation = max(
                sum(embedded[i + k] @ kernel[k] for k in range(width))
                for i in range(WINDOW_BYTES)
            )
            pooled.append(max(max_activation + weights["filter_bias"][filter_index], 0))
        exp_logits = np.exp(
            np.array(pooled) @ weights["output"] + weights["output_bias"]
        )
        return exp_logits / exp_logits.sum()

    def predict_text_probs(data):
        windows = [
            data[start : start + WINDOW_BYTES]
            for start in range(0, len(data), WINDOW_BYTES)
        ]
        return sum(
            len(window) * predict_window_probs(window) for window in windows
        ) / len(data)

    texts = [
        "x",
        "Ünï 日本",
        generate_text(1, 40).upper(),
        "y" * 64,
        generate_text(2, 70, "de"),
    ]
    expected = [predict_text_probs(text.encode().lower()) for text in texts]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), network))
    assert [row.lang_pred for row in rows] == [
        "abc"[probs.argmax()] for probs in expected
    ]
    assert [row.score for row in rows] == pytest.approx(
        [probs.max() for probs in expected], abs=1e-4
    )


def test_training_uses_every_window_of_every_sampled_text(spark, monkeypatch):
    captured_batches = []
    monkeypatch.setattr("lineloom.llm.language._SHUFFLED_BYTES", 3000)
    monkeypatch.setattr(
        ByteNetwork,
        "fit",
        lambda _, batches, *args: captured_batches.extend(
            batch for batch, _ in batches
        ),
    )
    texts = [generate_text(seed, 200 * seed) for seed in range(1, 6)]
    train_language_network(documents(spark, texts), steps=1)
    expected = [
        text[start : start + WINDOW_BYTES]
        for text in texts
        for start in range(0, len(text), WINDOW_BYTES)
    ]
    assert sorted(
        window.tobytes().rstrip(b"\0").decode()
        for window in np.vstack(captured_batches)
    ) == sorted(expected)

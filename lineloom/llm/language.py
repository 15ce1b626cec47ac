"""Language identification with a small byte-level convolutional network.

The network embeds bytes, applies filters of several widths to a fixed-length window, and feeds the max-pooled
activations to a softmax. Each text is split into consecutive windows covering all of its bytes, and the window
probabilities are averaged.

A softmax predicts a known language even for an unseen script. To detect such input, the network also stores the
byte bigrams that are common in its training languages and reports the fraction of a text that they cover.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.llm.columns import (
    lengths_to_offsets,
    to_valid_unicode,
    utf8_bytes,
    with_block_results,
)
from lineloom.plans.staging import short_lived_stages, stage

UNDETERMINED = "und"
WINDOW_BYTES = 64

_FILTER_WIDTHS = (1, 2, 3, 4)
_EMBEDDING_SIZE = 8
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_MAX_LANGUAGES = 1000
_SHUFFLED_BYTES = 16 << 20
# A byte bigram is common if it occurs in at least this fraction of any one language's examples.
_MIN_FAMILIAR_FREQUENCY = 0.01


def _to_byte_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of zero-padded, ASCII-lowercased byte windows and the row offset of each text."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0") for text, count in zip(texts, counts)
    )
    return (
        np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES),
        lengths_to_offsets(counts)[:-1],
    )


def _pairs(windows: np.ndarray) -> np.ndarray:
    """Encode the byte bigrams of each window as 16-bit integers."""
    return windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]


class ByteNetwork:
    """Byte-level CNN. Filters are zero-masked to a common width so one matrix multiplication applies them all."""

    def __init__(
        self, languages: Sequence[str], filters_per_width: int, rng: np.random.Generator
    ):
        self.languages = list(languages)
        self.usual_pairs = np.zeros(1 << 16, bool)
        widths = np.repeat(_FILTER_WIDTHS, filters_per_width)
        self._taps = (
            np.arange(max(_FILTER_WIDTHS)).repeat(_EMBEDDING_SIZE)[:, None] < widths
        )
        weights = {
            "embedding": rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            "filters": rng.normal(0, 1, self._taps.shape)
            * self._taps
            / np.sqrt(widths * _EMBEDDING_SIZE),
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, 0.1, (len(widths), len(languages))),
            "output_bias": np.zeros(len(languages)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter activations, indexed by position and window."""
        padded = np.zeros(
            (WINDOW_BYTES + max(_FILTER_WIDTHS) - 1, len(windows)), np.intp
        )
        padded[:WINDOW_BYTES] = windows.T
        ngrams = sliding_window_view(padded, max(_FILTER_WIDTHS), axis=0)
        patches = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(WINDOW_BYTES, len(windows), -1)
        )
        # A small matmul per position runs single-threaded; one large matmul would use the whole thread pool.
        return ngrams, patches, patches @ self.weights["filters"]

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.weights["filter_bias"], 0)
        logits = pooled @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        batches = (
            windows[start : start + _BATCH_WINDOWS]
            for start in range(0, len(windows), _BATCH_WINDOWS)
        )
        return np.concatenate(
            [self._classify(self._convolve(batch)[2])[1] for batch in batches]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        ngrams, patches, activations = self._convolve(windows)
        pooled, probabilities = self._classify(activations)
        grad_logits = (
            probabilities - np.eye(len(self.languages), dtype=np.float32)[labels]
        ) / len(windows)
        grad_pooled = grad_logits @ self.weights["output"].T * (pooled > 0)
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, _EMBEDDING_SIZE
        )
        byte_ids = ngrams[max_indices].ravel()
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, column, 256) for column in grad_embedded.T],
                axis=1,
            ),
            "filters": np.einsum("wft,wf->tf", patches[max_indices], grad_pooled)
            * self._taps,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        n_windows: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam on ``(windows, labels)`` batches containing ``n_windows`` windows in total.

        About half the windows are randomly truncated to simulate short texts and the ends of texts.
        """
        mean = dict.fromkeys(self.weights, 0.0)
        variance = dict.fromkeys(self.weights, 0.0)
        n_seen = 0
        for step, (windows, labels) in enumerate(batches, start=1):
            length_mask = np.arange(WINDOW_BYTES) < rng.integers(
                8, 2 * WINDOW_BYTES, (len(windows), 1)
            )
            step_size = (
                _LEARNING_RATE
                * (1 - n_seen / n_windows)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            n_seen += len(windows)
            for name, gradient in self.gradients(windows * length_mask, labels).items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                variance[name] = 0.99 * variance[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size * mean[name] / (np.sqrt(variance[name]) + 1e-8)
                )


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Hash-sample up to ``max_examples`` documents as ``ticket, lang, data``, with an equal quota per language."""
    documents = labelled_docs.where(F.col("lang").isNotNull()).withColumn(
        "lang", F.col("lang").cast("string")
    )
    counts = documents.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values.")
    rates = F.create_map(
        *(
            F.lit(item)
            for lang, n in counts
            for item in (lang, max_examples / len(counts) / n)
        )
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), 1 << 53) / (1 << 53)
    sample_key = uniform_hash / rates.cast("map<string, double>")[F.col("lang")]
    sampled = documents.where((sample_key < 1) & to_valid_unicode().rlike(r"\p{L}"))
    sampled = sampled.select(
        sample_key.alias("ticket"), "lang", utf8_bytes().alias("data")
    )
    sampled = stage(sampled.dropDuplicates(["ticket", "lang"]))
    selected_keys = (
        sampled.select("ticket", "lang").orderBy("ticket", "lang").limit(max_examples)
    )
    return sampled.join(F.broadcast(selected_keys), ["ticket", "lang"])


def _iter_shuffle_buffers(
    examples: DataFrame, languages: Sequence[str]
) -> Iterator[tuple[list[bytes], list[int]]]:
    """Yield shuffle buffers of complete texts and their labels, fetching one partition at a time."""
    texts, labels, buffer_bytes = [], [], 0
    for row in examples.orderBy("ticket", "lang").toLocalIterator():
        texts.append(bytes(row.data))
        labels.append(languages.index(row.lang))
        buffer_bytes += len(row.data) + WINDOW_BYTES
        if buffer_bytes >= _SHUFFLED_BYTES:
            yield texts, labels
            texts, labels, buffer_bytes = [], [], 0
    if texts:
        yield texts, labels


def train_language_network(
    labelled_docs: DataFrame,
    max_examples: int = 4000,
    steps: int = 1000,
    filters_per_width: int = 16,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict ``lang`` from every ``text`` window of up to ``max_examples`` sampled documents.

    The sample is streamed, so memory use does not grow with its size. Training runs for one epoch, or for as many
    as are needed to reach ``steps`` batches.

    ``doc_id`` is used only for sampling, which is independent of row order and partitioning. Rows with a null
    language or no letters are ignored, and duplicate rows count once. If no rows remain, the returned network has
    no languages. Increase ``max_examples``, ``steps`` and ``filters_per_width`` for more than a few languages.
    """
    rng = np.random.default_rng(seed)
    with short_lived_stages(labelled_docs.sparkSession):
        examples = _sample_examples(labelled_docs, max_examples)
        windows_per_text = F.ceil(F.length("data") / WINDOW_BYTES)
        stats = sorted(
            examples.groupBy("lang")
            .agg(F.count("*"), F.sum(windows_per_text))
            .collect()
        )
        network = ByteNetwork([lang for lang, _, _ in stats], filters_per_width, rng)
        if not stats:
            return network
        total_windows = sum(n_windows for _, _, n_windows in stats)
        epochs = -(-steps * _BATCH_WINDOWS // total_windows)
        doc_freq = np.zeros((len(stats), 1 << 16), np.int32)

        def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for texts, labels in _iter_shuffle_buffers(examples, network.languages):
                windows, offsets = _to_byte_windows(texts)
                for label, bigrams in zip(
                    labels, np.split(_pairs(windows), offsets[1:])
                ):
                    doc_freq[label, np.unique(bigrams)] += 1
                window_labels = np.repeat(labels, np.diff(offsets, append=len(windows)))
                order = rng.permutation(epochs * len(windows)) % len(windows)
                for batch in np.split(
                    order, range(_BATCH_WINDOWS, len(order), _BATCH_WINDOWS)
                ):
                    yield windows[batch], window_labels[batch]

        network.fit(iter_batches(), epochs * total_windows, rng)
    network.usual_pairs = (
        doc_freq
        >= _MIN_FAMILIAR_FREQUENCY * np.array([[count] for _, count, _ in stats])
    ).any(axis=0)
    return network


def identify_languages(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add the predicted language of each ``text`` as ``lang_pred``, its probability as ``score``, and ``familiarity``.

    ``familiarity`` is the fraction of the text's byte bigrams that are common in the training languages. It is near
    0 for an unseen script, regardless of the score.

    Windows are weighted by byte count, so the score of a mixed-language text approximates the share of its dominant
    language. Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and zeros, as
    do all texts if the network has no languages. No shuffle is needed, and duplicate rows get identical results.
    """
    if not network.languages:
        return documents.withColumns(
            {
                "lang_pred": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "familiarity": F.lit(0.0),
            }
        )

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> Iterable:
        windows, offsets = _to_byte_windows(texts.to_pylist())
        weights = np.maximum(np.count_nonzero(windows, axis=1), 1)[:, None]
        scores = np.add.reduceat(network.probabilities(windows) * weights, offsets)
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        yield np.where(
            is_valid,
            np.array(network.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        # Round because the last digits of a float32 matmul vary with the batch shape.
        yield np.where(is_valid, scores.max(axis=1) / scores.sum(axis=1), 0.0).round(4)
        non_padding = windows[:, 1:] > 0
        n_rare = np.add.reduceat(
            (non_padding & ~network.usual_pairs[_pairs(windows)]).sum(axis=1), offsets
        )
        yield np.where(
            is_valid,
            1
            - n_rare / np.maximum(np.add.reduceat(non_padding.sum(axis=1), offsets), 1),
            0.0,
        )

    inputs = [utf8_bytes(), to_valid_unicode().rlike(r"\p{L}")]
    return with_block_results(
        documents,
        inputs,
        "lang_pred string, score double, familiarity double",
        predict_batch,
    )

"""Language identification with a byte-level GRU, trained on the corpus's own labels.

Texts are split into consecutive windows of the size used in training, so the number of time steps
does not depend on text length. The network classifies every byte, and the probabilities are
mean-pooled per document. Inference is a single pass with no shuffle; the weights take about 50 kB.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import unique_column_name
from tillbook.llm import arrays, gru
from tillbook.llm.batches import limit_arrow_batch_size
from tillbook.operators.joins import lookup_join
from tillbook.storage.workspace import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 128
_EXCERPT_CHARS = 512
_TRUNCATED_FRACTION = 0.2
_INITIAL_LEARNING_RATE = 0.05
_UNSEEN_BYTE_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `languages` is in the network's label order and may be empty.

    `trust` weights the network's output for each symbol. It is low for non-ASCII bytes not seen in
    training, so text in an unseen script scores low in every language.
    """

    languages: tuple[str, ...]
    network: gru.ByteNetwork | None = None
    trust: np.ndarray | None = None

    def label_windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's source row index and per-byte probabilities, in ordered batches."""
        data, offsets = arrays.flatten_bytes(texts)
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        row_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(counts))
        starts = offsets[row_indices] + WINDOW_BYTES * arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        for batch_start in range(0, len(row_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            symbols = _extract_windows(
                data, starts[batch], offsets[row_indices[batch] + 1]
            )
            yield row_indices[batch], self.network.probabilities(symbols) * self.trust[
                symbols
            ]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probabilities averaged over its bytes; zeros if it is null or empty."""
        totals = np.zeros((len(texts), len(self.languages)))
        for row_indices, probabilities in (
            self.label_windows(texts) if self.languages else ()
        ):
            np.add.at(totals, row_indices, probabilities.sum(axis=1).T)
        return np.minimum(
            totals / np.maximum(arrays.byte_lengths(texts), 1)[:, None], 1
        )


def train_language_model(
    docs: DataFrame,
    most_examples: int = 4000,
    hidden_size: int = 8,
    updates: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and a letter in `text`.

    Collects at most `most_examples` excerpts of 512 characters, sampled by hash and roughly
    balanced across languages. The model does not depend on how the rows are partitioned. Increase
    `hidden_size` and `updates` for many or closely related languages.
    """
    if not (examples := _sample_excerpts(docs, most_examples)):
        return LanguageModel(())
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    data, offsets = arrays.flatten_bytes(pa.array([row.excerpt for row in examples]))
    sample_probs = 1 / np.bincount(labels)[labels] / len(languages)
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        indices = rng.choice(len(labels), _TRAINING_BATCH_SIZE, p=sample_probs)
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        starts = rng.integers(
            text_starts,
            np.maximum(text_starts, text_ends - WINDOW_BYTES),
            endpoint=True,
        )
        lengths = rng.integers(
            1, round(WINDOW_BYTES / _TRUNCATED_FRACTION), len(indices)
        )
        return (
            _extract_windows(data, starts, np.minimum(text_ends, starts + lengths)),
            labels[indices],
        )

    network = gru.train(
        gru.ByteNetwork.initial(len(languages), hidden_size, rng),
        (sample_batch() for _ in range(updates)),
        np.linspace(_INITIAL_LEARNING_RATE, 0, updates, endpoint=False).tolist(),
    )
    byte_weights = np.full(gru.PADDING + 1, _UNSEEN_BYTE_WEIGHT, np.float32)
    byte_weights[:0x80] = byte_weights[data] = 1
    return LanguageModel(tuple(languages.tolist()), network, byte_weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column with the predicted `lang`, its `score` and all `probabilities`.

    Prediction uses only `text`, without truncation. Ties go to the language that sorts first. The
    language is `und`, with score 0, if the text is null or has no letters, or if the model is
    untrained. Rows are processed independently, so duplicates are preserved and empty input returns
    no rows. An existing `output_col` is replaced, and all other columns pass through.
    """

    @F.arrow_udf("array<double>")
    def language_probabilities(texts: pa.Array) -> pa.Array:
        offsets = len(model.languages) * np.arange(len(texts) + 1)
        return arrays.to_list_array(model.pooled(texts).ravel(), offsets)

    limit_arrow_batch_size(docs.sparkSession)
    pooled_col = unique_column_name("pooled", docs)
    languages = F.lit(list(model.languages)).cast("array<string>")
    score = F.coalesce(F.array_max(pooled_col), F.lit(0.0))
    top_language = F.element_at(
        languages, F.array_position(pooled_col, score).cast("int")
    )
    prediction = F.struct(
        F.when(score > 0, top_language).otherwise(UNDETERMINED).alias("lang"),
        score.alias("score"),
        F.map_from_arrays(languages, pooled_col).alias("probabilities"),
    )
    probabilities = language_probabilities(F.when(_has_letter(), F.col("text")))
    return (
        docs.withColumn(pooled_col, probabilities)
        .withColumn(output_col, prediction)
        .drop(pooled_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose top language score is at least `least_score`, preserving all columns.

    The default threshold allows bilingual texts. Texts with no letters are always dropped; an
    untrained model keeps all other rows.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction_col = unique_column_name("language", docs)
    scored = identify_language(docs.filter(_has_letter()), model, prediction_col)
    return scored.filter(F.col(prediction_col)["score"] >= least_score).drop(
        prediction_col
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < stops, data.take(indices, mode="clip"), np.intp(gru.PADDING)
    )


def _sample_excerpts(docs: DataFrame, max_examples: int) -> list:
    labelled = docs.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    language_counts = materialize(labelled.groupBy("lang").count())
    quota = max_examples // max(language_counts.count(), 1)
    sample_hash = F.xxhash64("doc_id", "text")
    start = F.pmod(
        F.hash(sample_hash), F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(0)) + 1
    )
    excerpt = F.substring("text", start + 1, _EXCERPT_CHARS)
    return (
        lookup_join(labelled, language_counts, ["lang"])
        .filter(_has_letter() & (F.pmod(sample_hash, "count") < quota))
        .select(sample_hash.alias("lot"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("lot", "lang")
        .take(max_examples)
    )

"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose
elastic-net penalty sets small weights to exactly zero, and calibrated with temperature scaling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ngrams import NgramHasher, SparseRows
from orderlake.llm.probabilities import fit_temperature, softmax
from orderlake.llm.rows import expand_struct
from orderlake.llm.samples import collect_texts, sample_per_class
from orderlake.llm.texts import map_texts, iter_text_batches

UNDETERMINED = "und"

_HASHER = NgramHasher(char_lengths=(1, 2, 3, 4), lower=True)
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class FtrlTrainer:
    """FTRL-Proximal with a learning `rate` (alpha), `smoothing` (beta) and L1/L2 penalties."""

    rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 2

    def fit(self, examples: list[tuple], width: int, classes: int) -> np.ndarray:
        """Fit a (`width`, `classes`) weight matrix to sparse (columns, values, label) examples."""
        z, sq_grads = np.zeros((2, width, classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                columns, values, label = examples[index]
                prev_z = z.take(columns, axis=0)
                prev_sq_grads = sq_grads.take(columns, axis=0)
                weights = self._leader(prev_z, prev_sq_grads)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                sq_grads[columns] = new_sq_grads = prev_sq_grads + gradient * gradient
                sigma = (np.sqrt(new_sq_grads) - np.sqrt(prev_sq_grads)) / self.rate
                z[columns] = prev_z + gradient - sigma * weights
        for label in range(classes):
            z[:, label] = self._leader(z[:, label], sq_grads[:, label])
        return z

    def _leader(self, z: np.ndarray, sq_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation.

        `z` and `sq_grads` are the paper's per-coordinate accumulators z and n.
        """
        denominator = (self.smoothing + np.sqrt(sq_grads)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` holds the non-zero (columns, values) for each language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: tuple[tuple[np.ndarray, np.ndarray], ...]
    temperature: float

    def predict(self, texts: pa.Array) -> dict:
        labels = np.array([*self.languages, UNDETERMINED], object)
        predicted = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if self.languages:
            logits = self._logits(_HASHER.counts(texts).tf_idf(self.idf))
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = softmax(logits[has_letter] / self.temperature)
            predicted[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return {"lang_pred": pa.array(labels[predicted], pa.string()), "score": score}

    def _logits(self, features: SparseRows) -> np.ndarray:
        """Compute logits one language at a time to limit memory for dense weights and products."""
        logits = []
        for columns, values in self.weights:
            dense = np.zeros((_HASHER.width, 1), np.float32)
            dense[columns, 0] = values
            logits.append(features.dot(dense))
        return np.hstack(logits)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 * 1024**2,
    min_rows: int = 20,
    trainer: FtrlTrainer = FtrlTrainer(),
) -> LanguageModel:
    """Train a classifier on documents with a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such documents. The weights are fitted on a sample of
    untruncated texts, limited to `max_rows` and `max_bytes` and split evenly across languages. Both
    limits are relaxed so that each language has `min_rows` texts, or all of its texts if fewer.
    Every fifth text per language is held out for temperature scaling. If no documents qualify, the
    model has no languages.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    valid = docs.where(is_valid).select("doc_id", "lang", "text")
    sampled_docs = sample_per_class(valid, "doc_id", "lang", max_rows, min_rows)
    sample = collect_texts(sampled_docs, max_bytes)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    idf = _inverse_document_frequencies(valid)

    batches = iter_text_batches(sample["text"].combine_chunks())
    features = [row for texts in batches for row in _HASHER.counts(texts).tf_idf(idf)]
    # Features absent from the sample keep a weight of 0, so fit only those that occur.
    is_used = np.zeros(_HASHER.width, bool)
    for columns, _ in features:
        is_used[columns] = True
    used = np.flatnonzero(is_used).astype(np.int32)
    column_map = np.cumsum(is_used, dtype=np.int32) - 1
    class_counts = np.zeros(len(languages), int)
    train = []
    holdout = []
    for (columns, values), label in zip(features, classes):
        class_counts[label] += 1
        (train if class_counts[label] % 5 else holdout).append(
            (column_map[columns], values, label)
        )

    weights = trainer.fit(train, len(used), len(languages))
    logits = np.array(
        [values @ weights[columns] for columns, values, _ in holdout], np.float64
    )
    temperature = fit_temperature(logits, np.array([label for *_, label in holdout]))
    sparse_weights = tuple((used[coefs != 0], coefs[coefs != 0]) for coefs in weights.T)
    return LanguageModel(tuple(languages), idf, sparse_weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full `text`, and its probability as `score`.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name. Rows are scored independently, without a
    shuffle, so duplicate rows get the same result and empty input produces empty output.
    """
    return expand_struct(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least `min_score`, unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER))
    return docs.where(
        _predict_language(model)["score"] >= max(min_score, np.nextafter(0, 1).item())
    )


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(model.predict, "lang_pred string, score double")


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Return the smoothed IDF of each feature, or 0 for features that appear in no document."""
    count_partition = partial(_count_document_frequencies, hasher=_HASHER)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "column long, documents long"
    )
    totals = (
        partial_counts.groupBy("column")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(_HASHER.width + 1)
    counts[totals["column"].to_numpy()] = totals["documents"].to_numpy()
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return np.where(counts[:-1] > 0, idf, 0).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Count documents per feature in one partition. An extra final index holds the total count."""
    counts = np.zeros(hasher.width + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for texts in iter_text_batches(batch["text"]):
            np.add.at(counts, hasher.counts(texts).columns, 1)
    columns = np.flatnonzero(counts)
    yield pa.record_batch({"column": columns, "documents": counts[columns]})

"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents are labelled; everything else is unlabelled and
holds toxic texts too.  The risk of a classifier is therefore estimated from the
toxic examples and the class prior: what the toxic share of the unlabelled text
contributes to its apparent error is subtracted, and the rest is not allowed to
fall below zero, which keeps the model from memorising the examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from toxlake.llm.labelled import bounded_sample
from toxlake.llm.words import hashed_words

#: Hashed words that can have a weight.
FEATURES = 1 << 20
#: Toxic and unlabelled documents used for fitting, at most (about).
MOST_TOXIC = 4_000
MOST_UNLABELLED = 8_000
#: A word gets a weight if its shares of the toxic and of the unlabelled documents differ by this many standard errors.
LEAST_CONTRAST = 4.0
#: ... and if this many of the sampled documents hold it.
LEAST_DOCUMENTS = 5
STEPS = 1_000
RATE = 0.03
PENALTY = 1e-5


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text: a weight for each different word it holds."""
        total = np.full(len(texts), self.bias)
        for first, counts, hashes in hashed_words(texts, "alphanumeric"):
            words = _features(hashes)
            known = np.flatnonzero(self.weights[words])
            rows = np.searchsorted(np.cumsum(counts), known, "right")
            pairs = np.unique(rows * FEATURES + words[known])
            np.add.at(total, first + pairs // FEATURES, self.weights[pairs % FEATURES])
        return _logistic(total)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FEATURES - 1)).astype(np.int64)


def word_features(docs: DataFrame) -> DataFrame:
    """``(toxic, words)``: the hashed different words of each text."""
    def run(batches):
        for batch in batches:
            words = []
            for _, counts, hashes in hashed_words(batch.column("text"), "alphanumeric"):
                found, ends = _features(hashes).astype(np.int32), np.cumsum(counts)
                words += [np.unique(found[end - n:end]) for n, end in zip(counts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.int32()))], ["toxic", "words"])

    return docs.select("toxic", "text").mapInArrow(run, "toxic boolean, words array<int>")


def _telling(in_toxic: np.ndarray, n_toxic: int, in_rest: np.ndarray, n_rest: int) -> np.ndarray:
    """Whether each word is common enough and its document shares far enough apart."""
    pooled = (in_toxic + in_rest) / (n_toxic + n_rest)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_rest))
    apart = np.abs(in_toxic / n_toxic - in_rest / n_rest) > LEAST_CONTRAST * error
    return apart & (in_toxic + in_rest >= LEAST_DOCUMENTS)


def fit(documents: list[np.ndarray], toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the non-negative risk over the words that tell toxic from unlabelled text, with a squared penalty.

    ``toxic`` marks the confirmed examples among ``documents``; the others are
    unlabelled, a share ``prior`` of them toxic.  Without examples of both kinds
    every text scores ``prior``.
    """
    prior = float(np.clip(prior, 1e-4, 0.9999))
    weights, bias = np.zeros(FEATURES), float(np.log(prior / (1 - prior)))
    if toxic.any() and not toxic.all():
        sizes = np.array([len(d) for d in documents])
        columns, rows = np.concatenate(documents), np.repeat(np.arange(len(documents)), sizes)
        kept = _telling(np.bincount(columns[toxic[rows]], minlength=FEATURES), toxic.sum(),
                        np.bincount(columns[~toxic[rows]], minlength=FEATURES), (~toxic).sum())[columns]
        columns, rows = columns[kept], rows[kept]
        names, columns = np.unique(columns, return_inverse=True)
        w = np.zeros(len(names) + 1)  # the bias is last
        w[-1] = bias
        mean, square = np.zeros_like(w), np.zeros_like(w)
        share = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
        for step in range(1, STEPS + 1):
            p = _logistic(np.bincount(rows, weights=w[columns], minlength=len(documents)) + w[-1])
            # Error on clean text: that of all unlabelled text less the part its toxic share makes.
            clean_risk = (p * share)[~toxic].sum() - prior * (p * share)[toxic].sum()
            clean_slope = np.where(toxic, -prior, 1.0) * share * p * (1 - p)
            slope = clean_slope - np.where(toxic, prior * share * p * (1 - p), 0) if clean_risk >= 0 else -clean_slope
            gradient = np.append(np.bincount(columns, weights=slope[rows], minlength=len(names)) + PENALTY * w[:-1], slope.sum())
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            w -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
        weights[names], bias = w[:-1], float(w[-1])
    return ToxicityModel(weights, bias)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    The unlabelled texts are drawn from all documents, so that their toxic share is
    the prior: that of the labelled documents.  Rows with a null
    label or id are ignored; a document with several labels is toxic if one says so.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    examples, sizes = bounded_sample(known, "toxic", MOST_TOXIC)
    examples = examples.where("toxic")
    confirmed = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id")
    chosen, _ = bounded_sample(docs.select("doc_id", F.lit(False).alias("toxic")).distinct(), "toxic", MOST_UNLABELLED)
    unlabelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = word_features(confirmed.unionByName(unlabelled)).toArrow()
    words = [x.values.to_numpy() for x in sample.column("words")]
    toxic = np.array(sample.column("toxic").to_pylist(), bool)
    return fit(words, toxic, sizes.get(True, 0) / max(sum(sizes.values()), 1))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every document; a null or empty text gets the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")

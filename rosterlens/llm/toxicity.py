"""Severity of toxic language by cumulative-link ordinal regression on word features.

One weight vector scores a text; ordered thresholds turn the score into the
probability of each severity grade. Features are whole words and word
beginnings, so inflected forms that no labelled document holds still count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.frames import own_names, stored, table

#: Labelled documents that the model is fitted on, at most; taken by a hash of their id.
SAMPLE_ROWS = 10_000
#: Features of the model, and documents that a feature must be in.
FEATURES, MIN_DOCUMENTS = 1024, 5
#: How far a feature's shares in toxic and clean documents must differ, in standard deviations of chance.
MIN_DEVIATIONS = 4.5
#: Expected share of toxic grades from which a document is rejected.
TOXIC_FROM = 0.5
WORD = re.compile(r"[^\W_]+")


def word_features(text: str | None) -> set[str]:
    """Distinct lower-case words of a text, and the beginnings of four and five letters (marked ``-``)."""
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{w[:4]}-" for w in words if len(w) > 3} | {f"{w[:5]}-" for w in words if len(w) > 4}


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of features and ascending thresholds: P(grade > k) = sigmoid(score - thresholds[k])."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceedance(self, features: Iterable[str]) -> np.ndarray:
        """Probability that the grade exceeds 0, 1, ..."""
        score = sum(self.weights.get(f, 0.0) for f in features)
        return 1 / (1 + np.exp(np.clip(np.asarray(self.thresholds) - score, -500, 500)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make ``grades`` (0, 1, ...) likeliest, by Adam on the mean log loss.

    Thresholds are a first value and positive gaps, so they stay ordered.
    """
    top = int(grades.max(initial=0))
    if not top:
        return np.zeros(x.shape[1]), np.array([20.0])
    parameters = np.zeros(x.shape[1] + top)
    parameters[x.shape[1]] = 2.0
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    for step in range(1, steps + 1):
        weights, raw = parameters[: x.shape[1]], parameters[x.shape[1] :]
        gaps = np.exp(raw[1:])
        thresholds = raw[0] + np.append(0, gaps.cumsum())
        score = (x @ weights.astype(x.dtype)).astype(float)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = sigmoid(edges[grades + 1] - score), sigmoid(edges[grades] - score)
        likely = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        gradient = np.zeros_like(parameters)
        gradient[: x.shape[1]] = (d_upper - d_lower).astype(x.dtype) @ x / len(x) + penalty * weights
        by_threshold = np.array([(d_lower[grades == k + 1].sum() - d_upper[grades == k].sum()) / len(x) for k in range(top)])
        gradient[x.shape[1]] = by_threshold.sum()
        gradient[x.shape[1] + 1 :] = by_threshold[::-1].cumsum()[::-1][1:] * gaps
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        parameters -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    raw = parameters[x.shape[1] :]
    return parameters[: x.shape[1]], raw[0] + np.append(0, np.exp(raw[1:]).cumsum())


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on up to ``rows`` labelled documents.

    Labels say toxic or not. Toxic documents are graded by how many telling
    features they have: 2 from the median of toxic documents up, else 1. With
    no toxic labels every document gets grade 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # at most `rows` rows, so small enough to broadcast
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]), "labelled")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update(word_features(text))
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"feature": names, "clean": pa.array([found[0][n] for n in names], pa.int64()), "toxic": pa.array([found[1][n] for n in names], pa.int64())})

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not toxic or not clean:
        return OrdinalModel({}, (-20.0 if toxic else 20.0,))
    counts = sample.select("text", "toxic").mapInArrow(counted, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    share = F.abs(F.col("t") / toxic - F.col("c") / clean)
    spread = F.sqrt((F.col("t") + F.col("c")) / (toxic + clean) * (1 / toxic + 1 / clean))
    counts = counts.where((F.col("c") + F.col("t") >= MIN_DOCUMENTS) & (share >= MIN_DEVIATIONS * spread))
    chosen = counts.orderBy((share / spread).desc(), "feature").limit(FEATURES).collect()
    place = {r["feature"]: i for i, r in enumerate(chosen)}
    telling = {r["feature"] for r in chosen if r["t"] / toxic > 10 * (r["c"] + 0.5) / clean}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([[place[f] for f in fs if f in place] for fs in found], pa.list_(pa.int32())), pa.array([len(fs & telling) for fs in found], pa.int32())], names=["toxic", "places", "telling"])

    fitted = sample.select("text", "toxic").mapInArrow(placed, "toxic int, places array<int>, telling int").toPandas()
    x = np.zeros((len(fitted), len(place)), np.float32)
    for i, places in enumerate(fitted["places"]):
        x[i, places] = 1
    is_toxic, hits = fitted["toxic"].to_numpy() == 1, fitted["telling"].to_numpy()
    middle = max(2, np.median(hits[is_toxic & (hits > 0)])) if (is_toxic & (hits > 0)).any() else np.inf
    grades = np.where(is_toxic, 1 + (hits >= middle), 0)
    weights, thresholds = fit_ordinal(x, grades)
    return OrdinalModel({f: float(weights[i]) for f, i in place.items()}, tuple(map(float, thresholds)))


def with_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with a struct column ``_severity``: expected grade, likeliest grade, P(toxic), and whether that is too high.

    A null or empty text has no features. One pass without a shuffle.
    """

    @F.pandas_udf("expected_severity double, grade int, toxic_probability double, toxic boolean")
    def scored(texts):
        import pandas as pd

        above = np.array([model.exceedance(word_features(t)) for t in texts]).reshape(len(texts), len(model.thresholds))
        grades = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
        return pd.DataFrame({"expected_severity": above.sum(axis=1), "grade": grades.argmax(axis=1), "toxic_probability": above[:, 0], "toxic": above[:, 0] >= TOXIC_FROM})

    return docs.withColumn("_severity", scored(F.col("text")))


@own_names
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the severity model accepts, with all their columns."""
    model = fit_severity(docs, table(spark, folder, "labels"))
    return with_severity(docs, model).where("NOT _severity.toxic").select(*[docs[c] for c in docs.columns])


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every row of ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_severity(docs, fit_severity(docs, table(spark, folder, "labels"))).select("doc_id", "_severity.*")

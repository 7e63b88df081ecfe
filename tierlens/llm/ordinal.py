"""Cumulative-link (proportional odds) regression on hashed text features.

A document's features are the distinct runs of letters and of symbols in its
text, lower-cased, the stems of longer runs, and a few features of its shape.  One weight for each
feature is shared by all grades, and ordered thresholds tell the grades
apart: P(grade > k) = logistic(score - threshold k).  A model keeps few
weights, so a long text doesn't gather a high score from many small ones.

Fitting uses a bounded sample of labelled rows; scoring covers whole texts of
all rows, in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.llm.text_arrays import IS_BLANK, LOWER, fingerprints, text_bytes, text_groups
from tierlens.operators.sizing import materialize

#: Labelled rows that a fit uses at most, those first in a hash order of their ids, and their longest text in characters.
SAMPLE_ROWS = 8_000
SAMPLE_TEXT = 100_000
#: Bytes of a longer run that count as its stem.
STEMS = (4, 5)
#: A feature needs so many documents of the sample.
LEAST_DOCUMENTS = 10
#: Features that a model has at most: those most telling on their own.
MOST_FEATURES = 600
RIDGE = 0.3
ROUNDS = 12

# 0: blank, 1: letter or digit (of any script), 2: symbol
_CLASS = np.full(256, 2, dtype=np.int8)
_CLASS[IS_BLANK] = 0
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring texts: the first one's number, each feature's text within the group, and the features' hashes.

    A feature occurs once for each time it stands in the text.
    """
    data, offsets = text_bytes(texts)
    for first, last in text_groups(offsets):
        own, border = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        kind = _CLASS[own]
        change = np.ones(len(own) + 1, dtype=bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[border] = True
        cuts = np.flatnonzero(change)
        starts, ends = cuts[:-1], cuts[1:]
        solid = kind[starts] > 0
        starts, ends = starts[solid], ends[solid]
        doc = np.searchsorted(border, starts, side="right") - 1
        hashes = fingerprints(own, starts, ends)
        more = _shape(kind, starts, doc, hashes, len(border) - 1)
        for size in STEMS:
            long = ends - starts > size
            more.append((doc[long], fingerprints(own, starts[long], starts[long] + size) + np.uint64(size)))
        yield first, np.concatenate((doc, *(s[0] for s in more))), np.concatenate((hashes, *(s[1] for s in more)))


def _shape(kind: np.ndarray, starts: np.ndarray, doc: np.ndarray, hashes: np.ndarray, texts: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of each text as a whole: its length (by doublings), and the shares of symbols and of distinct runs (in tenths)."""
    runs = np.bincount(doc, minlength=texts)
    symbols = np.bincount(doc, weights=kind[starts] == 2, minlength=texts)
    order = np.lexsort((hashes, doc))
    d, h = doc[order], hashes[order]
    fresh = np.ones(len(d), dtype=bool)
    fresh[1:] = (d[1:] != d[:-1]) | (h[1:] != h[:-1])
    distinct = np.bincount(d[fresh], minlength=texts)
    some = np.flatnonzero(runs)
    n = runs[some]
    values = (np.log2(n), 10 * symbols[some] / n, 10 * distinct[some] / n)
    return [(some, np.uint64(1000 * (i + 1)) + v.astype(np.uint64)) for i, v in enumerate(values)]


@dataclass
class OrdinalModel:
    """Weights of the features (sorted by hash) and thresholds between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The weight sum of each text's distinct features."""
        out = np.zeros(len(texts))
        if not len(self.features):
            return out
        for first, doc, hashes in text_features(texts):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            known = self.features[at] == hashes
            pairs = np.unique(doc[known] * len(self.features) + at[known])
            sums = np.bincount(pairs // len(self.features), weights=self.weights[pairs % len(self.features)])
            out[first : first + len(sums)] += sums
        return out

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(docs: DataFrame, graded: DataFrame, grades: int) -> OrdinalModel:
    """Fit on documents (doc_id, text) with a row (doc_id, grade) each in `graded`, grades 0 to `grades` - 1.

    The rows are chosen by their ids before any text is read.  Rows with a
    null are left out, and so are texts above SAMPLE_TEXT.  Without rows of
    at least two grades the model gives every text the most frequent grade
    (grade 0 if there are no rows).
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)] * batch.num_rows
            for first, doc, hashes in text_features(batch.column(0)):
                order = np.argsort(doc, kind="stable")
                texts, begin = np.unique(doc[order], return_index=True)
                for i, own in zip(texts.tolist(), np.split(hashes[order], begin[1:])):
                    found[first + i] = np.unique(own)
            ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))], names=["grade", "features"])

    usable = graded.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, grades - 1))
    sample = usable.select("doc_id", F.col("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_TEXT).join(F.broadcast(sample), "doc_id").select("text", "grade")
    rows = materialize(texts.mapInArrow(extract, "grade int, features array<bigint>"), "sample-features")
    sizes = np.zeros(grades)
    for r in rows.groupBy("grade").count().collect():
        sizes[r["grade"]] = r["count"]
    if np.count_nonzero(sizes) < 2:
        return OrdinalModel(np.zeros(0, dtype=np.uint64), np.zeros(0), np.where(np.arange(grades - 1) < sizes.argmax(), -20.0, 20.0))
    features = telling_features(rows, sizes)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pc.index_in(batch.column(1).flatten(), value_set=pa.array(features.view(np.int64)))
            ends = np.concatenate(([0], np.cumsum(pc.list_value_length(batch.column(1)).to_numpy()))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), places)], names=["grade", "places"])

    sample = rows.mapInArrow(find, "grade int, places array<int>").select("grade", F.filter("places", lambda p: p.isNotNull()).alias("places")).toArrow()
    grade = sample["grade"].to_numpy().astype(np.int64)
    present = np.zeros((len(grade), len(features)))
    present[np.repeat(np.arange(len(grade)), pc.list_value_length(sample["places"]).to_numpy()), pc.list_flatten(sample["places"]).to_numpy()] = 1
    return OrdinalModel(features, *_fit(present, grade, grades))


def telling_features(rows: DataFrame, sizes: np.ndarray) -> np.ndarray:
    """The features of the sample that tell most about the grade, each judged alone, in ascending order.

    `sizes` holds the rows of each grade.  The score test compares the mean
    rank of a feature's rows, by grade, with that of all rows.
    """
    grades = range(len(sizes))
    held = rows.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(*(F.count_if(F.col("grade") == g).alias(f"g{g}") for g in grades))
    common = held.where(sum(F.col(f"g{g}") for g in grades) >= LEAST_DOCUMENTS).toPandas()
    features = common.pop("feature").to_numpy().view(np.uint64)
    rank = 2 * np.cumsum(sizes) - sizes - sizes.sum()
    documents = common.to_numpy().sum(axis=1)
    telling = np.abs(common.to_numpy() @ rank) / np.sqrt(documents * (1 - documents / (sizes.sum() + 1)))
    return np.sort(features[np.lexsort((features, -telling))[:MOST_FEATURES]])


def _fit(x: np.ndarray, grade: np.ndarray, grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the greatest ridge-penalized likelihood: Newton steps for the weights, gradient steps between them for the thresholds."""
    n = len(grade)
    above = np.array([(grade > k).mean() for k in range(grades - 1)]).clip(1 / n, 1 - 1 / n)
    thresholds = np.log((1 - above) / above)
    weights = np.zeros(x.shape[1])
    top, bottom = grade == grades - 1, grade == 0
    low, high = np.maximum(grade - 1, 0), np.minimum(grade, grades - 2)

    def between(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.where(top, 1.0, _logistic(thresholds[high] - score)), np.where(bottom, 0.0, _logistic(thresholds[low] - score))

    for _ in range(ROUNDS):
        score = x @ weights
        for _ in range(50):
            upper, lower = between(score)
            share = np.maximum(upper - lower, 1e-12)
            up, down = upper * (1 - upper), lower * (1 - lower)
            slope = np.bincount(high, weights=up / share, minlength=grades - 1) - np.bincount(low, weights=down / share, minlength=grades - 1)
            curve = np.bincount(high, weights=up, minlength=grades - 1) + np.bincount(low, weights=down, minlength=grades - 1)
            thresholds = np.maximum.accumulate(thresholds + np.clip(slope / (2 * curve + 1), -1, 1) + 1e-9 * np.arange(grades - 1))
        upper, lower = between(score)
        curve = upper * (1 - upper) + lower * (1 - lower)
        step = np.linalg.solve((x * curve[:, None]).T @ x + RIDGE * np.eye(len(weights)), x.T @ (upper + lower - 1) - RIDGE * weights)
        weights = weights + step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
    return weights, thresholds


def score_ordinal(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, expected_grade, and tails: the probabilities of exceeding grade 0, 1 and so on.

    A null text counts as empty; a text without features has the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most the sample's features

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails(shared.value.scores(batch.column(1)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(tails) + 1, dtype=np.int32) * tails.shape[1]), pa.array(tails.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tails.sum(axis=1)), lists], names=["id", "expected_grade", "tails"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(score, f"id {kind}, expected_grade double, tails array<double>").withColumnRenamed("id", id_column)

"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.  Ridge regression on them
needs only sums of products, which every partition adds up for itself; isotonic regression then
turns the raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import record_batch, with_text_columns
from quarry.llm.language import held_out
from quarry.llm.textstats import CHARACTERS, DIGITS, MARKS, SYMBOLS, UPPER, measure, first_of, sums
from quarry.llm.wordhash import mix
from quarry.session import new_location, table_path

FEATURES = 256
RIDGE = 1e-3
WIDTH = 2.0
BINS = 1000
_SUMS = 16


def describe(texts: list[bytes]) -> np.ndarray:
    """A row of statistics for each text: length, marks, capitals, and what repeats in it."""
    m = measure(texts)
    n, size = np.maximum(m.words.lengths(), 1), np.maximum(m.in_texts(CHARACTERS), 1)
    of_lines = np.searchsorted(m.lines.text, np.arange(len(texts) + 1))
    lines = np.maximum(sums(m.lines.words > 0, of_lines), 1)
    owner = m.words.owner()
    first, _ = first_of(m.words.hashes + mix(owner.astype(np.uint64)))
    same = np.zeros(len(owner), bool)
    same[1:] = (m.words.hashes[1:] == m.words.hashes[:-1]) & (owner[1:] == owner[:-1])
    shares = [np.sqrt(m.in_texts(x) / size) for x in (SYMBOLS, MARKS, UPPER, DIGITS)]
    return np.stack([np.log(n), size / n, *shares, sums(m.repeated, m.words.offsets) / n, sums(m.lines.again, of_lines) / lines,
                     sums(first, m.words.offsets) / n, sums(same, m.words.offsets) / n, np.log(n / lines)], axis=1)


@dataclass
class Classifier:
    """Scaling of the statistics, the random features, their weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def expand(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)

    def raw(self, rows: np.ndarray) -> np.ndarray:
        """Ridge scores, cut to 0 to 1."""
        return np.clip(self.expand(rows) @ self.weights[:-1] + self.weights[-1], 0, 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The calibrated probability of label 1."""
        return np.interp(self.raw(rows) * BINS, np.arange(BINS) + 0.5, self.levels)


def isotonic(total: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing values nearest to total / weight; bins of no weight lie between their neighbours."""
    blocks: list[list[float]] = []
    at = np.flatnonzero(weight)
    for i in at:
        blocks.append([total[i], weight[i], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    values = np.repeat([t / w for t, w, _ in blocks], [int(n) for *_, n in blocks])
    return np.interp(np.arange(len(weight)), at, values)


def add_up(rows: DataFrame, products) -> np.ndarray:
    """The sum of products(statistics, labels) over all rows; each partition sends one array on."""

    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                got = products(np.array(batch.column("stats").to_pylist()), batch.column("label").to_numpy(zero_copy_only=False))
                total = got if total is None else total + got
        if total is not None:
            yield record_batch("sums binary", [[total.tobytes()]])

    def merged(batches):
        total = sum(np.frombuffer(x) for batch in batches for x in batch.column("sums").to_pylist())
        if isinstance(total, np.ndarray):
            yield record_batch("sums binary", [pa.array([total.tobytes()], pa.binary())])

    found = rows.mapInArrow(partial, "sums binary").repartition(_SUMS).mapInArrow(merged, "sums binary").collect()
    return sum(np.frombuffer(r.sums) for r in found)


def train(rows: DataFrame, seed: int = 11) -> Classifier | None:
    """Fit on rows with stats (array<double>) and label (0 or 1); None where there are none."""
    moments = add_up(rows, lambda x, y: np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x**2).sum(0)]).ravel())
    if not isinstance(moments, np.ndarray):
        return None
    n, total, squares = moments.reshape(3, -1)
    rng = np.random.default_rng(seed)
    mean = total / n
    model = Classifier(mean, np.sqrt(np.maximum(squares / n - mean**2, 0)) + 1e-3, rng.normal(size=(len(n), FEATURES)) / WIDTH,
                       rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(BINS))

    def normal_equations(x, y):
        wide = np.column_stack([model.expand(x), np.ones(len(x)), y])
        return (wide.T @ wide).ravel()

    products = add_up(rows, normal_equations).reshape(FEATURES + 2, FEATURES + 2)
    model.weights = np.linalg.solve(products[:-1, :-1] + RIDGE * n[0] / FEATURES * np.eye(FEATURES + 1), products[:-1, -1])

    def by_bin(x, y):
        at = np.minimum((model.raw(x) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(at, y, BINS), np.bincount(at, minlength=BINS).astype(float)])

    model.levels = isotonic(*add_up(rows, by_bin).reshape(2, BINS))
    return model


def with_stats(docs: DataFrame, column: str = "text") -> DataFrame:
    """docs with stats, the statistics of each whole text (null: empty)."""
    return with_text_columns(docs, column, "stats array<double>", lambda: lambda texts: [list(describe(texts))])


def with_scores(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """docs (with stats) with score, the probability of label 1; 0.5 where nothing was learned."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    kept = [f for f in docs.schema.fields if f.name.lower() != "score"]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.array(batch.column("stats").to_pylist()))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(scores)],
                                                 names=[*(f.name for f in kept), "score"])

    from pyspark.sql.types import DoubleType, StructField, StructType

    return docs.select(*(f.name for f in kept)).mapInArrow(run, StructType([*kept, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of two thirds of them.

    The statistics are worked out once and kept in the shared folder for the passes that follow.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text", held_out(3, 1).alias("held_out"))
    place = new_location(spark, "text-statistics")
    with_stats(docs).drop("text").write.parquet(place)
    rows = spark.read.parquet(place)
    labels = (spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality").dropna()
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label")))
    model = train(rows.where(~F.col("held_out")).join(labels, "doc_id").select("stats", "label"))
    return with_scores(rows, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

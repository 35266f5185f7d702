"""Learned quality score of a text.

Each text becomes a short vector of statistics (shares of character kinds,
word lengths, repetition). Random Fourier features turn a ridge regression on
those vectors into an approximation of Gaussian-kernel regression. Every task
sums its part of the normal equations, the sums are added up in a tree, and one
small linear system is solved. Isotonic regression over binned raw scores maps
them to probabilities. All labelled rows take part; no row is sampled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import texts
from gridcast.session import cut_lineage

SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
N_STATS = 18


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random projection, ridge weights and the isotonic curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_knots: np.ndarray
    score_knots: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return waves((stats - self.mean) / self.scale, self.directions, self.phases) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.raw_knots, self.score_knots)


def statistics(text: bytes | None) -> np.ndarray:
    """The statistics of one whole text; all zero if it is null or empty."""
    out = np.zeros(N_STATS)
    if not text:
        return out
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size = len(text)
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = set(words)
    n = max(len(words), 1)
    out[0] = np.log1p(len(words))
    out[1] = counts[65:91].sum() / size
    out[2] = counts[97:123].sum() / size
    out[3] = counts[48:58].sum() / size
    out[4] = counts[SYMBOLS].sum() / size
    out[5] = counts[33] / size
    out[6] = (counts[44] + counts[46]) / size
    out[7] = counts[128:].sum() / size
    out[8] = (counts[32] + counts[9:14].sum()) / size
    out[9] = size / n / 10
    out[10] = len(distinct) / n
    out[11] = len(distinct) / np.sqrt(n) / 10
    out[12] = 1 - len(set(lines)) / max(len(lines), 1)
    out[13] = np.log1p(n / max(len(lines), 1))
    out[14] = sum(a == b for a, b in zip(words, words[1:])) / n
    out[15] = counts[124] / n
    out[16] = (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / n
    out[17] = max(map(len, distinct), default=0) / 100
    return out


def waves(x: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Random Fourier features, with a constant as the last one."""
    z = np.sqrt(2 / len(phases)) * np.cos(x @ directions + phases)
    return np.hstack([z, np.ones((len(x), 1))])


def statistics_column(text: Column | str) -> Column:
    @F.pandas_udf("array<double>")
    def compute(values: pd.Series) -> pd.Series:
        return pd.Series([statistics(v) for v in values])

    return compute(texts.as_bytes(text))


def summed(partials: DataFrame, width: int, fan_in: int = 32) -> np.ndarray:
    """Add up the vectors of doubles in the binary column ``part``.

    At most ``fan_in`` tasks stream over the partial sums, so neither a task
    nor the driver holds more than a few vectors at once.
    """
    def add(batches):
        total = np.zeros(width)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                total += np.frombuffer(part)
        yield {"part": [total.tobytes()]}

    rows = texts.map_batches(partials.repartition(fan_in), "part binary", add).toLocalIterator()
    return sum((np.frombuffer(row.part) for row in rows), np.zeros(width))


def isotonic(raw: np.ndarray, total: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: knots of a non-decreasing curve through the
    share of good rows per raw score. One imaginary row per block, half good,
    keeps scores off 0 and 1."""
    blocks: list[list[float]] = []
    for x, n, g in zip(raw, total, good):
        blocks.append([x * n, n, g])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    knots = np.array([[x / n, (g + 0.5) / (n + 1)] for x, n, g in blocks])
    return knots[:, 0], np.maximum.accumulate(knots[:, 1])


def fit(rows: DataFrame, n_waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on all ``rows`` (stats array<double>, label double from 0 to 1).

    Without rows, the model scores every text 0.5.
    """
    rows = rows.where("label is not null")
    aggregates = [F.count(F.lit(1))]
    for f in (F.avg, F.stddev_pop):
        aggregates += [f(F.col("stats")[i]) for i in range(N_STATS)]
    n, *moments = rows.agg(*aggregates).first()
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(N_STATS, n_waves)) / width
    phases = rng.uniform(0, 2 * np.pi, n_waves)
    if not n:
        return QualityModel(np.zeros(N_STATS), np.ones(N_STATS), directions, phases, np.zeros(n_waves + 1),
                            np.zeros(1), np.full(1, 0.5))
    mean = np.array(moments[:N_STATS])
    scale = np.array(moments[N_STATS:])
    scale = np.where(scale > 1e-9, scale, 1.0)
    k = n_waves + 1

    def equations(batches):
        left, right = np.zeros((k, k)), np.zeros(k)
        for batch in batches:
            if batch.num_rows:
                stats = np.array(batch.column(0).to_pylist())
                z = waves((stats - mean) / scale, directions, phases)
                left += z.T @ z
                right += z.T @ batch.column(1).to_numpy(zero_copy_only=False)
        yield {"part": [left.tobytes() + right.tobytes()]}

    total = summed(texts.map_batches(rows.select("stats", "label"), "part binary", equations), k * k + k)
    weights = np.linalg.solve(total[: k * k].reshape(k, k) + ridge * n * np.eye(k) / k, total[k * k :])
    linear = QualityModel(mean, scale, directions, phases, weights, np.zeros(1), np.zeros(1))

    # Raw scores fall in bins of 0.002 within [-1, 2]: 1,501 rows at most.
    bins = (
        rows.select(F.round(F.least(F.greatest(raw_column(linear, "stats"), F.lit(-1.0)), F.lit(2.0)) * 500).alias("bin"), "label")
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).orderBy("bin").toPandas()
    )
    knots = isotonic(bins["bin"].to_numpy() / 500, bins["n"].to_numpy(), bins["good"].to_numpy())
    return QualityModel(mean, scale, directions, phases, weights, *knots)


def raw_column(model: QualityModel, stats: str) -> Column:
    @F.pandas_udf("double")
    def compute(values: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(values)) if len(values) else [], dtype="float64")

    return compute(stats)


def score_column(model: QualityModel, text: Column | str) -> Column:
    """Quality of each whole text, from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def compute(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(v) for v in values])) if len(values) else [], dtype="float64")

    return compute(texts.as_bytes(text))


def learn(docs: DataFrame, labels: DataFrame, folds: int = 3, left_out: int = 1) -> QualityModel:
    """Fit on labelled documents outside fold ``left_out``.

    A document labelled several times counts once, with the mean of its
    labels. Statistics are taken before the join, so texts are not shuffled.
    """
    marks = (
        labels.where(texts.remainder("doc_id", folds) != left_out)
        .groupBy("doc_id").agg(F.avg(F.col("quality").cast("double")).alias("label"))
    )
    stats = docs.where(texts.remainder("doc_id", folds) != left_out).select("doc_id", statistics_column("text").alias("stats"))
    return fit(cut_lineage(stats.join(marks, "doc_id").select("stats", "label"), "quality-statistics"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, learnt from the labels outside one fold.

    Returns doc_id, held_out (the fold kept from learning), score and
    predicted (1 from 0.5 up). Null and empty texts are scored as empty.
    """
    docs = texts.table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs, texts.table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", (texts.remainder("doc_id", 3) == 1).alias("held_out"), score_column(model, "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

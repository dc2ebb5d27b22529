"""Quality classifier: a Gaussian-kernel ridge model over statistics of the whole text.

Random Fourier features turn the kernel into a linear model, whose normal
equations are sums over rows and so over partitions.  Isotonic regression on
rows held back from the fit turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import staged, whole_text

STATISTICS = ["log_words", "mean_word", "distinct_words", "repeated_neighbours", "repeated_lines", "words_per_line",
              "lower", "upper", "digits", "spaces", "sentence_marks", "other_marks", "beyond_ascii", "line_breaks",
              "most_common_mark"]

_KIND = np.full(256, 5)
for _kind, _chars in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n",
                                b".,;:?'\"-()"]):
    _KIND[list(_chars)] = _kind
_KIND[128:] = 6


def statistics(text: str) -> list[float]:
    """The figures of ``STATISTICS`` for one text; all 0 for an empty one."""
    if not text:
        return [0.0] * len(STATISTICS)
    by_byte = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    shares = np.bincount(_KIND, by_byte, 7) / by_byte.sum()
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [float(np.log1p(len(words))), min(50.0, len(text) / n), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
            *shares.tolist(), len(lines) / n, float(by_byte[_KIND == 5].max() / by_byte.sum())]


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def per_text(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return docs.withColumn(name, per_text(whole_text()))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; a few hundred kilobytes at most, whatever the size of the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weight: np.ndarray
    knots: np.ndarray
    level: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features, with one constant column for the intercept."""
        waves = np.cos((rows - self.mean) / self.scale @ self.frequency + self.phase)
        return np.c_[waves * np.sqrt(2 / len(self.phase)), np.ones(len(rows))]

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weight

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.raw(rows), self.knots, self.level)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", waves: int = 256, width: float = 4.0,
        ridge: float = 1e-2, seed: int = 7) -> QualityModel:
    """Fit on the documents that ``labels`` (doc_id, ``label`` 0 or 1) covers.

    All labels are used; a fifth of them is held back for the calibration.  NULL
    labels are left out, and labels without a document have no effect.  Without
    any usable label every text scores 0.5.
    """
    known = staged(labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("y")),
                   "quality-labels")
    # Statistics first, so that a join by shuffle moves these few numbers and not the texts.
    figures = with_statistics(docs.select("doc_id", "text"), "x").select("doc_id", "x")
    rows = staged(figures.join(known, "doc_id")
                  .select("x", "y", (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0).alias("held")),
                  "quality-rows")
    size = len(STATISTICS)
    moments = rows.agg(F.count("*"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    draw = np.random.default_rng(seed)
    frequency, phase = draw.normal(0, 1 / width, (size, waves)), draw.uniform(0, 2 * np.pi, waves)
    half = np.array([0.5])
    if not moments[0]:
        return QualityModel(np.zeros(size), np.ones(size), frequency, phase, np.zeros(waves + 1), half * 0, half)
    mean, deviation = np.array(moments[1:size + 1], float), np.array(moments[size + 1:], float)
    draft = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0), frequency, phase, np.zeros(waves + 1), half,
                         half)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            if len(batch):
                z = draft.features(np.stack(batch["x"]))
                total += z.T @ np.c_[z, batch["y"]]
        yield pd.DataFrame({"total": [total.tobytes()]})

    # One square matrix for each of eight partitions, whatever the number of rows.
    parts = rows.where("NOT held").repartition(8).mapInPandas(equations, "total binary").collect()
    total = sum(np.frombuffer(part["total"]).reshape(waves + 1, waves + 2) for part in parts)
    weight = np.linalg.solve(total[:, :-1] + ridge * np.eye(waves + 1), total[:, -1])
    fitted = QualityModel(draft.mean, draft.scale, frequency, phase, weight, half, half)
    return QualityModel(draft.mean, draft.scale, frequency, phase, weight, *_calibration(rows.where("held"), fitted))


def _calibration(rows: DataFrame, model: QualityModel, bins: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the label on the raw score, from label counts in ``bins`` equal steps of -0.5 to 1.5."""

    @F.pandas_udf("int")
    def slot(x: pd.Series) -> pd.Series:
        return pd.Series(np.clip((model.raw(np.stack(x)) + 0.5) / 2 * bins, 0, bins - 1).astype("int32"))

    counts = rows.groupBy(slot("x").alias("slot")).agg(F.count("*").alias("n"), F.sum("y").alias("ones")).collect()
    pools: list[list[float]] = []  # lowest slot, highest slot, rows, ones
    for row in sorted(counts):
        pools.append([row["slot"], row["slot"], row["n"], row["ones"]])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, high, n, ones = pools.pop()
            pools[-1] = [pools[-1][0], high, pools[-1][2] + n, pools[-1][3] + ones]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    knots = np.array([(end + 0.5) / bins * 2 - 0.5 for pool in pools for end in pool[:2]])
    # One row of each label more keeps small pools off 0 and 1.
    return knots, np.repeat([(ones + 0.5) / (n + 1) for _, _, n, ones in pools], 2)


def scored(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good (NULL and empty texts too); replaces a column of that name."""

    @F.pandas_udf("double")
    def per_text(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(text) for text in texts]).reshape(-1, len(STATISTICS))))

    return docs.withColumn(name, per_text(whole_text()))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    kept: Column = F.col("_score") >= threshold
    return scored(docs, model, "_score").where(kept).select(*docs.columns)

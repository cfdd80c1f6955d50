"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each class (labelled good or bad) is a normal distribution of a few transformed statistics of the
whole text. Class covariances are shrunk towards the pooled one and towards its diagonal, so that a
small or uniform class stays usable. A text's score is the probability that follows from the
difference of the two log densities; both Mahalanobis distances come from Cholesky factors that are
inverted once when the model is made.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import arrow_column, read_table

#: Labelled rows that a fit uses at most; the labels with the smallest hashes of doc_id are taken.
SAMPLE_ROWS = 20_000
#: Weight of the pooled covariance in each class covariance, and of the diagonal in the pooled one.
POOLED, DIAGONAL = 0.1, 0.05
#: A document is kept from this score on.
KEEP = 0.7

#: Words of ordinary prose that are added to every text's shares, so that a few words decide little.
PRIOR_WORDS = 10

_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_DIGITS = b"0123456789"


def text_statistics(text: bytes) -> tuple[float, ...]:
    """Statistics of one text on scales where ordinary prose is roughly normal."""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return (0.0,) * 7
    share = lambda count, usual, of, weight: np.log((count + usual * weight) / (of + weight))
    return (np.log(n), np.log((size + 5 * PRIOR_WORDS) / (n + PRIOR_WORDS)),
            np.log((len(set(words)) + PRIOR_WORDS) / (n + PRIOR_WORDS)),
            share(sum(map(operator.eq, words, words[1:])), 0.01, n, PRIOR_WORDS),
            share(sum(map(bytes.isupper, words)), 0.01, n, PRIOR_WORDS),
            share(size - len(text.translate(None, _MARKS)), 0.02, size, 5 * PRIOR_WORDS),
            share(size - len(text.translate(None, _DIGITS)), 0.002, size, 5 * PRIOR_WORDS))


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    rows = [text_statistics(t.as_py() or b"") for t in texts.cast(pa.large_binary())]
    return np.array(rows, float).reshape(-1, 7)


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor of the covariance, and constant of the log density."""

    classes: list[tuple[np.ndarray, np.ndarray, float]]

    @staticmethod
    def fit(x: np.ndarray, good: np.ndarray) -> Discriminant | None:
        """None unless both classes have at least two rows."""
        if min(good.sum(), (~good).sum()) < 2:
            return None
        centred = np.where(good[:, None], x - x[good].mean(0), x - x[~good].mean(0))
        pooled = centred.T @ centred / len(x)
        pooled = (1 - DIAGONAL) * pooled + DIAGONAL * np.diag(pooled.diagonal()) + 1e-6 * np.eye(len(pooled))
        classes = []
        for member in (~good, good):
            own = centred[member].T @ centred[member] / member.sum()
            factor = np.linalg.cholesky((1 - POOLED) * own + POOLED * pooled)
            classes.append((x[member].mean(0), np.linalg.inv(factor),
                            float(np.log(member.mean()) - np.log(factor.diagonal()).sum())))
        return Discriminant(classes)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row belongs to the good class."""
        bad, good = (constant - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) for mean, inverse, constant in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's labels are kept from every fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Discriminant | None:
    """Fit on the texts of at most ``sample_rows`` labelled documents; the statistics of those go to the driver."""
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .select("doc_id", F.col("quality") == 1).toDF("doc_id", "good").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample_rows))
    kind = "array<double>"
    statistics = arrow_column(lambda t: pa.array(list(statistics_matrix(t)), pa.list_(pa.float64())), kind)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "good", statistics("text").alias("x")).collect())
    rows.sort()
    return Discriminant.fit(np.array([r["x"] for r in rows], float).reshape(-1, 7), np.array([r["good"] for r in rows], bool))


def quality_score(text: Column | str, model: Discriminant | None) -> Column:
    """Column of scores from 0 to 1; 1 for every text where nothing could be learnt (``model`` is None)."""
    if model is None:
        return F.lit(1.0)
    return arrow_column(lambda texts: pa.array(model.score(statistics_matrix(texts))), "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and decision, learnt from the labels that aren't held out.

    Null texts count as empty and are scored too.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= KEEP, 1).otherwise(0))

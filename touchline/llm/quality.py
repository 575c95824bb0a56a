"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (length, letter case, symbols, word
repetition, ...). Each class has its own mean and covariance, shrunk towards its diagonal so that it
can always be inverted; a text's score is the posterior probability of the good class, computed from
the two Mahalanobis distances and log-determinants through Cholesky factors that are computed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import text_function

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "upper_case", "digits", "punctuation",
              "symbols", "other_bytes", "distinct_lines")

#: Added to every share before its logarithm, so a text without, say, digits scores the same at any length.
FLOOR = 0.01

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _OTHER = range(7)
_KINDS = np.array([
    _OTHER if byte >= 128 else _LOWER if chr(byte).islower() else _UPPER if chr(byte).isupper()
    else _DIGIT if chr(byte).isdigit() else _SPACE if chr(byte).isspace() or byte < 32
    else _PUNCTUATION if chr(byte) in ".,;:'\"-?()" else _SYMBOL
    for byte in range(256)
])


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=7)
    visible = max(1, len(data) - kinds[_SPACE])
    n_words = max(1, len(words))
    lines = data.split(b"\n")

    def share(part: float, whole: float) -> float:
        return math.log(part / whole + FLOOR)

    return [
        math.log1p(len(words)),
        math.log1p(visible / n_words),
        share(len(set(words)) / math.sqrt(n_words), math.sqrt(n_words)),
        share(sum(map(bytes.__eq__, words[1:], words)), n_words),
        share(kinds[_UPPER], visible),
        share(kinds[_DIGIT], visible),
        share(kinds[_PUNCTUATION], visible),
        share(kinds[_SYMBOL], visible),
        share(kinds[_OTHER], visible),
        share(len(set(lines)), len(lines)),
    ]


def statistics_of(text: Column | str) -> Column:
    """The statistics of a text column as ``array<double>``."""

    return text_function(lambda texts: [text_statistics(text) for text in texts], "array<double>", pa.list_(pa.float64()))(text)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0 bad, 1 good): log prior, mean, Cholesky factor of the shrunk covariance."""

    log_priors: tuple[float, float]
    means: np.ndarray
    whitening: np.ndarray  #: inverse Cholesky factors; rows of (x - mean) @ whitening.T have unit covariance
    log_determinants: tuple[float, float]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row."""
        logs = [
            self.log_priors[c] - self.log_determinants[c]
            - 0.5 * np.square((statistics - self.means[c]) @ self.whitening[c].T).sum(axis=1)
            for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, statistics: str, label: str, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit on every row of ``labelled`` whose label is 0 or 1.

    Tasks sum the moments of their rows; only the two classes' sums reach the driver. Each
    covariance is mixed with its own diagonal by ``shrinkage`` and gets a small ridge. A class
    without rows borrows the moments of all rows, so the score then follows the priors (0.5 each
    way if there are no rows at all).
    """
    size = len(STATISTICS)
    width = 1 + size + size * size

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, width))
        for batch in batches:
            rows = np.array(batch["x"].tolist(), dtype=float).reshape(-1, size)
            labels = batch["y"].to_numpy()
            for c in (0, 1):
                own = rows[labels == c]
                sums[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pd.DataFrame({"y": np.repeat([0, 1], width), "i": np.tile(np.arange(width), 2), "s": sums.ravel()})

    rows = labelled.select(F.col(statistics).alias("x"), F.col(label).cast("int").alias("y")).where("y in (0, 1)")
    sums = np.zeros((2, width))
    for row in rows.mapInPandas(moments, "y int, i int, s double").groupBy("y", "i").agg(F.sum("s").alias("s")).collect():
        sums[row.y, row.i] = row.s
    return _from_moments(sums, size, shrinkage)


def _from_moments(sums: np.ndarray, size: int, shrinkage: float) -> QuadraticDiscriminant:
    total = sums.sum(axis=0)
    means, whitening, determinants, priors = [], [], [], []
    for own in sums:
        priors.append(math.log((own[0] + 1) / (total[0] + 2)))
        count, *rest = own if own[0] > 0 else total
        rest = np.array(rest) / max(count, 1)
        mean, square = rest[:size], rest[size:].reshape(size, size)
        covariance = square - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance).clip(0))
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal + 0.01 * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
        determinants.append(float(np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(tuple(priors), np.array(means), np.array(whitening), tuple(determinants))


def score_of(model: QuadraticDiscriminant, statistics: Column | str) -> Column:
    """The model's score (0 to 1) of a statistics column."""

    @F.pandas_udf("double")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array(batch.tolist(), dtype=float).reshape(-1, len(STATISTICS))))

    return compute(statistics)


def score_texts(model: QuadraticDiscriminant, text: Column | str) -> Column:
    """The model's score (0 to 1) of a text column, for texts whose statistics are not needed otherwise."""

    def compute(texts: list[str | None]) -> list[float]:
        return model.score(np.array([text_statistics(text) for text in texts]))

    return text_function(compute, "double", pa.float64())(text)


def agreed_labels(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """One row per document: its label, where all its label rows agree on 0 or 1."""
    return (
        labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest and label in (0, 1)").select("doc_id", "label")
    )


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: the crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))

"""Text quality scores learned from preference pairs (Bradley-Terry), cut at a score quantile."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.labels import in_fold, training_labels
from chargewise.llm.linear import fit_logistic, list_rows, matrix_lists, sigmoid
from chargewise.llm.tables import in_order, read_corpus_table, stored
from chargewise.llm.words import find_words, text_blocks

#: Preference pairs for each labelled text.
PAIRS_PER_TEXT = 5
#: Small tables have at least so many pairs, or all that there are.
LEAST_PAIRS = 100_000
#: Penalty of the weights for each pair.
PENALTY = 1e-4
#: A score of at least this counts as good.
GOOD_SCORE = 0.7

_NOT_NEWLINE = np.arange(256) != ord("\n")
_CLASSES = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "symbols": b"#$%&*|<>=+~^_\\/@{}[]",
    "exclamations": b"!?",
    "stops": b".,;:",
    "newlines": b"\n",
}


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of features per text: shares of character classes, repeats and word lengths."""
    words, lines = find_words(data, bounds), find_words(data, bounds, _NOT_NEWLINE, fold_case=False)
    n_words = np.diff(words.first)
    some = np.maximum(n_words, 1)
    lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.first]
    n_bytes = np.maximum(np.diff(lengths), 1)
    columns = [np.log1p(n_words), n_bytes / some]
    for members in _CLASSES.values():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        count = np.concatenate(([0], np.cumsum(table[data])))[bounds]
        columns.append(np.diff(count) / n_bytes)
    pairs = words.keys[:-1] * np.uint64(3) + words.keys[1:]
    for keys, first, shorter in ((words.keys, words.first, 0), (pairs, words.first, 1), (lines.keys, lines.first, 0)):
        ends = (first[1:] - shorter).tolist()  # the last pair of a text begins at its last word but one
        distinct = [len(np.unique(keys[a : max(b, a)])) / max(b - a, 1) for a, b in zip(first[:-1].tolist(), ends, strict=True)]
        columns.append(np.array(distinct))
    return np.stack(columns, axis=1)


def with_features(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Features of every text, as ``doc_id`` and ``features``; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(data, bounds) for _, _, data, bounds in text_blocks(batch.column(1))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), matrix_lists(np.concatenate(rows))], names=["doc_id", "features"])

    id_type = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(compute, f"doc_id {id_type}, features array<double>")


class PreferenceModel:
    """Weights under which good texts beat bad ones, and the score that separates them.

    Without texts of both kinds (no weights) every text has the score ``constant``.
    """

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, constant: float = 1.0):
        self.mean = mean
        self.deviation = deviation
        self.constant = constant
        self.weights = None
        self.threshold = 0.0

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Features scaled to unit deviation, and their squares."""
        scaled = np.clip((features - self.mean) / self.deviation, -8, 8)
        return np.hstack([scaled, np.minimum(scaled**2, 16)])

    def strength(self, features: np.ndarray) -> np.ndarray:
        # Summed row by row: a matrix product rounds differently with the number of rows.
        return (self.expand(features) * self.weights).sum(axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold lies at ``GOOD_SCORE``."""
        if self.weights is None:
            return np.full(len(features), self.constant)
        return sigmoid(self.strength(features) - self.threshold + np.log(GOOD_SCORE / (1 - GOOD_SCORE)))


def _scale(known: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every feature, from exact decimal sums."""
    powers = [F.col("features")[i] if k == 1 else F.col("features")[i] * F.col("features")[i] for k in (1, 2) for i in range(width)]
    count, *sums = known.agg(F.count("*"), *[F.sum(power.cast("decimal(38,12)")) for power in powers]).first()
    means = [Fraction(total) / count for total in sums]
    spread = [float(square - mean * mean) for mean, square in zip(means[:width], means[width:], strict=True)]
    return np.array(means[:width], dtype=float), np.maximum(np.sqrt(np.maximum(spread, 0)), 1e-9)


def preference_pairs(known: DataFrame, n_bad: int, n_good: int) -> DataFrame:
    """Pairs of a good and a bad text, as their features ``good`` and ``bad``; every labelled text is in some.

    Both kinds are numbered in the order of a hash.  Each text of the larger kind
    meets the next few of the other, which begin again after the last: all of them
    in small tables, and enough for ``PAIRS_PER_TEXT`` pairs a labelled text in large ones.
    """
    placed = in_order(known, "quality-labelled", "label", F.xxhash64("doc_id"), "doc_id", "features")
    bad = placed.where("label = 0").select("place", F.col("features").alias("bad"))
    good = placed.where("label = 1").select((F.col("place") - n_bad).alias("place"), F.col("features").alias("good"))
    many, few, n_many, n_few = (good, bad, n_good, n_bad) if n_good >= n_bad else (bad, good, n_bad, n_good)
    each = min(n_few, -(-max(LEAST_PAIRS, PAIRS_PER_TEXT * (n_good + n_bad)) // n_many))
    met = F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda k: (F.col("place") * each + k) % n_few)
    return many.withColumn("place", F.explode(met)).join(few, "place").select("good", "bad")


def fit_preferences(known: DataFrame) -> PreferenceModel:
    """The model of all labelled texts (``doc_id``, ``features``, ``label``: 1 good, 0 bad).

    Each pair of a good and a bad text adds the logistic loss of the difference
    of their features, so only differences in score have a meaning.  The
    threshold is the score quantile at the share of bad texts.
    """
    n_bad, n_good, width = known.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1), F.max(F.size("features"))).first()
    if not n_bad or not n_good:
        return PreferenceModel(np.zeros(1), np.ones(1), constant=0.5 if n_bad else 1.0)
    model = PreferenceModel(*_scale(known, width))

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ahead = model.expand(list_rows(batch.column(0))) - model.expand(list_rows(batch.column(1)))
            yield pa.RecordBatch.from_arrays([matrix_lists(ahead), pa.array(np.ones(len(ahead), np.int32))], names=["features", "label"])

    pairs = preference_pairs(known, n_bad, n_good).mapInArrow(differences, "features array<double>, label int")
    pairs = stored(pairs, "quality-pairs")
    model.weights = fit_logistic(pairs, 2 * width, penalty=PENALTY * pairs.count())

    @F.pandas_udf("double")
    def strength(values: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(values.to_numpy())) if len(values) else [])

    ranked = in_order(known.select(strength("features").alias("strength")), "quality-strengths", "strength")
    cut = (n_bad + n_good - 1) * n_bad / (n_bad + n_good)
    around = sorted(row.strength for row in ranked.where(F.col("place").isin(int(cut), int(cut) + 1)).collect())
    model.threshold = float(np.interp(cut - int(cut), [0, 1], [around[0], around[-1]]))
    return model


def score_texts(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Quality score of every row of ``docs`` from all labels outside the held-out fold.

    A score depends on the row's text and the labelled texts alone.  Null texts
    count as empty, repeated rows score alike, and null ids are never held out.
    """
    features = stored(with_features(docs), "quality-features")
    labelled = training_labels(labels, "quality", folds, held_out).where("label IN (0, 1)")
    model = fit_preferences(stored(features.join(labelled, "doc_id"), "quality-known"))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_numpy())) if len(values) else [])

    return features.select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), score("features").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document."""
    scored = score_texts(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))

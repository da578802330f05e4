"""Labelled documents and the folds that scores are never learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text falls into ``fold``; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Every labelled id outside the held-out fold, as ``doc_id`` and ``label``."""
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
    return usable.select("doc_id", F.col(label).cast("int").alias("label"))

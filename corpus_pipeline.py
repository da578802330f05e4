"""Prepare a text corpus for training: filter, remove copies, mix the sources and pack sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewise.llm.exact_copies import drop_copies
from chargewise.llm.mixing import mix_rows
from chargewise.llm.packing import pack_documents
from chargewise.llm.quality_rules import keep_good_texts
from chargewise.llm.similar_texts import drop_similar
from chargewise.llm.tables import read_corpus_table, stored


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_texts(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target shares of their sources ask for."""
    return mix_rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

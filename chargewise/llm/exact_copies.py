"""Exact copies of texts: a Bloom filter finds hashes that may repeat, and only those rows are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.bit_filter import bitmaps, bits_for, with_bit
from chargewise.llm.tables import SPACES, read_corpus_table


def _slots(digest: Column, bits: int) -> list[Column]:
    """Two places in the filter, from two parts of the digest."""
    part = lambda start: F.conv(F.substring(digest, start, 12), 16, 10).cast("long") % F.lit(bits)
    return [part(1), part(13)]


def _flag_repeats(rows: DataFrame, bits: int) -> DataFrame:
    """Two passes over ``digest``: set the bits that at least two rows hit, then look every row up.

    The first pass shuffles counts of bits only, the second nothing.
    """
    hits = rows.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
    often = bitmaps(hits.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1"))
    for i, slot in enumerate(_slots(F.col("digest"), bits)):
        rows = with_bit(rows, slot, often, f"hit_{i}")
    return rows.select("doc", "digest", (F.col("hit_0") & F.col("hit_1")).alias("may_repeat"))


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group rows with equal texts, ignoring white space, and choose the one that stays.

    Returns each row of ``docs`` as struct ``doc`` with ``text_sha256``,
    ``keep_id``, ``group_size`` and ``kept``.  Null texts count as empty.  The
    longest original text stays, then the smallest id (null ids last); rows that
    repeat both id and text are one document and are all marked alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(F.translate(text, SPACES, ""), 256).alias("digest"))
    flagged = _flag_repeats(rows, bits_for(docs.count()))
    row_id, length = F.col(f"doc.{id_col}"), F.length(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")))
    rank = F.struct((-length).alias("length"), row_id.isNull().alias("unnamed"), row_id.alias("id"))

    alone = flagged.where(~F.col("may_repeat")).select(
        "doc", F.col("digest").alias("text_sha256"), row_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    repeated = flagged.where("may_repeat").select("doc", "digest", rank.alias("rank"))
    groups = repeated.groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    grouped = repeated.join(groups, "digest").select(
        "doc", F.col("digest").alias("text_sha256"), F.col("best.id").alias("keep_id"), "group_size", F.col("rank").eqNullSafe(F.col("best")).alias("kept")
    )
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each distinct text; rows without copies are never shuffled."""
    kept = mark_copies(docs, text_col, id_col).where("kept")
    alone, chosen = kept.where("group_size = 1"), kept.where("group_size > 1")
    return alone.select("doc.*").unionByName(chosen.dropDuplicates(["text_sha256"]).select("doc.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its group of equal texts and whether it stays."""
    marked = mark_copies(read_corpus_table(spark, data_dir, "documents"))
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")

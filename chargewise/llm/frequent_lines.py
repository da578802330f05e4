"""Lines that many documents share, counted batch by batch in sorted runs of line hashes.

The counts are kept in runs: tables of line hashes, bucketed and sorted by hash.
A new batch of documents is reduced to its distinct lines, merge-joined with the
runs to leave out lines whose fate they have settled already, and stored as a run
of its own.  As soon as a level holds a given number of runs, they are merged into
one run of the next level, so that their number grows with the logarithm of the
number of batches.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargewise.llm.bit_filter import bitmaps, bits_for, keep_listed, with_bit
from chargewise.llm.tables import SPACES, read_corpus_table, stored
from chargewise.session import new_state_dir
from chargewise.sources.versioned import VersionedTable

LINE = ["line_a", "line_b"]  # two independent 64-bit hashes
ROW = ["row_a", "row_b"]
#: Batches in which a whole table is taken in.
BATCHES = 4


class LineRuns:
    """Counts of lines in a lasting ``folder``: in how many documents each occurs, and the largest id among these.

    Counts are exact up to ``min_docs``; beyond it they may stay behind.  Every
    document belongs to one batch.  A batch is visible once its list of runs is
    committed, and one that is added again under the same name changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, merge_at: int = 4):
        self.spark, self.folder, self.min_docs, self.merge_at = spark, folder, min_docs, merge_at
        runs = StructType.fromDDL("level int, path string, buckets int, id_type string, batches array<string>")
        self.listed = VersionedTable(spark, f"{folder}/runs", runs)
        self.named: set[str] = set()

    def _write(self, counts: DataFrame, level: int, batches: list[str]) -> tuple:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run = (level, f"{self.folder}/run-{uuid.uuid4().hex[:12]}", buckets, counts.schema["last_id"].dataType.simpleString(), batches)
        counts.select(*LINE, "documents", "last_id").write.insertInto(self._table(run))
        return run

    def _table(self, run: tuple) -> str:
        """Name under which a run's files are known as a bucketed table in this session."""
        _, path, buckets, id_type, _ = run
        name = "line_" + path.rsplit("/", 1)[1].replace("-", "_")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (line_a BIGINT, line_b BIGINT, documents BIGINT, last_id {id_type}) USING parquet "
            f"CLUSTERED BY (line_a, line_b) SORTED BY (line_a, line_b) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.named.add(name)
        return name

    def unregister(self) -> None:
        """Take the runs' names out of the catalog; their files stay, and later calls name them again."""
        while self.named:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.named.pop()}")

    def _counts(self, run: tuple, least: int = 1) -> DataFrame:
        """A run's lines found in at least so many documents."""
        return self.spark.table(self._table(run)).where(F.col("documents") >= least)

    def _merged(self, runs: list[tuple]) -> DataFrame:
        """Summed counts; buckets that belong together are merged without a shuffle.

        Spark 4.1 mixes up the buckets of a union of whole tables, not those of filtered ones.
        """
        counts = self._counts(runs[0])
        for run in runs[1:]:
            counts = counts.unionByName(self._counts(run))
        return counts.groupBy(*LINE).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame, batch: str) -> None:
        """Count the lines (columns ``line_a``, ``line_b``, ``id``) of a batch of documents."""
        runs = [tuple(row) for row in self.listed.read().collect()]
        if any(batch in run[4] for run in runs):
            return
        own = lines.groupBy(*LINE).agg(F.count_distinct(F.struct("id")).alias("documents"), F.max("id").alias("last_id"))
        for run in runs:
            settled = self._counts(run, self.min_docs).alias("run")
            same = [own[name] == F.col(f"run.{name}") for name in LINE]
            own = own.join(settled, [*same, F.col("run.last_id") >= own["last_id"]], "left_anti")
        runs.append(self._write(own, 0, [batch]))
        level = 0
        while len(full := [run for run in runs if run[0] == level]) >= self.merge_at:
            merged = self._write(self._merged(full), level + 1, [name for run in full for name in run[4]])
            runs = [run for run in runs if run[0] != level] + [merged]
            level += 1
        self.listed.commit(self.spark.createDataFrame(runs, self.listed.schema))

    def frequent(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, with the largest id among these."""
        runs = [tuple(row) for row in self.listed.read().collect()]
        return self._merged(runs).where(F.col("documents") >= self.min_docs).select(*LINE, "last_id")


def _line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z as a-z."""
    key = F.btrim(line, F.lit(SPACES))
    folded = F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(key) == F.length(key), F.lower(key)).otherwise(folded)  # the first is faster


def _row_hashes(id_col: str, text: Column) -> list[Column]:
    """Names a row by its id and text; rows that repeat both share a fate."""
    return [F.xxhash64(F.col(id_col), text).alias("row_a"), F.xxhash64(text).alias("row_b")]


def long_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_chars: int = 20) -> DataFrame:
    """Hashes and places of all lines whose key has at least ``min_chars`` characters."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), *_row_hashes(id_col, text), F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
    keys = lines.select("id", *ROW, "place", _line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return keys.select("id", *ROW, "place", F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit(1), "key").alias("line_b"))


def _without(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places`` (ascending): the stretches between them, joined."""

    def stretches(lines: Column) -> Column:
        def stretch(i: Column) -> Column:
            begin = F.when(i == 0, 0).otherwise(F.get(places, i - 1) + 1)
            return F.slice(lines, begin + 1, F.coalesce(F.get(places, i), F.size(lines)) - begin)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), stretch)), "\n")

    # As the element of an array, the lines are split once and not for every stretch.
    return F.get(F.transform(F.array(F.split(text, "\n", -1)), stretches), F.lit(0))


def drop_frequent_lines(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    min_chars: int = 20,
    min_docs: int = 3,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents share from all of them but the one with the largest id.

    Returns each row of ``docs`` as struct ``doc`` with ``n_lines``, ``n_dropped``
    and ``kept_text``.  Lines are compared without white space at their ends and
    with A-Z as a-z; shorter ones than ``min_chars`` always stay.  A null or empty
    text is one empty line.  Rows with the same id are one document, and so are
    all rows without an id, which never keep a shared line.  Only rows that lose
    lines are shuffled with their texts.
    """
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("id"), F.lit(batches))
    lines = stored(long_lines(docs, text_col, id_col, min_chars).withColumn("part", part).sortWithinPartitions("part"), "lines")
    runs = LineRuns(spark, new_state_dir(spark, "line_runs"), min_docs)
    for number in range(batches):
        runs.add(lines.where(F.col("part") == number), str(number))
    frequent = stored(runs.frequent(), "frequent_lines")
    runs.unregister()
    shared = keep_listed(lines, "line_a", frequent).join(frequent, LINE).where(~F.col("id").eqNullSafe(F.col("last_id")))
    drops = stored(shared.groupBy(*ROW).agg(F.sort_array(F.collect_set("place")).alias("places")), "dropped_lines")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), *_row_hashes(id_col, text))
    size = bits_for(drops.count())
    slot = lambda: F.pmod(F.col("row_a"), F.lit(size))
    rows = with_bit(rows, slot(), bitmaps(drops.select(slot().alias("slot"))), "touched")
    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines")
    whole = rows.where(~F.col("touched")).select("doc", n_lines, F.lit(0).cast("long").alias("n_dropped"), F.col("text").alias("kept_text"))
    cut = rows.where("touched").join(drops, ROW, "left").select(
        "doc",
        n_lines,
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("kept_text"),
    )
    return whole.unionByName(cut)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its lines, those it loses as shared ones, and a digest of the rest."""
    kept = drop_frequent_lines(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

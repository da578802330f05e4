"""Mix sources to target shares: whole copies first, then a Pareto order sample of fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.tables import read_corpus_table, stored

#: Shares of the sources in code point order, repeated as often as needed.
SHARES = (5, 2, 1)
#: No source and no document may be used more often than this.
MOST_COPIES = 3
#: Parts into which the sampling order of a source is cut to find where its sample ends.
ORDER_PARTS = 4096


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, shares=SHARES, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words each source should give (``target``), from one row per source with its ``source_size``.

    Sources share the total by weight.  No target exceeds ``most_copies`` times
    the source: sources are taken in order of that limit per unit of weight, and
    one is limited exactly if an even share of what is left would exceed it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(s)) for s in shares]), (F.row_number().over(by_name) - 1) % len(shares))
    limit = F.col("source_size") * F.lit(float(most_copies))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    every = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, all_rows = every.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / weight_left)
    # The level after the last limited source is the first one that its source doesn't exceed.
    ranked = ranked.withColumn("limited", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.min(F.when(~F.col("limited"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(all_rows)["level"]
    target = F.when(F.col("limited"), F.col("limit")).otherwise(level * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def sample_mix(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
    preference: Column | None = None, seed: int = 17,
) -> DataFrame:
    """Decide how often the mix uses each row of ``docs``.

    Returns each row as struct ``doc`` with its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``.  Every document gets the whole
    copies that its source's target allows.  The remaining words come from a
    Pareto order sample: documents are ranked by their random odds over their
    odds of inclusion, and the first ones whose words make up the remainder get
    one more copy.  ``preference`` (positive, around 1) scales a document's odds.

    Random numbers come from the id, text and seed, so reruns agree, and rows that
    repeat both are used alike.  Null sources form one source; texts without
    words are used once for each whole copy.

    Only tables with one row per source are kept between the passes over
    ``docs``, so Spark joins them on the map side while they are small.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    random = (F.abs(F.xxhash64(F.col(id_col), text, F.lit(seed)) % F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        count_words(text).alias("size"),
        random.alias("random"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference"),
    )

    def ordered(sources: DataFrame) -> DataFrame:
        """Rows with their source's figures and their place between 0 and 1 in its sampling order."""
        chance = F.least(F.greatest(F.col("share") * F.col("preference"), F.lit(1e-9)), F.lit(1 - 1e-9))
        odds = (F.col("random") / (1 - F.col("random"))) / (chance / (1 - chance))
        named = sources.withColumnRenamed("source", "of")
        return rows.join(named, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", odds / (1 + odds))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.floor(rate + 1e-12)
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stored(
        targets.withColumn("whole", whole.cast("int")).withColumn("share", F.greatest(rate - whole, F.lit(0.0))), "mix-targets"
    )

    # Words in each part of a source's order show in which part its sample ends.
    part = F.least(F.floor(F.col("place") * ORDER_PARTS), F.lit(ORDER_PARTS - 1))
    parts = ordered(targets).groupBy(F.col("of").alias("source"), part.alias("part")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("part")
    last_parts = (
        parts.withColumn("upto", F.sum("words").over(upto))
        .join(targets.select(F.col("source").alias("of"), (F.col("share") * F.col("source_size")).alias("wanted")), F.col("source").eqNullSafe(F.col("of")))
        .where("upto > wanted")
        .groupBy("source")
        .agg(F.min(F.struct("part", (F.col("upto") - F.col("words")).alias("before"), "wanted")).alias("last"))
    )
    last_parts = stored(last_parts.select("source", "last.*"), "mix-parts")

    # Within that part, the last document is the one up to which the sum comes closest to what is wanted.
    ends = last_parts.select(F.col("source").alias("end_of"), F.col("part").alias("end_part"), "before", "wanted")
    in_part = ordered(targets).join(ends, F.col("source").eqNullSafe(F.col("end_of")) & (part == F.col("end_part")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place"))
    last_places = (
        in_part.select("of", "place", "size", "before", "wanted", "end_part", upto.alias("upto"))
        .groupBy("of", "end_part")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("wanted"), F.col("place"))).alias("end"))
        .select(F.col("of").alias("end_of"), F.coalesce("end", F.col("end_part") / ORDER_PARTS - 1e-15).alias("end"))
    )
    sources = targets.join(last_places, F.col("source").eqNullSafe(F.col("end_of")), "left").drop("end_of")
    sources = stored(sources, "mix-sources")
    extra = (F.col("share") > 0) & (F.col("place") <= F.coalesce("end", F.lit(1.0)))
    return ordered(sources).select(
        "doc", "size", "source_size", "target", (F.col("whole") + extra.cast("int")).alias("copies")
    )


def mix_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`sample_mix` uses it."""
    mixed = sample_mix(docs, **options).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = sample_mix(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc.doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
    )

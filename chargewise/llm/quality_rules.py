"""Quality rules as a ledger: measure each text once, keep one failure bit per rule, judge by policy.

A policy is a version name and the set of rules that count.  Changing a policy,
or asking what a rule alone removes, needs only the stored bits, not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.tables import read_corpus_table

SYMBOLS = "#*$%&|<>"

#: Rule name to the condition under which a text fails it; a rule's bit is its place here.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 7 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "long_words": "word_chars > 20 * n_words",
}

#: Policy version to the rules in force.
POLICIES = {
    "length_and_repeats": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}


def rule_mask(rules) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice in the text.

    Each run is one integer, its hash with its place in the lowest bits.  Once
    they are sorted, equal runs are neighbours; the places found again are sorted
    once more, and each adds the words that the next one doesn't cover.  Plain
    integers sort several times faster than pairs; a text of 20,000 words leaves
    49 bits to the hash.
    """
    n_runs = F.size(words) - 2

    def repeated(size: Column) -> Column:
        """``size``: the power of two above the largest place."""
        runs = F.transform(
            F.sequence(F.lit(1), n_runs),
            lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).bitwiseAND(-size).bitwiseOR(i),
        )
        return _once(F.sort_array(runs), lambda found: _covered(F.array_compact(F.zip_with(
            found, F.slice(found, 2, n_runs), lambda a, b: F.when(a.bitwiseXOR(b).between(F.lit(0), size - 1), F.array(a, b))
        )), size))

    size = F.pow(F.lit(2.0), F.floor(F.log2(n_runs.cast("double"))) + 1).cast("long")
    return F.when(n_runs >= 2, _once(size, repeated)).otherwise(F.lit(0))


def _covered(pairs: Column, size: Column) -> Column:
    """Words covered by runs of three words that start at the places in ``pairs``."""
    places = F.array_sort(F.array_distinct(F.transform(F.flatten(pairs), lambda run: run.bitwiseAND(size - 1).cast("int"))))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda seen, place: F.struct((seen["words"] + F.least(F.lit(3), place - seen["last"])).alias("words"), place.alias("last")),
    )["words"]


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the row itself as struct ``doc``, its measurements and ``failed`` bits.

    Null texts count as empty and fail ``few_words``.  Columns of ``docs`` stay
    inside ``doc``, so their names can't clash with the measurements.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = F.expr(f"trim(BOTH ' \\t\\n\\u000b\\f\\r' FROM coalesce(`{text_col}`, ''))")
    words = F.when(cut == "", F.array().cast("array<string>")).otherwise(F.split(cut, r"[ \t\n\x0B\f\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counts = _once(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    line_counts = _once(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        ),
    )
    measured = docs.select(
        F.struct("*").alias("doc"),
        counts.alias("counts"),
        line_counts.alias("line_counts"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[ \t\n\x0B\f\r]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select("doc", "counts.*", "line_counts.*", "word_chars", "n_symbols", "n_capitals")
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def passes(policy: str = "standard") -> Column:
    """Whether a measured row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def keep_good_texts(docs: DataFrame, policy: str = "standard", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with their own columns."""
    return measure_texts(docs, text_col).where(passes(policy)).select("doc.*")


def ablation(measured: DataFrame, policy: str = "standard") -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it removes.

    Dropping a rule from the policy would bring back exactly ``only_this`` texts.
    """
    mask = rule_mask(POLICIES[policy])
    in_force = F.col("failed").bitwiseAND(F.lit(mask))
    by_bits = measured.groupBy(in_force.alias("bits")).agg(F.count("*").alias("texts"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit")) for r in POLICIES[policy]]))
    return (
        by_bits.select("bits", "texts", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("texts")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("only_this"),
        )
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    measured = measure_texts(read_corpus_table(spark, data_dir, "documents"))
    base = rule_mask(POLICIES["length_and_repeats"])
    return measured.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
        passes("standard").alias("kept"),
        "failed",
    )

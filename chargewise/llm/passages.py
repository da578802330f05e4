"""Remove passages that repeat across a corpus, sentence by sentence, keeping the earliest occurrence.

Lines are cut into sentences, the smallest paragraphs, because copied passages
often start and end inside a line.  Short sentences, such as verse, list items or
lines of code, are compared together with their neighbours.  A digest covers words
only, so case, punctuation and spacing don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.tables import read_corpus_table
from chargewise.llm.words import LETTERS_AND_DIGITS, find_words, run_keys, text_blocks

#: Shorter sentences recur by chance, so they are compared together with their neighbours.
UNIT_WORDS = 6
#: Repeated sentences are removed where at least so many of their words stand together,
#: so licence lines and headings stay.
PASSAGE_WORDS = 20

_ENDS_UNIT = np.zeros(256, dtype=bool)
_ENDS_UNIT[[*b".!?\n"]] = True


def text_units(data: np.ndarray, bounds: np.ndarray, least_words: int = UNIT_WORDS) -> tuple[np.ndarray, ...]:
    """Units of a block of texts: text number, first word's place in the text, first and last character, words, two digests, and
    whether it is one short sentence over and over.

    A unit is a sentence of at least ``least_words``, or a shorter one with as many
    whole sentences after it, or before it, as that takes.  So all sentences of a
    repeated passage are in some unit that lies within the passage.
    """
    words = find_words(data, bounds, LETTERS_AND_DIGITS)
    if not len(words.keys):
        return (np.zeros(0, dtype=np.int64),) * 8
    sentence = np.cumsum(_ENDS_UNIT[data])[words.starts]
    text = np.searchsorted(words.first, np.arange(len(words.keys)), side="right") - 1
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(sentence) != 0) | (np.diff(text) != 0))))
    ends = np.append(begins[1:], len(words.keys))
    # Sentences first..last of each unit, once from every first and once from every last sentence.
    every = np.arange(len(begins))
    first = np.concatenate((every, np.searchsorted(begins, ends - least_words, side="right") - 1))
    last = np.concatenate((np.searchsorted(ends, begins + least_words), every))
    inside = (first >= 0) & (last < len(begins))
    first, last = first[inside], last[inside]
    first, last = np.divmod(np.unique((first * len(begins) + last)[text[begins[first]] == text[begins[last]]]), len(begins))
    keys = run_keys(words.keys, begins, ends)
    same = np.concatenate(([0], np.cumsum(keys[1:] == keys[:-1])))
    chant = (last > first) & (same[last] - same[first] == last - first)
    begins, ends = begins[first], ends[last]
    digests = [run_keys(words.keys, begins, ends, salt).view(np.int64) for salt in (1, 2)]
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    owner = text[begins]
    start = characters[words.starts[begins]] - characters[bounds[owner]]
    end = characters[words.ends[ends - 1]] - characters[bounds[owner]]
    return owner, begins - words.first[owner], start, end, ends - begins, *digests, chant.astype(np.int64)


def repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id``, ``start`` and ``end`` in characters, ``n_words``, and ``keep_ids``.

    Documents rank by id (null last); the first occurrence of a sentence stays and
    ``keep_ids`` names the documents that hold it.  Repeated units that touch or
    overlap form one passage.  One short sentence over and over repeats other documents
    only, not itself.  Null texts count as empty.
    """
    id_type = dict(docs.dtypes)[id_col]
    names = ["doc_id", "row", "word", "start", "end", "n_words", "a", "b", "chant"]

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, bounds in text_blocks(batch.column(1)):
                owner, *rest = text_units(data, bounds)
                row = np.diff(bounds)[owner]  # the text's length tells apart most rows with the same id
                ids = batch.column(0).take(pa.array(owner + begin))
                yield pa.RecordBatch.from_arrays([ids, pa.array(row), *map(pa.array, rest)], names=names)

    schema = f"doc_id {id_type}, " + ", ".join(f"{name} long" for name in names[1:])
    found = docs.select(id_col, text_col).mapInArrow(units, schema)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    first = found.groupBy("a", "b").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = found.join(first, ["a", "b"]).where(~rank.eqNullSafe(F.col("first")))
    again = again.where(~(F.col("chant").cast("boolean") & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))))
    # A passage ends where the next repeated unit begins after a gap.
    in_text = Window.partitionBy("doc_id", "row").orderBy("word", "n_words")
    after = F.col("word") + F.col("n_words")
    reach = F.max(after).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    parted = again.withColumn("parted", (F.col("word") > reach).cast("int"))
    runs = parted.withColumn("run", F.coalesce(F.sum("parted").over(in_text), F.lit(0)))
    passages = runs.groupBy("doc_id", "row", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max(after) - F.min("word")).alias("n_words"),
        F.sort_array(F.collect_set("first.doc_id")).alias("keep_ids"),
    )
    return passages.where(F.col("n_words") >= passage_words).select("doc_id", "start", "end", "n_words", "keep_ids")


def remove_passages(docs: DataFrame, passages: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the passages cut out of their texts; ``kept_spans`` has the original offsets of what is left.

    Ids are expected to be unique.
    """
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), "cuts")
    rows = docs.select(F.struct("*").alias("doc")).join(cuts, F.col(f"doc.{id_col}") == F.col("cut_id"), "left")
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    no_cuts = F.array().cast("array<struct<start: bigint, end: bigint>>")
    cuts = F.coalesce("cuts", no_cuts)
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(cuts, lambda cut: cut["end"]))
    ends = F.concat(F.transform(cuts, lambda cut: cut["start"]), F.array(F.length(text).cast("long")))
    spans = F.filter(F.arrays_zip(begins.alias("start"), ends.alias("end")), lambda span: span["end"] > span["start"])
    rows = rows.select("doc", text.alias("whole"), spans.alias("kept_spans"))
    left = F.array_join(F.transform("kept_spans", lambda s: F.substring(F.col("whole"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))), "")
    return rows.select("doc.*", left.alias("_left"), "kept_spans").withColumn(text_col, F.col("_left")).drop("_left")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that repeats an earlier document's, with its place in the original text."""
    return repeated_passages(read_corpus_table(spark, data_dir, "documents"))

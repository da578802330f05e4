"""Phrases whose words belong together, counted with stripes.

A stripe belongs to a phrase, the prefix, and counts what follows it.  Tasks build
stripes of their texts, and stripes of the same prefix are merged entry by entry.
Merged stripes give the counts of all phrases that are one word longer, and from
these come the totals of the next prefixes and, for every phrase, its most frequent
extension.  Stripes of longer prefixes hold only what can still be frequent: both
the prefix and the phrase that ends with the next word have to be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.bit_filter import bitmaps, bits_for
from chargewise.llm.tables import read_corpus_table, stored
from chargewise.llm.words import find_words, mix, text_blocks

#: White space that parts words, and characters that no phrase spans.
GAPS = b"\x20\x09"
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_IN_WORD = np.array([byte not in GAPS + BREAKS for byte in range(256)])
_IS_BREAK = np.array([byte in BREAKS for byte in range(256)])
_LOWER = np.array([byte + 32 if chr(byte) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else byte for byte in range(256)], dtype=np.uint8)

#: A prefix with more than this share of all words has its stripe split among several tasks.
HOT_SHARE = 0.001
#: Largest filter of frequent phrases, in bits; a fuller one lets more rare phrases into the shuffle.
FILTER_BITS = 1 << 28
_HELD_PAIRS = 1 << 22  # occurrences combined at once in a task
_ROW_ENTRIES = 256  # entries of a stripe in one row; longer stripes take several rows

_STRIPES = "prefix bigint, part int, suffixes array<bigint>, counts array<bigint>"


def _language_code(lang: str) -> int:
    return int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of blocks of texts: (bytes, languages, words, ids, whether the next word follows in the same piece).

    An id stands for a word in a language.
    """
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        codes = {lang: _language_code(lang) for lang in set(langs.tolist())}
        coded = np.array([codes[lang] for lang in langs.tolist()], dtype=np.uint64)
        for row, stop, data, bounds in text_blocks(batch.column(0)):
            words = find_words(data, bounds, _IN_WORD)
            size = np.diff(words.first)
            ids = mix(words.keys + np.repeat(coded[row:stop], size))
            piece = np.cumsum(_IS_BREAK[data])[words.starts]
            follows = np.zeros(len(ids), dtype=bool)
            follows[:-1] = piece[1:] == piece[:-1]
            follows[words.first[1:][size > 0] - 1] = False
            yield data, np.repeat(langs[row:stop], size), words, ids, follows


def _phrases(ids: np.ndarray, follows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the phrases of ``size`` words that begin at each word, and whether one does."""
    keys, whole = ids, np.ones(len(ids), dtype=bool)
    for _ in range(size - 1):
        keys, whole = _joined(keys[:-1], keys[1:]), whole[1:] & follows[: len(keys) - 1]
    return keys, whole


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the phrase that begins with ``prefix`` and, one word later, ends with ``suffix``."""
    return mix(prefix * np.uint64(3) + suffix)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, langs, words, ids, _ in _blocks(batches):
        found, at, counts = np.unique(ids, return_index=True, return_counts=True)
        sizes = (words.ends - words.starts)[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(words.starts[at] - offsets[:-1], sizes)
        text = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[data[places]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(langs[at], pa.string()), text, pa.array(counts)], names=["key", "lang", "phrase", "n"]
        )


def _combined(prefix: np.ndarray, suffix: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct pairs with their summed counts."""
    order = np.argsort(_joined(prefix, suffix))
    prefix, suffix = prefix[order], suffix[order]
    if not len(order):
        return prefix, suffix, np.zeros(0, dtype=np.int64)
    new = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])]))
    sums = np.diff(np.append(new, len(order))) if counts is None else np.add.reduceat(counts[order], new)
    return prefix[new], suffix[new], sums


def _stripe_rows(prefix: np.ndarray, suffix: np.ndarray, counts: np.ndarray, hot: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Stripes of the pairs; those of ``hot`` prefixes (sorted) are split into ``parts`` by what follows."""
    part = np.zeros(len(prefix), dtype=np.int32)
    if len(hot):
        at = np.minimum(np.searchsorted(hot, prefix), len(hot) - 1)
        split = hot[at] == prefix
        part[split] = suffix[split] % parts[at[split]]
    order = np.lexsort((part, prefix))
    prefix, part, suffix, counts = prefix[order], part[order], suffix[order], counts[order]
    new = np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])])[: len(prefix)]
    begins = np.flatnonzero(new)
    place = np.arange(len(prefix)) - np.repeat(begins, np.diff(np.append(begins, len(prefix))))
    begins = np.flatnonzero(place % _ROW_ENTRIES == 0)
    offsets = pa.array(np.append(begins, len(prefix)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(prefix[begins].view(np.int64)),
            pa.array(part[begins]),
            pa.ListArray.from_arrays(offsets, pa.array(suffix.view(np.int64))),
            pa.ListArray.from_arrays(offsets, pa.array(counts)),
        ],
        names=["prefix", "part", "suffixes", "counts"],
    )


def _merged_stripes(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Merge stripes that come sorted by prefix and part; only entries of at least ``min_count`` remain."""

    def entries(prefix: np.ndarray, suffix: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        often = counts >= min_count
        columns = [_joined(prefix, suffix)[often], prefix[often], suffix[often]]
        return pa.RecordBatch.from_arrays(
            [*[pa.array(column.view(np.int64)) for column in columns], pa.array(counts[often])], names=["key", "prefix", "suffix", "n"]
        )

    none = np.zeros(0, dtype=np.uint64)
    held, held_part = (none, none, none.view(np.int64)), -1
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(2).value_lengths().to_numpy()
        prefixes, parts = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        prefix = np.repeat(prefixes, sizes)
        suffix = batch.column(2).flatten().to_numpy().view(np.uint64)
        counts = batch.column(3).flatten().to_numpy()
        if len(held[0]) and (held[0][0] != prefixes[0] or held_part != parts[0]):
            yield entries(*held)
            held = none, none, none.view(np.int64)
        last = np.repeat((prefixes == prefixes[-1]) & (parts == parts[-1]), sizes)
        pairs = [np.concatenate(pair) for pair in zip(held, (prefix, suffix, counts), strict=True)]
        last = np.concatenate([np.full(len(held[0]), last.all()), last])
        yield entries(*_combined(*[column[~last] for column in pairs]))
        held, held_part = _combined(*[column[last] for column in pairs]), parts[-1]
    yield entries(*held)


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Bit filter of the column ``key``, at most ``FILTER_BITS`` large."""
    size = min(bits_for(keys.count()), FILTER_BITS)
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in bitmaps(keys.select(F.col("key").bitwiseAND(F.lit(size - 1)).alias("slot"))).toLocalIterator():
        begin = row["chunk"] * len(row["bitmap"])
        bits[begin : begin + len(row["bitmap"])] = np.frombuffer(row["bitmap"], dtype=np.uint8)[: len(bits) - begin]
    return bits


def _listed(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(8 * len(bits) - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _longer_phrases(texts: DataFrame, phrases: DataFrame, size: int, words: int, min_count: int) -> DataFrame:
    """Phrases one word longer than ``phrases`` (of ``size`` words), found at least ``min_count`` times."""
    spark = texts.sparkSession
    bits = spark.sparkContext.broadcast(_filter_of(phrases))
    share = max(HOT_SHARE * words, 1)
    hot_rows = phrases.where(F.col("n") > share).select("key", "n").collect()  # at most 1 / HOT_SHARE rows
    hot = np.array([row["key"] for row in hot_rows], dtype=np.int64).view(np.uint64)
    parts = np.array([row["n"] // share + 1 for row in hot_rows], dtype=np.uint64)
    hot, parts = hot[np.argsort(hot)], parts[np.argsort(hot)]

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes, suffixes, held = [], [], 0
        for _, _, _, ids, follows in _blocks(batches):
            keys, whole = _phrases(ids, follows, size)
            often = whole & _listed(keys, bits.value)
            at = np.flatnonzero(often[:-1] & often[1:] & follows[: max(len(keys) - 1, 0)])
            prefixes.append(keys[at])
            suffixes.append(keys[at + 1])
            held += len(at)
            if held >= _HELD_PAIRS:
                yield _stripe_rows(*_combined(np.concatenate(prefixes), np.concatenate(suffixes)), hot, parts)
                prefixes, suffixes, held = [], [], 0
        if held:
            yield _stripe_rows(*_combined(np.concatenate(prefixes), np.concatenate(suffixes)), hot, parts)

    found = texts.mapInArrow(stripes, _STRIPES).repartition("prefix", "part").sortWithinPartitions("prefix", "part")
    merged = found.mapInArrow(lambda batches: _merged_stripes(batches, min_count), "key bigint, prefix bigint, suffix bigint, n bigint")
    head, tail = phrases.alias("head"), phrases.alias("tail")
    named = merged.alias("new").join(head, F.col("new.prefix") == F.col("head.key")).join(tail, F.col("new.suffix") == F.col("tail.key"))
    return stored(
        named.select(
            "new.*",
            "head.lang",
            F.concat_ws(" ", "head.phrase", "tail.last_word").alias("phrase"),
            "tail.last_word",
            F.concat("head.heads", F.array("head.n")).alias("heads"),
            F.concat(F.array("tail.n"), "tail.tails").alias("tails"),
        ),
        f"phrases_{size + 1}",
    )


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
) -> DataFrame:
    """Phrases of 2 to ``max_words`` words found at least ``min_count`` times in a language, scored by how firmly they hold together.

    Returns ``lang``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of the
    two parts at the weakest cut), ``n`` (words of the language) and ``score``, a
    million times the Dice coefficient of the parts, rounded down.  A phrase is left
    out if a longer one holds at least ``covered_percent`` of its occurrences.
    A-Z count as a-z; a phrase spans neither punctuation nor lines.  A null language
    counts as ``und``, a null text as empty, a repeated row as often as it occurs.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_count_words, "key bigint, lang string, phrase string, n bigint")
    words = stored(words.groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    no_parts = F.array().cast("array<bigint>")
    levels = [
        words.where(F.col("n") >= min_count).select("*", F.col("phrase").alias("last_word"), no_parts.alias("heads"), no_parts.alias("tails"))
    ]
    for length in range(1, max_words):
        levels.append(_longer_phrases(texts, levels[-1], length, size, min_count))

    kept = []
    for level, phrases in enumerate(levels[1:], start=1):
        if level + 1 < len(levels):
            longer = levels[level + 1]
            around = longer.select(F.col("prefix").alias("key"), "n").unionByName(longer.select(F.col("suffix").alias("key"), "n"))
            most = around.groupBy("key").agg(F.max("n").alias("most"))
            covered = F.coalesce(100 * F.col("most") >= covered_percent * F.col("n"), F.lit(False))
            phrases = phrases.join(most, "key", "left").where(~covered)
        kept.append(phrases.select("lang", "phrase", "n", "heads", "tails"))
    found = kept[0]
    for phrases in kept[1:]:
        found = found.unionByName(phrases)
    cuts = F.expr("""transform(heads, (l, k) -> named_struct(
        'score', (CAST(n AS DECIMAL(30, 0)) * 2000000) div (l + tails[k]), 'cut', k, 'l', l, 'r', tails[k]))""")
    scored = found.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("weakest"))
    return scored.join(totals, "lang").select("lang", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")


def firmest_phrases(docs: DataFrame, per_language: int = 2000) -> DataFrame:
    """The collocations of each language with the highest scores, ranked from 1.

    Equal scores go by count, then by the phrase.  Phrases are ranked in groups first, so
    that no task sees all phrases of a language.
    """
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = stored(collocations(docs), "collocations").withColumn("_group", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for keys in (["lang", "_group"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language of the documents."""
    return firmest_phrases(read_corpus_table(spark, data_dir, "documents"))

"""Link texts whose sets of five-word runs are similar, and group all that links connect.

Each text is a point: its runs are hashed into groups, and the group counts are
its coordinates.  Two texts share at most the sum of the smaller coordinates, so
an R-tree over the points leaves out pairs that can't be similar enough; the sets
of the others are compared exactly.

In count space unrelated texts lie about equally far apart, so one tree over a
whole corpus could not be cut into tasks.  The forest here has one tree for each
neighbourhood: texts that agree in some band of min-wise hashes, and whatever
those agree with.  A pair at the least similarity misses all bands with a
probability of 6e-10, more similar pairs with a lower one.

Unrelated texts that share a header are chained into neighbourhoods that grow
with the corpus, though few of them agree in any one band.  A neighbourhood too
large for one task is therefore compared band by band where that takes fewer
texts than comparing it in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.bit_filter import keep_listed
from chargewise.llm.tables import connected_groups, read_corpus_table, stored
from chargewise.llm.words import find_words, mix, shingles, text_blocks

#: Least similarity, in percent: shared runs over all runs of both texts.
LEAST_PERCENT = 75
BANDS, BAND_HASHES = 56, 4
#: Texts that a task compares with each other, and runs of words that they have together.
TREE_TEXTS = 3_000
TREE_RUNS = 8_000_000
LEAF = 32

_HASHES = (mix(np.arange(1_000, 1_000 + BANDS * BAND_HASHES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BAND_PLACES = mix(np.arange(2_000, 2_000 + BAND_HASHES, dtype=np.uint64)) | np.uint64(1)


def band_keys(runs: np.ndarray) -> np.ndarray:
    """Keys of the bands of min-wise hashes of one text's runs."""
    short = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_HASHES), np.iinfo(np.uint32).max, dtype=np.uint32)
    for begin in range(0, len(short), 2048):
        np.minimum(least, (_HASHES[:, None] * short[None, begin : begin + 2048]).min(axis=1), out=least)
    bands = (least.reshape(BANDS, BAND_HASHES).astype(np.uint64) * _BAND_PLACES).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row: ``doc_id``, number of distinct runs, a key of the whole set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands = [], [], []
            for _, _, data, bounds in text_blocks(batch.column(1)):
                for runs in shingles(find_words(data, bounds)):
                    sizes.append(len(runs))
                    # Two sums over differently mixed runs identify the set.
                    both = (int(mix(runs + np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2))
                    sets.append(b"".join(part.to_bytes(8, "little") for part in both))
                    bands.append(band_keys(runs) if len(runs) else np.zeros(0, dtype=np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "set_key", "bands"])

    id_type = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(sign, f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>")


def least_shared(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
    """Runs that sets of sizes ``a`` and ``b`` must share at least: p (a + b) / (100 + p), rounded up."""
    return -(-LEAST_PERCENT * (a + b) // (100 + LEAST_PERCENT))


class CountTree:
    """An R-tree over group counts: nodes hold the largest counts and the smallest size below them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        # Enough groups that unrelated runs rarely meet in one.
        groups = 1 << int(np.clip(np.log2(max(np.median(sizes), 1)), 5, 10))
        self.counts = np.zeros((len(sets), groups), dtype=np.int32)
        for row, runs in zip(self.counts, sets, strict=True):
            row += np.bincount((runs & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.int32)
        self.sizes = sizes
        # Neighbours in size, then in their fullest group, share a leaf.
        self.order = np.lexsort((self.counts.argmax(axis=1), sizes))
        starts = np.arange(0, len(sets), LEAF)
        self.most = np.maximum.reduceat(self.counts[self.order], starts, axis=0)
        self.least_size = np.minimum.reduceat(sizes[self.order], starts)
        self.upper = np.arange(0, len(starts), LEAF)
        self.upper_most = np.maximum.reduceat(self.most, self.upper, axis=0)
        self.upper_size = np.minimum.reduceat(self.least_size, self.upper)

    def near(self, i: int) -> np.ndarray:
        """Texts that may be similar to text ``i``, by the bound on shared runs."""
        point, size = self.counts[i], self.sizes[i]

        def fits(most: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return np.minimum(most, point).sum(axis=1) >= least_shared(size, sizes)

        def below(nodes: np.ndarray, end: int) -> np.ndarray:
            spread = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            return spread[spread < end]

        leaves = below(np.flatnonzero(fits(self.upper_most, self.upper_size)), len(self.most))
        leaves = leaves[fits(self.most[leaves], self.least_size[leaves])]
        found = self.order[below(leaves, len(self.sets))]
        return found[fits(self.counts[found], self.sizes[found])]

    def similar(self, i: int, j: int) -> bool:
        """Whether two texts are similar, by their whole sets."""
        a, b = self.sets[i], self.sets[j]
        at = np.searchsorted(b, a)
        at[at == len(b)] = 0
        return int((b[at] == a).sum()) >= least_shared(len(a), len(b))

    def groups(self) -> np.ndarray:
        """For each text, a representative of the group that links connect it with.

        Texts that are in one group already need no comparison, so a group of
        near copies costs about one comparison per text.
        """
        root = np.arange(len(self.sets))
        for i in range(len(self.sets)):
            near = self.near(i)
            near = near[near < i]
            while len(near := near[root[near] != root[i]]):
                j = near[-1]
                if self.similar(i, j):
                    root[root == root[i]] = root[j]
                else:
                    near = near[:-1]
        return root


def compare_neighbourhoods(texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar texts within each ``cell`` of ``doc_id``, ``text``."""

    def link(table: pa.Table) -> pa.Table:
        ids = np.concatenate([chunk.to_numpy(zero_copy_only=False) for chunk in table["doc_id"].chunks])
        sets = [s for chunk in table["text"].chunks for _, _, data, bounds in text_blocks(chunk) for s in shingles(find_words(data, bounds))]
        root = CountTree(sets).groups()
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return texts.groupBy("cell").applyInArrow(link, "a long, b long")


def comparison_cells(near: DataFrame, agreed: DataFrame) -> DataFrame:
    """Assign texts to cells of bounded size, so that texts which agree in a band share a cell.

    ``near`` has the neighbourhood (``root``) and ``n_shingles`` of each ``doc_id``,
    ``agreed`` each ``band`` that a ``doc_id`` shares with others.  A group is a whole
    neighbourhood or the texts of one band in it; a cell compares two blocks of a group.
    """
    n_blocks = F.ceil(F.greatest(F.count("*") / (TREE_TEXTS / 2), F.sum("n_shingles") / (TREE_RUNS / 2))).cast("int")
    whole = stored(near.groupBy("root").agg(F.count("*").alias("texts"), n_blocks.alias("blocks")), "neighbourhood-sizes")
    large = near.join(whole.where("blocks > 1").select("root"), "root")
    banded = stored(agreed.join(large, "doc_id").select("doc_id", "root", "band", "n_shingles"), "large-neighbourhoods")
    # Near copies agree in many bands; of bands with the same texts, one is enough.
    same = [F.bit_xor(F.xxhash64("doc_id", F.lit(salt))).alias(f"texts_{salt}") for salt in (1, 2)]
    bands = banded.groupBy("root", "band").agg(F.count("*").alias("texts"), n_blocks.alias("blocks"), *same)
    bands = stored(bands.groupBy("root", "texts", "blocks", "texts_1", "texts_2").agg(F.min("band").alias("band")), "distinct-bands")
    by_band = bands.groupBy("root").agg(F.sum(F.col("texts") * F.col("blocks")).alias("sent"))
    by_band = stored(by_band.join(whole, "root").where("sent < texts * blocks").select("root"), "compared-by-band")

    in_whole = near.join(whole, "root").join(by_band, "root", "left_anti").withColumn("band", F.lit(None).cast("long"))
    in_bands = banded.join(by_band, "root", "left_semi").join(bands.select("band", "blocks"), "band")
    columns = ["doc_id", "root", "band", "blocks"]
    members = in_whole.select(columns).unionByName(in_bands.select(columns))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = members.select("doc_id", "root", "band", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return pairs.select("doc_id", F.struct("root", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("cell"))


def similar_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """For every row with an integer id: ``n_shingles`` and ``component_id``, the smallest connected id.

    Texts without words, and null texts, link with nothing.  Rows that repeat an id
    count as one text each and share its component.  Rows with a null id stay alone,
    with a null component.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(signatures(named), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")

    # Equal sets are one text from here on.
    sets = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = stored(sets, "text-sets")
    keys = sets.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = stored(shared.select("band", "least"), "shared-bands")
    agreed = stored(keep_listed(keys, "band", shared).join(shared, "band"), "agreeing-texts")
    roots = connected_groups(agreed.where("doc_id > least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    sized = sets.groupBy(F.col("first_id").alias("doc_id")).agg(F.max("n_shingles").alias("n_shingles"))
    near = stored(roots.withColumnRenamed("node", "doc_id").join(sized, "doc_id"), "neighbourhoods")
    cells = stored(comparison_cells(near, agreed), "cells")
    texts = keep_listed(named, "doc_id", cells.select("doc_id")).join(cells, "doc_id")
    links = compare_neighbourhoods(texts.select("cell", "doc_id", "text"))

    same = usable.join(sets.select("set_key", "first_id"), "set_key").where("doc_id > first_id")
    same = same.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_groups(links.unionByName(same))
    joined = signed.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of similar texts: the one with the smallest id."""
    groups = similar_groups(docs, text_col, id_col)
    extra = groups.where("doc_id > component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(extra, id_col, "left_anti").select(docs.columns)


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and group of similar texts of every document."""
    return similar_groups(read_corpus_table(spark, data_dir, "documents"))

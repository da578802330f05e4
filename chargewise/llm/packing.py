"""Pack tokenised documents into as few fixed-length sequences as possible.

Lengths are small integers, so the packing problem is solved on their counts:
its size depends on the sequence length, never on the number of documents.
Spark tokenises, ranks the pieces of each length and places them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.tables import read_corpus_table, stored
from chargewise.llm.tokens import WordTokenizer
from chargewise.llm.words import text_blocks

CAPACITY = 4096
END_OF_DOCUMENT = 1

PIECE_SCHEMA = "{id} {type}, copy long, piece int, start long, length long, ids binary, task long, nth long"


class Pattern(NamedTuple):
    """``times`` sequences that each hold ``items``: (length, how many), ..."""

    times: int
    items: tuple[tuple[int, int], ...]


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Sequences that some best packing contains, and the counts that remain.

    From the longest piece down, a set with the piece is fixed if it dominates every
    other: alone if nothing fits beside it; with a piece that fills the sequence
    exactly; or with the longest piece that fits, if no two pieces that fit together
    are longer than it and no three fit.  Pieces for which no set dominates stay,
    and count as partners of the shorter ones.
    """
    left = {size: n for size, n in counts.items() if n}
    order = sorted(left)
    fixed = []

    def fix(times: int, *items: tuple[int, int]) -> None:
        fixed.append(Pattern(times, items))
        for size, each in items:
            left[size] -= times * each
            if not left[size]:
                del left[size]
                order.pop(bisect_left(order, size))

    for size in sorted(left, reverse=True):
        room = capacity - size
        while n := left.get(size, 0):
            at = bisect_left(order, room + 1) - 1
            if at >= 0 and order[at] == size and n == 1:  # no second piece of this length
                at -= 1
            if at < 0:
                fix(n, (size, 1))
                continue
            partner, smallest = order[at], order[0]
            second = smallest if left[smallest] > 1 else (order[1] if len(order) > 1 else capacity)
            if partner != room and smallest + second <= room and not _pair_dominates(order, left, room, partner):
                break
            if partner == size:
                fix(n // 2, (size, 2))
            else:
                fix(min(n, left[partner]), (size, 1), (partner, 1))
    return fixed, left


def _pair_dominates(order: list[int], left: dict[int, int], room: int, partner: int) -> bool:
    """Whether no three pieces fit into ``room`` and no two that fit are longer than ``partner``."""
    if 3 * order[0] <= room:
        return False
    high = len(order) - 1
    for low, size in enumerate(order):
        while high >= low and order[high] + size > room:
            high -= 1
        if high < low:
            break
        if order[high] + size > partner and (high > low or left[size] > 1):
            return False
    return True


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack longest first, each piece into the fullest sequence that has room, many alike at a time."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, pattern: Pattern) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append(pattern)

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                pattern = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, pattern = capacity, Pattern(n, ())
            each = min(room // size, n)
            times = min(pattern.times, n // each)
            put(room - each * size, Pattern(times, (*pattern.items, (size, each))))
            n -= each * times
            if pattern.items and pattern.times > times:
                put(room, Pattern(pattern.times - times, pattern.items))
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Sequences for all pieces, given how many there are of each length.

    Best-fit is not monotone: now and then it needs one sequence more for the pieces
    that the reduction leaves than it saves, so the shorter of both plans is taken.
    """
    fixed, rest = fix_dominating_sets(counts, capacity)
    plans = fixed + best_fit(rest, capacity), best_fit(counts, capacity)
    return min(plans, key=lambda plan: sum(pattern.times for pattern in plan))


class _Slots:
    """Where the n-th piece of a length goes: numpy tables of the planned patterns."""

    def __init__(self, patterns: list[Pattern]):
        runs = defaultdict(list)
        first_sequence, used = 0, defaultdict(int)
        for times, items in patterns:
            offset = 0
            for size, each in items:
                runs[size].append((used[size], each, first_sequence, offset))
                used[size] += times * each
                offset += size * each
            first_sequence += times
        self.runs = {size: np.array(rows, dtype=np.int64).T for size, rows in runs.items()}

    def place(self, size: int, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins, each, sequence, offset = self.runs[size]
        run = np.searchsorted(begins, nth, side="right") - 1
        copy, slot = np.divmod(nth - begins[run], each[run])
        return sequence[run] + copy, offset[run] + slot * size


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, text_col: str = "text", id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    Null texts count as empty; every document ends with one end token, so none is
    without a piece.  ``copy`` tells apart rows with the same id.  ``task`` and
    ``nth`` number the pieces of one length.
    """
    id_type = dict(docs.dtypes)[id_col]
    schema = PIECE_SCHEMA.format(id=f"`{id_col}`", type=id_type)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(tokenizer_file)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        row_no = 0
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            for begin, stop, data, bounds in text_blocks(texts):
                rows, numbers = [], []
                for row, ids in enumerate(tokenizer.encode(data, bounds), begin):
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append(((task << 33) + row_no, piece, start, len(part), part.tobytes(), task, seen[len(part)]))
                        numbers.append(row)
                        seen[len(part)] += 1
                    row_no += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(numbers)), *columns], names=[id_col, *_PIECE_NAMES])

    return docs.select(id_col, text_col).mapInArrow(pieces, schema)


_PIECE_NAMES = ("copy", "piece", "start", "length", "ids", "task", "nth")
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id`` and ``offset`` for every row of stored ``pieces``; other columns stay.

    Pieces of one length are numbered across tasks by adding up the tasks before,
    so even a length that a third of all pieces have is placed in parallel.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = stored(per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {size: n for size, n in per_task.groupBy("length").agg(F.sum("n")).collect()}  # one row per length at most
    slots = _Slots(plan_sequences(counts, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(slots)  # bounded by the capacity, like the counts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sizes, numbers = length.to_numpy(), nth.to_numpy()
        found = np.zeros((2, len(sizes)), dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(group):
                found[:, group] = shared.value.place(int(sizes[group[0]]), numbers[group])
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    numbered = pieces.join(per_task.select("length", "task", "before"), ["length", "task"])
    placed = numbered.withColumn("placed", place("length", F.col("before") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "placed.*")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text", id_col: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Packed pieces of all documents: their token ids, sequence and offset in it."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = stored(tokenize_pieces(docs, tokenizer_file, text_col, id_col, capacity), "pieces")
    return place_pieces(pieces, capacity)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = stored(tokenize_pieces(docs, default_tokenizer_file()), "pieces")
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place_pieces(slim).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

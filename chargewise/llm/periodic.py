"""Passages that repeat the same words over and over, found in each text with suffix trees.

A run is a stretch of words in which words a period apart are equal, and which
no neighbouring word extends.  Every run holds a Lyndon word of its period that
reaches from some word to the next smaller suffix, for the order of the words or
for the opposite order.  These few candidates are extended to both sides by
common-prefix lengths in constant time: from the suffix tree of the words to the
right, and from that of the reversed words to the left.

Words that belong to a run stand in long phrases that occur twice in the text.
Trees are built over stretches of such phrases only, which most texts lack.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chargewise.llm.words import find_words, mix, text_blocks

#: A run has at least this many words and repeats its period at least so often.
MIN_WORDS = 24
MIN_REPEATS = 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Suffix tree of a list of positive integers, built from left to right (Ukkonen).

    ``edges[v]`` maps the first symbol of an edge to the child; leaves have none.
    ``begin[v]:end[v]`` is the text on the edge above ``v``; 0 ends the text.
    """

    def __init__(self, symbols: list[int]):
        self.text = text = [*symbols, 0]
        size = len(text)
        self.begin, self.end = begin, end = [0], [0]
        self.edges = edges = [{}]
        self.suffix = suffix = [-1]  # first position of the suffix that a leaf stands for
        links = [0]
        node = edge = length = leaves = 0

        def add(first: int, last: int, inner: bool, place: int) -> int:
            begin.append(first)
            end.append(last)
            edges.append({} if inner else None)
            suffix.append(place)
            links.append(0)
            return len(begin) - 1

        for i, symbol in enumerate(text):
            waiting = 0  # inner node that still lacks its suffix link
            while leaves <= i:
                if not length:
                    edge = i
                first = text[edge]
                child = edges[node].get(first)
                if child is None:
                    edges[node][first] = add(i, size, False, leaves)
                    if waiting:
                        links[waiting] = node
                        waiting = 0
                else:
                    top = begin[child]
                    span = end[child] - top
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[top + length] == symbol:
                        length += 1
                        if waiting:
                            links[waiting] = node
                        break
                    split = add(top, top + length, True, -1)
                    edges[node][first] = split
                    edges[split][symbol] = add(i, size, False, leaves)
                    begin[child] = top + length
                    edges[split][text[top + length]] = child
                    if waiting:
                        links[waiting] = split
                    waiting = split
                leaves += 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = leaves

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Leaves in the order of a depth-first tour, and the shallowest text depth met before each.

        Children come in the order of their symbols or, if ``descending``, in the
        opposite order; the end of the text comes first in both.
        """
        begin, end, edges, suffix = self.begin, self.end, self.edges, self.suffix
        order, depths = [], []
        least = 0
        stack = [(0, 0, 0)]  # node, its text depth, its parent's text depth
        while stack:
            node, depth, above = stack.pop()
            if above < least:
                least = above
            children = edges[node]
            if children is None:
                order.append(suffix[node])
                depths.append(least)
                least = len(self.text)
                continue
            symbols = sorted(children, reverse=not descending)
            if descending and symbols[0] == 0:
                symbols.append(symbols.pop(0))
            for symbol in symbols:
                child = children[symbol]
                stack.append((child, depth + end[child] - begin[child], depth))
        return np.array(order), np.array(depths)


class CommonPrefix:
    """Length of the common prefix of any two suffixes: the least depth between their leaves on the tour."""

    def __init__(self, order: np.ndarray, depths: np.ndarray):
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self.levels = [depths.astype(np.int32)]
        width = 1
        while 2 * width <= len(depths):
            lower = self.levels[-1]
            self.levels.append(np.minimum(lower[:-width], lower[width:]))
            width *= 2

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of the suffixes at ``a`` and ``b`` (different positions)."""
        left, right = self.rank[a], self.rank[b]
        left, right = np.minimum(left, right) + 1, np.maximum(left, right) + 1
        level = np.frexp(right - left)[1] - 1
        found = np.empty(len(left), dtype=np.int64)
        for step in np.unique(level):
            at = np.flatnonzero(level == step)
            depths = self.levels[step]
            found[at] = np.minimum(depths[left[at]], depths[right[at] - (1 << int(step))])
        return found


def _next_smaller(ranks: list[int]) -> list[int]:
    """For every suffix, the next one to its right that is smaller."""
    following = [0] * len(ranks)
    for i in range(len(ranks) - 2, -1, -1):
        rank, j = ranks[i], i + 1
        while ranks[j] > rank:
            j = following[j]
        following[i] = j
    return following


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs of a sequence of integers as rows (start, length, period), sorted by start and period.

    ``min_repeats`` is at least 2.
    """
    size = len(words)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    tree = SuffixTree(symbols.tolist())
    rightwards = CommonPrefix(*tree.tour())
    against = np.empty(size + 1, dtype=np.int64)
    against[tree.tour(descending=True)[0]] = np.arange(size + 1)
    leftwards = CommonPrefix(*SuffixTree(symbols[::-1].tolist()).tour())

    found = []
    for ranks in (rightwards.rank, against):
        here, there = np.arange(size), np.array(_next_smaller(ranks.tolist())[:size], dtype=np.int64)
        fits = (there - here) * min_repeats <= size
        here, there = here[fits], there[fits]
        # In the reversed words, the word before position i begins the suffix at size - i.
        starts = here - leftwards.lengths(size - here, size - there)
        ends = there + rightwards.lengths(here, there)
        found.append(np.stack([starts, ends - starts, there - here], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_phrases(keys: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Marks the words of phrases of ``size`` words that occur at least twice in their text."""
    marks = np.zeros(len(keys) + 1, dtype=np.int64)
    if len(keys) < size:
        return marks[:-1] > 0
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    width, phrases = 1, keys
    while width < size:  # phrases of up to double length from two that may overlap
        step = min(width, size - width)
        phrases = mix(phrases[:-step] * np.uint64(3) + phrases[step:])
        width += step
    whole = texts[: len(phrases)] == texts[size - 1 :]
    at = np.flatnonzero(whole)
    named = mix(phrases[at] + texts[at].astype(np.uint64))
    order = np.argsort(named)
    same = named[order][1:] == named[order][:-1]
    repeated = np.zeros(len(at), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    np.add.at(marks, at[repeated], 1)
    np.add.at(marks, at[repeated] + size, -1)
    return np.cumsum(marks[:-1]) > 0


def runs_of_texts(keys: np.ndarray, first: np.ndarray, min_words: int, min_repeats: int) -> dict[int, np.ndarray]:
    """Runs of every text that has one; text i has the word keys ``keys[first[i]:first[i + 1]]``."""
    # A run repeats all but its last period one period later: at least so many words.
    shared = math.ceil(min_words * (1 - 1 / min_repeats))
    marked = _repeated_phrases(keys, first, shared)
    edges = np.diff(np.concatenate([[0], marked, [0]]).astype(np.int8))
    found: dict[int, list[np.ndarray]] = {}
    for begin, end in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True):
        cuts = first[(first > begin) & (first < end)].tolist()
        for start, stop in zip([begin, *cuts], [*cuts, end], strict=True):
            if stop - start >= min_words:
                runs = find_runs(keys[start:stop], min_words, min_repeats)
                if len(runs):
                    text = int(np.searchsorted(first, start, side="right")) - 1
                    runs[:, 0] += start - first[text]
                    found.setdefault(text, []).append(runs)
    return {text: np.concatenate(parts) for text, parts in found.items()}


def _collapse(text: str | None, runs: np.ndarray | None) -> str:
    """The words of ``text`` joined by single spaces, with one period of each run."""
    words = (text or "").encode().split()
    if runs is not None:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def repeated_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Runs of every row's text, and the text with each run cut to one period.

    Returns each row of ``docs`` as struct ``doc`` with ``runs`` (word number of
    the start, length and period in words, sorted by start, then period),
    ``n_words`` and ``collapsed_text``.  Words are parted by ASCII white space and
    compared exactly.  Null and empty texts have no words and no runs; repeated
    rows are handled each for itself.  A text is taken as a whole, and its longest
    repeating stretch sets the memory used: about 1 KB a word.
    """
    doc = StructField("doc", docs.schema)
    source = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("_text"))
    result = StructType([doc, *StructType.fromDDL(f"n_words bigint, runs {RUNS}").fields, StructField("collapsed_text", StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for row, stop, data, bounds in text_blocks(texts):
                words = find_words(data, bounds, fold_case=False)
                found = runs_of_texts(words.keys, words.first, min_words, min_repeats)
                block = texts.slice(row, stop - row).to_pylist()
                lists = [
                    [dict(zip(("start", "length", "period"), run, strict=True)) for run in found[i].tolist()] if i in found else []
                    for i in range(stop - row)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, stop - row),
                        pa.array(np.diff(words.first)),
                        pa.array(lists, _ARROW_RUNS),
                        pa.array([_collapse(text, found.get(i)) for i, text in enumerate(block)], pa.string()),
                    ],
                    names=["doc", "n_words", "runs", "collapsed_text"],
                )

    return source.mapInArrow(search, result)


def run_report(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The run with the most repeats comes first, then the smallest start, then the smallest period.
    """
    before = """array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        ELSE CAST(sign(a.period - b.period) AS INT) END)"""
    found = repeated_runs(docs.select(id_col, text_col), text_col).select("*", F.get(F.expr(before), F.lit(0)).alias("top"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    return found.select(
        F.col(f"doc.{id_col}").alias(id_col),
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )

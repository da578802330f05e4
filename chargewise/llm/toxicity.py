"""Toxic texts: a learned lexicon, matched with one misspelling, and the context of each match.

Terms are learned from labelled texts.  Words are run through an automaton that
accepts everything within one edit of a term; the words around each match tell
an insult from a quotation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.bit_filter import bitmaps, bits_for, with_bit
from chargewise.llm.labels import in_fold, training_labels
from chargewise.llm.linear import fit_logistic
from chargewise.llm.tables import read_corpus_table, stored
from chargewise.llm.words import LETTERS_AND_DIGITS, Words, find_words, shingles, text_blocks

#: Insults that count as terms even where few labelled texts hold them.
KNOWN_TERMS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Common words that are one edit away from these insults.
HARMLESS_NEIGHBOURS = (
    "blown", "boron", "brash", "closer", "crash", "crown", "flown", "idiom", "laser", "loner", "loose", "looser",
    "lose", "loses", "lower", "thrash",
)
#: Most learned terms, best first.  Further ones would add rare words that few toxic texts hold.
MOST_TERMS = 5_000
#: Shorter terms are matched exactly: too many harmless words are one edit away.
FUZZY_LENGTH = 5
#: Words on each side of a match that tell whether it is quoted.
WINDOW = 6
REPORTING_WORDS = ("called", "calls", "quote", "quoted", "said", "says", "wrote", "writes", "term", "word", "slur", "insult")
QUOTES = ('"', "“", "”", "„", "«", "»")


class FuzzyLexicon:
    """A trie of terms intersected with the Levenshtein automaton of distance one.

    A state is the set of trie nodes reachable with no edit or one edit.  States
    are built when a word first needs them, and most words reach the dead state
    after a few letters.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))
        self.children: list[dict[str, int]] = [{}]
        self.term_at: list[int] = [-1]
        for number, term in enumerate(self.terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term_at.append(-1)
                node = self.children[node][letter]
            self.term_at[node] = number
        self.states: list[frozenset[tuple[int, int]]] = [frozenset()]
        self.numbers = {frozenset(): 0}
        self.moves: list[dict[str, int]] = [{}]
        self.start = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        skipped = {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        state = state | skipped  # a letter of the term is missing
        state = frozenset((node, edits) for node, edits in state if not edits or (node, 0) not in state)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _move(self, at: int, letter: str) -> int:
        state = set()
        for node, edits in self.states[at]:
            if letter in self.children[node]:
                state.add((self.children[node][letter], edits))
            if not edits:
                state.add((node, 1))  # one letter too many
                state.update((child, 1) for child in self.children[node].values())  # another letter
        self.moves[at][letter] = to = self._number(state) if state else 0
        return to

    def find(self, word: str) -> tuple[int, int] | None:
        """The number of the closest term and the edits it takes, or None."""
        at = self.start
        moves = self.moves
        for letter in word:
            to = moves[at].get(letter)
            if to is None:
                to = self._move(at, letter)
            if not to:
                return None
            at = to
        found = [(edits, self.term_at[node]) for node, edits in self.states[at] if self.term_at[node] >= 0]
        found = [(edits, term) for edits, term in found if not edits or len(self.terms[term]) >= FUZZY_LENGTH]
        if not found:
            return None
        edits, term = min(found)
        return term, edits


def _distinct_words(data: np.ndarray, words: Words) -> tuple[list[str], np.ndarray]:
    """Lower-case distinct words of a block and, for every word, which of them it is."""
    _, at, back = np.unique(words.keys, return_index=True, return_inverse=True)
    raw = data.tobytes()
    spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
    return [raw[a:b].decode("utf-8", "replace").lower() for a, b in spans], back


def labelled_texts(texts: DataFrame, keys: DataFrame, chosen: DataFrame) -> DataFrame:
    """``text`` and ``label`` of every row of ``texts`` that ``chosen`` lists (``doc_id``, ``hash``, ``label``), repeated rows once.

    ``keys`` holds ``doc_id`` and ``hash`` of all rows of ``texts``, which deal the
    rows to slots.  A row alone in its slot gets its label from bitmaps where it is
    read.  Only the few texts that share a slot are shuffled to find theirs.
    """
    size = bits_for(keys.count())
    slot = F.pmod(F.xxhash64("doc_id", "hash"), F.lit(size))
    rows_in_slot = keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"))
    placed = stored(chosen.withColumn("slot", slot).join(rows_in_slot, "slot"), "toxic-slots")
    # A shared slot is marked in both bitmaps.
    marked = with_bit(texts, slot, bitmaps(placed.where("n > 1 OR label != 0")), "toxic")
    marked = with_bit(marked, slot, bitmaps(placed.where("n > 1 OR label = 0")), "clean")
    alone = marked.where("toxic != clean").select("text", F.col("toxic").cast("int").alias("label"))
    sharing = marked.where("toxic AND clean").select("doc_id", "hash", "text").dropDuplicates(["doc_id", "hash"])
    return alone.unionByName(sharing.join(placed, ["doc_id", "hash"]).select("text", "label"))


def learn_terms(docs: DataFrame, labelled: DataFrame, most: int = MOST_TERMS) -> tuple[dict[str, float], frozenset[str]]:
    """Words that are typical of toxic texts, with their log odds, from all labelled texts.

    Also returns the ordinary words among those one edit away from a term: words
    that clean texts hold more often than toxic ones.  Near copies count once: of
    texts with the same smallest five-word run, the one with the smallest id is used.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(s[0]) >> 1 if len(s) else -1 for _, _, data, bounds in text_blocks(batch.column(1)) for s in shingles(find_words(data, bounds))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.int64()), batch.column(2)], names=["doc_id", "least", "hash"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            labels = batch.column(1).to_pylist()
            for begin, _, data, bounds in text_blocks(batch.column(0)):
                words = find_words(data, bounds, LETTERS_AND_DIGITS)
                names, which = _distinct_words(data, words)
                for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), begin):
                    (toxic if labels[row] else clean).update(names[i] for i in np.unique(which[a:b]))
            both = sorted(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string()), pa.array([toxic[w] for w in both], pa.int64()), pa.array([clean[w] for w in both], pa.int64())],
                names=["word", "toxic", "clean"],
            )

    hashed = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    prints = stored(hashed.mapInArrow(fingerprints, f"doc_id {dict(docs.dtypes)['doc_id']}, least long, hash long"), "toxic-prints")
    chosen = prints.join(labelled, "doc_id").groupBy("least").agg(F.min(F.struct("doc_id", "hash", "label")).alias("row"))
    chosen = stored(chosen.select("row.*"), "toxic-labelled")
    n_toxic, n_clean = chosen.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    counts = labelled_texts(hashed, prints, chosen).mapInArrow(count, "word string, toxic long, clean long")
    words = stored(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxic-words")
    odds = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1.0)) / ((F.col("clean") + 0.5) / (n_clean + 1.0)))
    typical = words.where("toxic >= 3 AND length(word) >= 3").withColumn("odds", odds).where("odds > 3")
    best = typical.orderBy(F.desc(F.col("toxic") * F.col("odds")), "word").limit(most).collect()
    terms = dict.fromkeys(KNOWN_TERMS, 3.0) | {row["word"]: row["odds"] for row in best}

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            hits = [lexicon.find(word) for word in batch.column(0).to_pylist()]
            yield batch.filter(pa.array([hit is not None and hit[1] == 1 for hit in hits], pa.bool_()))

    ordinary = words.where(odds < 0).select("word").mapInArrow(near_terms, "word string").collect()  # few words are so close to a term
    return terms, frozenset(HARMLESS_NEIGHBOURS).union(row["word"] for row in ordinary)


#: Evidence summed over a text's matches: exact and misspelled terms, each as insult and as quotation.
FEATURES = ("exact", "misspelled", "exact_quoted", "misspelled_quoted")


class ToxicityMatcher:
    """Finds terms in blocks of texts and sums their evidence by context.

    Words of ``ordinary`` are never taken for a misspelled term.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset(HARMLESS_NEIGHBOURS)):
        self.lexicon = FuzzyLexicon(terms)
        self.ordinary = ordinary - terms.keys()
        self.odds = [terms[term] for term in self.lexicon.terms]

    def features(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        words = find_words(data, bounds, LETTERS_AND_DIGITS)
        names, which = _distinct_words(data, words)
        find = self.lexicon.find
        found = {i: hit for i, name in enumerate(names) if name not in self.ordinary and (hit := find(name)) is not None}
        result = np.zeros((len(bounds) - 1, len(FEATURES)))
        matched = np.zeros(len(names), dtype=bool)
        matched[list(found)] = True
        places = np.flatnonzero(matched[which]) if len(names) else []
        texts = np.searchsorted(words.first, places, side="right") - 1
        for place, text in zip(places, texts, strict=True):
            term, edits = found[int(which[place])]
            quoted = self._quoted(data, bounds, words, names, which, int(place), int(text))
            result[text, 2 * quoted + edits] += self.odds[term]
        return np.log1p(result)

    @staticmethod
    def _quoted(data: np.ndarray, bounds: np.ndarray, words: Words, names: list[str], which: np.ndarray, place: int, text: int) -> bool:
        """Whether quotation marks enclose the word within the window, or a reporting word is near."""
        low, high = max(place - WINDOW, int(words.first[text])), min(place + WINDOW, int(words.first[text + 1]) - 1)
        begin = words.ends[low - 1] if low > words.first[text] else bounds[text]
        end = words.starts[high + 1] if high + 1 < words.first[text + 1] else bounds[text + 1]
        before = data[begin : words.starts[place]].tobytes().decode("utf-8", "replace")
        after = data[words.ends[place] : end].tobytes().decode("utf-8", "replace")
        if sum(before.count(q) for q in QUOTES) % 2 and any(q in after for q in QUOTES):
            return True
        return any(names[which[i]] in REPORTING_WORDS for i in range(low, high + 1) if i != place)


def score_texts(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Chance that each row of ``docs`` (``doc_id``, ``text``) is toxic, learned from all labels outside the held-out fold.

    A score depends on the row's text and the labelled texts alone.  Null texts
    count as empty, repeated rows score alike, and null ids are never held out.
    """
    docs = docs.select("doc_id", "text")
    labelled = training_labels(labels, "toxic", folds, held_out)
    terms, ordinary = learn_terms(docs, labelled)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ToxicityMatcher(terms, ordinary)
        for batch in batches:
            rows = [matcher.features(data, bounds) for _, _, data, bounds in text_blocks(batch.column(1))]
            if rows:
                columns = np.concatenate(rows).T
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *FEATURES])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{name} double" for name in FEATURES)
    evidence = stored(docs.mapInArrow(compute, schema), "toxic-evidence")
    known = evidence.join(labelled, "doc_id").select(F.array(*FEATURES, F.lit(1.0)).alias("features"), "label")
    known = stored(known.where("label IN (0, 1)"), "toxic-known")
    # Without labels of both kinds, a text is toxic if it holds an insult.
    weights = np.array([1.0, 1.0, 0.0, 0.0, -1.0])
    if known.agg(F.count_distinct("label")).first()[0] == 2:
        weights = fit_logistic(known, len(FEATURES) + 1, penalty=0.1)
    linear = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights, strict=False)), F.lit(float(weights[-1])))
    score = 1 / (1 + F.exp(-F.greatest(F.least(linear, F.lit(30.0)), F.lit(-30.0))))
    return evidence.select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), score.alias("score"), *FEATURES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and class of every document."""
    scored = score_texts(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Find licences in texts: notice phrases and identifier tags, with their and/or/with expressions evaluated."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chargewise.llm.tables import read_corpus_table

#: Phrases that name a licence wherever their words stand side by side.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further phrases of licence notices.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: Labels of identifiers in tags, by the identifier's first letters.
IDENTIFIERS = {
    "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "apache": "apache", "mit": "mit", "bsd": "bsd", "mpl": "mpl",
    "epl": "epl", "cc0": "cc0", "cc-by": "cc-by", "isc": "isc", "unlicense": "unlicense",
}

#: Labels of licences that ask for little more than attribution.
PERMISSIVE = frozenset({"apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense"})

#: Letters and digits, and everything beyond ASCII, form words; A-Z become a-z.
_TO_WORDS = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A else 0x20
    for byte in range(256)
)
_TAG_LINE = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRIORITY = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order (shunting-yard), or None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``.  Text after a complete
    expression, such as the end of a comment, is left out.
    """
    output, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression):
        lower = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or lower in _PRIORITY:
                return None
            else:
                output.append(token)
                operand_next = False
        elif lower in _PRIORITY:
            while waiting and waiting[-1] != "(" and _PRIORITY[waiting[-1]] >= _PRIORITY[lower]:
                output.append(waiting.pop())
            waiting.append(lower)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def can_comply(postfix: list[str], accepted: frozenset[str] = PERMISSIVE) -> bool:
    """Whether the terms can be met with licences of the accepted labels alone.

    ``or`` needs one side, ``and`` both; an exception after ``with`` only widens its licence.
    """
    stack: list[bool] = []
    for token in postfix:
        if token not in _PRIORITY:
            stack.append(label_of(token) in accepted)
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(left or right if token == "or" else left and right if token == "and" else left)
    return stack[0]


def label_of(identifier: str) -> str | None:
    """The label of a licence identifier such as ``GPL-2.0-only``."""
    name = identifier.lower()
    fits = [start for start in IDENTIFIERS if re.match(re.escape(start) + r"(?![a-z])", name)]
    return IDENTIFIERS[max(fits, key=len)] if fits else None


class Scan(NamedTuple):
    """What a text says about its licence; places count words from 0."""

    n_words: int
    n_places: int
    first_word: int | None
    last_word: int | None
    name_labels: list[str]
    labels: list[str]
    permissive: bool | None  # whether all tags allow permissive terms; None without a tag
    score: float


class LicenseScanner:
    """One Aho-Corasick automaton over names, notices and the tag, run over the words of a text."""

    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        for phrase in (*NAMES, *NOTICES, TAG):
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> Scan:
        text = text or ""
        found_words = text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
        words = f" {b' '.join(found_words).decode('latin-1')} "
        places, names, others, tagged = [], set(), set(), False
        counted, n_before = 0, 0  # words are counted on from the end of the match before
        for end, phrase in self.automaton.iter(words):
            if phrase == TAG:
                tagged = True
            elif phrase in NAMES:
                n_before += words.count(" ", counted, end)
                counted = end
                places.append(n_before - 1 - phrase.count(" "))
                names.add(NAMES[phrase])
            else:
                others.add(NOTICES[phrase])
        expressions = []
        if tagged:
            expressions = [postfix for match in _TAG_LINE.finditer(text) if (postfix := to_postfix(match[1])) and any(map(label_of, postfix))]
            others.update(label for postfix in expressions for name in postfix if (label := label_of(name)))
        # A tag is meant for machines and settles it; each phrase halves the doubt that is left.
        permissive = all(map(can_comply, expressions)) if expressions else None
        score = 1.0 if expressions else 1 - 0.5 ** (len(names) + len(others))
        return Scan(
            len(found_words), len(places), min(places, default=None), max(places, default=None),
            sorted(names), sorted(names | others), permissive, score,
        )


SCAN_SCHEMA = (
    "n_words long, n_places long, first_word long, last_word long, name_labels array<string>, labels array<string>, "
    "permissive boolean, score double"
)


def scan_licenses(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Licences named in every text; null texts count as empty.

    ``permissive`` says whether all tags can be met with permissive licences; malformed tags and
    those without a known identifier don't count.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        strings = pa.list_(pa.string())
        types = [pa.int64()] * 4 + [strings] * 2 + [pa.bool_(), pa.float64()]
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *Scan._fields])

    id_type = dict(docs.dtypes)[id_col]
    scanned = docs.select(id_col, text_col).mapInArrow(scan, f"id {id_type}, {SCAN_SCHEMA}")
    return scanned.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and labels of every document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_places AS n_base", "first_word", "last_word",
        "array_join(name_labels, ',') AS base_labels", "array_join(labels, ',') AS labels", "score", "permissive",
    )

"""Shared lines, collocations and periodic runs against brute-force versions on small, odd tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargewise.llm import collocations, frequent_lines, periodic
from chargewise.llm.words import mix

SPACES = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, lang string, doc string, line string, id int, runs string, key int, n int, touched int"
CLASHING = ("x", "y", 7, "z", 1, 2, 3)


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def invented_texts() -> list[tuple]:
    """Invented texts of few words, so that lines and phrases recur; nulls, empty and repeated rows, ids used twice."""
    draw = random.Random(5)
    words = ["Über", "das", "This", "is", "a", "fine", "ä-b", "x1"]
    lines = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 9))) for _ in range(30)]
    rows = []
    for doc_id in range(80):
        chosen = [draw.choice(["", " ", "\t"]) + draw.choice([str, str.upper])(draw.choice(lines)) + draw.choice(["", "\r", ".", "; "]) for _ in range(draw.randint(0, 12))]
        rows.append((doc_id, "\n".join(chosen), draw.choice(["de", "en", "und", None])))
    rows += [(200, None, "en"), (201, "", None), (202, "\n\n", "de"), (203, "word", "en"), (None, "\n".join(lines), "en"), (None, lines[0], None)]
    rows += [rows[3], (5, rows[6][1], "de"), (204, "\n".join(lines * 300), "de"), (205, "over and over again " * 3000, "en")]
    return [(*row, *CLASHING) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def line_key(line: str) -> str:
    return lowered(line.strip(SPACES))


def shared_lines(rows: list[tuple], min_docs: int = 3) -> dict:
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(-1 if doc_id is None else doc_id)
    return {key: max(ids) for key, ids in holders.items() if len(key) >= 20 and len(ids) >= min_docs}


def test_shared_lines_stay_in_the_last_document_only(docs, empty):
    rows = invented_texts()
    last = shared_lines(rows)
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is not None and last.get(line_key(line), doc_id) == doc_id or line_key(line) not in last]
        expected.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    for batches in (1, 5):  # five batches merge runs once
        kept = frequent_lines.drop_frequent_lines(docs, batches=batches)
        got = kept.select("doc.doc_id", "n_lines", "n_dropped", "kept_text").collect()
        assert Counter(map(tuple, got)) == Counter(expected)
    assert sum(row[2] for row in expected) > 100
    assert not [table.name for table in docs.sparkSession.catalog.listTables() if table.name.startswith("line_run")]
    assert frequent_lines.drop_frequent_lines(empty).count() == 0


def test_line_runs_last_and_take_each_batch_once(spark, docs, tmp_path):
    lines = frequent_lines.long_lines(docs)
    folder = str(tmp_path / "runs")
    for number in range(6):
        batch = lines.where(F.pmod(F.coalesce("id", F.lit(-1)), F.lit(6)) == number)
        store = frequent_lines.LineRuns(spark, folder, merge_at=2)  # opened anew for every batch
        store.add(batch, f"day {number}")
        store.unregister()
        store.add(batch, f"day {number}")
    assert len(store.listed.read().collect()) == 2
    got = {(row.line_a, row.last_id) for row in store.frequent().collect()}
    keys = spark.createDataFrame([(key, last) for key, last in shared_lines(invented_texts()).items()], "key string, last long")
    assert got == {(row.line_a, row.last) for row in keys.select(F.xxhash64("key").alias("line_a"), "last").collect()}


def counted_phrases(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(4):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size + 1)]))
    return counts


@pytest.mark.parametrize("hot_share", [0.001, 0.2])
def test_collocations_match_brute_force(docs, empty, monkeypatch, hot_share):
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)
    monkeypatch.setattr(collocations, "_ROW_ENTRIES", 3)
    expected = []
    for lang, counts in counted_phrases(invented_texts()).items():
        often = {phrase: n for phrase, n in counts.items() if len(phrase) > 1 and n >= 30}
        covered = {
            phrase[i:j]
            for phrase, n in often.items()
            for i in range(len(phrase))
            for j in range(i + 2, len(phrase) + 1)
            if j - i < len(phrase) and 100 * n >= 80 * counts[phrase[i:j]]
        }
        total = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        for phrase in often.keys() - covered:
            cuts = [(2_000_000 * often[phrase] // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            expected.append((lang, " ".join(phrase), often[phrase], counts[phrase[:k]], counts[phrase[k:]], total, score))
    assert len(expected) > 50
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(expected)
    assert collocations.collocations(empty).count() == 0


def test_firmest_phrases_are_ranked(docs):
    ranked = collocations.firmest_phrases(docs, per_language=5).collect()
    everything = defaultdict(list)
    for row in collocations.collocations(docs).collect():
        everything[row.lang].append((-row.score, -row.a, row.phrase.encode()))
    expected = {(lang, i + 1, best[2].decode()) for lang, rows in everything.items() for i, best in enumerate(sorted(rows)[:5])}
    assert {(row.lang, row["rank"], row.phrase) for row in ranked} == expected


def brute_force_runs(words: list, min_words: int, min_repeats: int) -> list[tuple]:
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force_on_random_words():
    draw = random.Random(2)
    for _ in range(400):
        words = [draw.randint(1, 3) for _ in range(draw.randint(1, 60))]
        start, period = draw.randrange(len(words)), draw.randint(1, 7)
        words = [words[i if i < start else start + (i - start) % min(period, len(words) - start)] for i in range(len(words))]
        for least in ((4, 2), (6, 3), (24, 3)):
            expected = brute_force_runs(words, *least)
            assert [tuple(run) for run in periodic.find_runs(np.array(words), *least).tolist()] == expected
            # The same words as the first and last of three texts.
            keys = mix(np.array([*words, 1, 2, *words], dtype=np.uint64))
            found = periodic.runs_of_texts(keys, np.array([0, len(words), len(words) + 2, len(keys)]), *least)
            for text in (0, 2):
                assert [tuple(run) for run in found[text].tolist()] == expected if expected else text not in found


def test_texts_keep_one_period_of_each_run(docs, empty):
    seen = 0
    for row in periodic.repeated_runs(docs).collect():
        words = (row.doc.text or "").encode().split()
        runs = [(run.start, run.length, run.period) for run in row.runs]
        if len(words) < 3000:
            assert runs == brute_force_runs(words, 24, 3)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert row.collapsed_text == b" ".join(word for i, word in enumerate(words) if i not in repeated).decode()
        seen += len(runs)
    assert seen >= 2
    report = {row.doc_id: row for row in periodic.run_report(docs).collect()}
    assert (report[205].start, report[205].length, report[205].period, report[205].exponent_milli) == (0, 12000, 4, 3_000_000)
    assert report[203].n_runs == 0 and report[203].start is None
    assert periodic.run_report(empty).count() == 0

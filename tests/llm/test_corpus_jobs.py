"""Corpus jobs against brute-force versions on small, odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargewise.llm import chat, exact_copies, licenses, mixing, packing, passages, quality_model, quality_rules, similar_texts, toxicity
from chargewise.llm.labels import training_labels
from chargewise.llm.linear import fit_logistic
from chargewise.llm.tables import connected_groups, stored
from chargewise.llm.tokens import WordTokenizer
from chargewise.llm.words import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int, doc string, text_sha256 string"


def made_up(n: int, seed: int, vocabulary: int = 900) -> str:
    """Invented words, not taken from any corpus."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" + (".\n" if draw.random() < 0.1 else "") for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, near copies and repeated rows; extra columns have clashing names."""
    base = made_up(300, 1)
    near = base.split(" ")
    texts = [None, "", " \t\n", "one", "Two words", base, base, base.replace(" ", "  "), made_up(60, 2), made_up(30_000, 3), "é — “ü” 日本 " * 20]
    for k in range(12):  # each differs from the next in a few places
        near = [*near]
        near[20 * k] = f"changed{k}"
        texts.append(" ".join(near))
    rows = [(i, t, ("a", "b", None)[i % 3], 1, "x", "y") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, base, "a", None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def runs(text: str | None, size: int) -> list[tuple]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] if len(words) >= size else [tuple(words)] * bool(words)


def test_quality_measurements_match_brute_force(docs):
    for row in quality_rules.measure_texts(docs).collect():
        text = row.doc.text or ""
        words = WORD.findall(text)
        count = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) for j in range(3) if count[tuple(words[i : i + 3])] > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_lines, row.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))


def test_quality_policies_and_ablation(docs, empty):
    measured = quality_rules.measure_texts(docs)
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns
    removed = docs.count() - kept.count()
    effects = {row.rule: row for row in quality_rules.ablation(measured).collect()}
    assert effects["few_words"].failing >= effects["few_words"].only_this > 0
    assert sum(row.only_this for row in effects.values()) <= removed
    assert quality_rules.keep_good_texts(empty).count() == 0


def test_exact_copies_match_brute_force(docs, empty):
    groups = defaultdict(list)
    rows = odd_rows()
    for row in rows:
        text = row[1] or ""
        groups[hashlib.sha256("".join(WORD.findall(text)).encode()).hexdigest()].append((-len(text), row[0] is None, row[0] or 0))
    found = exact_copies.mark_copies(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        group = groups[row.text_sha256]
        best = min(group)
        assert row.group_size == len(group)
        assert row.keep_id == (None if best[1] else best[2])
        assert row.kept == ((-len(row.doc.text or ""), row.doc.doc_id is None, row.doc.doc_id or 0) == best)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.mark_copies(empty).count() == 0


def test_similar_groups_match_brute_force(docs, empty):
    texts = {row[0]: set(runs(row[1], 5)) for row in odd_rows() if row[0] is not None}
    root = {i: i for i in texts}
    for _ in texts:
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = similar_texts.similar_groups(docs).collect()
    assert len(found) == len(odd_rows())
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(texts[row.doc_id]), root[row.doc_id])
    assert similar_texts.similar_groups(empty).count() == 0
    assert similar_texts.drop_similar(docs).columns == docs.columns


def test_large_neighbourhoods_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "TREE_TEXTS", 6)
    words = made_up(200, 9).split(" ")
    rows = [(i, " ".join([*words[: 5 * i], f"x{i}", *words[5 * i + 1 :]])) for i in range(30)]
    found = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}


def test_texts_with_a_shared_header_are_compared_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "TREE_TEXTS", 200)
    sent = []
    compare = similar_texts.compare_neighbourhoods

    def counted(texts):
        sent.append(texts.count())
        return compare(texts)

    monkeypatch.setattr(similar_texts, "compare_neighbourhoods", counted)
    header = made_up(60, 400)
    for n in (1000, 2000):
        rows = [(i, f"{header} {made_up(120, 1000 + i, 100_000)}") for i in range(n)]
        rows += [(n + i, f"{rows[i][1]} and a few more words") for i in range(0, n, 10)]
        found = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {row.doc_id: row.component_id for row in found} == {i: i - n if i >= n else i for i, _ in rows}
    assert sent[1] < 3 * sent[0] and sent[1] < 4 * len(rows)


def test_connected_groups_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 150), (7, 7)]
    found = {row.node: row.root for row in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 150: 100, 200: 100}


def test_word_tokenizer_equals_the_plain_tokenizer():
    path = packing.default_tokenizer_file()
    tokenizer = WordTokenizer(path)
    texts = ["it's DON'T we'll ''' 'tis!!'s", "naïve—“quoted” ÀÉ×÷ Σίσυφος", "a<|endoftext|>b", "12,5 abc123 x y", "é 日本 １２", "", made_up(500, 4), "İ ß \x00a"]
    coded = [ids for _, _, data, bounds in text_blocks(pa.array(texts)) for ids in tokenizer.encode(data, bounds)]
    for text, ids in zip(texts, coded, strict=True):
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_and_leaves_no_gap(docs, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_tokenizer_file())
    pieces = packing.pack_documents(docs, capacity=512).orderBy("copy", "piece").collect()
    whole, used = defaultdict(list), defaultdict(list)
    for piece in pieces:
        whole[(piece.doc_id, piece.copy)].extend(np.frombuffer(piece.ids, "<u4").tolist())
        used[piece.sequence_id].append((piece.offset, piece.length))
    expected = [[row[0], *plain.encode(row[1] or "", add_special_tokens=False).ids, 1] for row in odd_rows()]
    assert sorted(map(str, expected)) == sorted(str([doc_id, *ids]) for (doc_id, _), ids in whole.items())
    for parts in used.values():
        offset = 0
        for begin, length in sorted(parts):
            assert begin == offset
            offset += length
        assert offset <= 512
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_sequence_plans_use_all_pieces_and_few_sequences(seed):
    draw = random.Random(seed)
    top = draw.choice((20, 50, 100))
    counts = Counter(draw.randint(1, top) for _ in range(draw.choice((3, 40, 3000))))
    patterns = packing.plan_sequences(dict(counts), 100)
    used = Counter()
    for times, items in patterns:
        assert sum(size * n for size, n in items) <= 100
        for size, n in items:
            used[size] += times * n
    assert used == counts
    least = -(-sum(size * n for size, n in counts.items()) // 100)
    assert sum(times for times, _ in patterns) <= 11 / 9 * max(least, sum(n for size, n in counts.items() if size > 50)) + 1


def fewest_sequences(pieces: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences by trying all subsets as the first one."""
    fits = [sum(p for i, p in enumerate(pieces) if part >> i & 1) <= capacity for part in range(1 << len(pieces))]
    best = [0] * len(fits)
    for todo in range(1, len(fits)):
        part, best[todo] = todo, len(pieces)
        while part:
            if fits[part]:
                best[todo] = min(best[todo], 1 + best[todo ^ part])
            part = (part - 1) & todo
    return best[-1]


def test_fixed_sets_belong_to_a_best_packing():
    draw = random.Random(8)
    for _ in range(400):
        pieces = tuple(draw.randint(1, draw.choice((30, 60))) for _ in range(draw.randint(1, 7)))
        fixed, rest = packing.fix_dominating_sets(Counter(pieces), 60)
        left = tuple(Counter(rest).elements())
        assert sum(times for times, _ in fixed) + fewest_sequences(left, 60) == fewest_sequences(pieces, 60)


def test_plans_are_never_longer_than_best_fit():
    assert sum(p.times for p in packing.plan_sequences({50: 1, 30: 1, 15: 1}, 100)) == 1
    draw = random.Random(9)
    for _ in range(2000):
        counts = Counter(draw.randint(1, 100) for _ in range(draw.randint(1, 60)))
        plans = packing.plan_sequences(counts, 100), packing.best_fit(counts, 100)
        assert sum(p.times for p in plans[0]) <= sum(p.times for p in plans[1])


def test_mix_meets_its_targets(spark, empty):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 50), draw.choice(["a", "b", "c", None, "d"])) for i in range(4000)] + [(5000, None, "a"), (5001, None, "only null")]
    mixed = mixing.sample_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).withColumn("source", F.col("doc.source"))
    first = sorted(mixed.select("doc.doc_id", "copies").collect())
    assert len(first) == len(rows) and first == sorted(mixed.select("doc.doc_id", "copies").collect())
    for row in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("copies")).collect():
        assert abs(row.taken - row.target) <= 50 and row.copies <= 3
    assert mixing.mix_rows(empty).count() == 0


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets["b"] == 300 and targets[None] == 0
    assert abs(sum(targets.values()) - 1110) < 1e-6


def test_license_expressions():
    assert licenses.to_postfix("MIT OR Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0") == ["MIT", "Apache-2.0", "GPL-2.0", "Classpath-exception-2.0", "with", "and", "or"]
    assert licenses.to_postfix("(MIT OR") is None and licenses.to_postfix("AND MIT") is None and licenses.to_postfix("") is None
    assert licenses.can_comply(licenses.to_postfix("MIT OR GPL-3.0-only"))
    assert not licenses.can_comply(licenses.to_postfix("(MIT OR BSD-3-Clause) AND GPL-3.0-only"))


def test_license_scan(spark, docs, empty):
    text = "x Apache-License; the MIT\nlicense mit LICENSE // SPDX-License-Identifier: LGPL-2.1 OR MIT */"
    scan = licenses.LicenseScanner().scan(text)
    assert (scan.n_places, scan.first_word, scan.last_word) == (3, 1, 6)
    assert scan.name_labels == ["apache", "mit"] and scan.labels == ["apache", "lgpl", "mit"] and scan.permissive
    assert licenses.scan_licenses(docs).count() == len(odd_rows()) and licenses.scan_licenses(empty).count() == 0


def test_license_places_match_brute_force():
    draw = random.Random(4)
    vocabulary = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "x"]
    scanner = licenses.LicenseScanner()
    for _ in range(300):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(0, 60))] + ["Apache", "License", "MIT", "License"] * draw.randint(0, 2)
        lower = [word.lower() for word in words]
        places = [i for phrase in licenses.NAMES for i in range(len(words)) if lower[i : i + len(phrase.split())] == phrase.split()]
        scan = scanner.scan(" ".join(words))
        assert (scan.n_words, scan.n_places, scan.first_word, scan.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))


def test_long_texts_full_of_license_names_take_linear_time():
    text = "the mit license and " * 250_000
    begin = time.process_time()
    assert licenses.LicenseScanner().scan(text).n_places == 250_000
    assert time.process_time() - begin < 5


def test_tags_without_a_licence_say_nothing():
    scan = licenses.LicenseScanner().scan("SPDX-License-Identifier: see below")
    assert (scan.labels, scan.permissive, scan.score) == ([], None, 0)


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or len(a) == len(b) and a[i + 1 :] == b[i + 1 :]


def test_fuzzy_lexicon_accepts_exactly_one_edit():
    draw = random.Random(1)
    terms = ["".join(draw.choice("abc") for _ in range(draw.randint(5, 7))) for _ in range(12)]
    lexicon = toxicity.FuzzyLexicon(terms)
    for _ in range(4000):
        word = "".join(draw.choice("abcd") for _ in range(draw.randint(3, 8)))
        found = lexicon.find(word)
        assert (found is not None) == any(within_one_edit(word, term) for term in terms)
        if found:
            assert found[1] == (word not in terms) and within_one_edit(word, lexicon.terms[found[0]])


def test_quoted_insults_count_apart():
    matcher = toxicity.ToxicityMatcher({"idiot": 3.0})
    texts = ["You are an idiot today", 'They called him "an idiot" in court', "what an idiott", "", "harmless"]
    (_, _, data, bounds), = text_blocks(pa.array(texts))
    assert (matcher.features(data, bounds) > 0).astype(int).tolist() == [[1, 0, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]]


def test_ordinary_words_are_no_misspelled_insults():
    matcher = toxicity.ToxicityMatcher(dict.fromkeys(toxicity.KNOWN_TERMS, 3.0))
    texts = ["crash", "the lower crown", "closer to an idiom", "an idiott"]
    (_, _, data, bounds), = text_blocks(pa.array(texts))
    assert (matcher.features(data, bounds).sum(axis=1) > 0).tolist() == [False, False, False, True]


def test_features_depend_on_the_text_alone():
    texts = ["go stop go stop", 'what an "idiot', '" go', "", "one", "an idiot", "” he said"]
    matcher = toxicity.ToxicityMatcher({"idiot": 3.0})
    (_, _, data, bounds), = text_blocks(pa.array(texts))
    for compute in (quality_model.text_features, matcher.features):
        together = compute(data, bounds)
        for row, text in zip(together, texts, strict=True):
            (_, _, alone, ends), = text_blocks(pa.array([text]))
            assert row.tolist() == compute(alone, ends)[0].tolist()


@pytest.mark.parametrize("module", [toxicity, quality_model])
def test_scores_do_not_depend_on_partitioning(spark, module):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    first, second = (
        dict(module.score_texts(docs, labels).select("doc_id", "score").collect())
        for docs in (table.coalesce(1), table.repartition(7, F.xxhash64("doc_id")))
    )
    assert first == second


def shuffle_files(spark) -> dict[Path, int]:
    """Shuffle files that the session holds now, with their sizes; Spark deletes them some time after their job."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file: os.path.getsize(file) for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data") if file.exists()}


def test_terms_are_learned_without_shuffling_the_texts(spark, tmp_path, monkeypatch):
    # Made-up words, every tenth text with an invented insult.
    words = "array_join(transform(sequence(1, 1500), i -> concat('w', pmod(xxhash64(id, i), 900))), ' ')"
    spark.range(3_000).selectExpr("id AS doc_id", f"concat({words}, if(id % 10 = 0, ' blorgh', '')) AS text").write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    labels = table.selectExpr("doc_id", "int(doc_id % 10 = 0) AS label")
    before, seen = shuffle_files(spark), {}

    def watched(frame, name):
        result = stored(frame, name)
        seen.update(shuffle_files(spark))
        return result

    monkeypatch.setattr(toxicity, "stored", watched)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels were too many to broadcast
    try:
        terms, _ = toxicity.learn_terms(table, labels)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert set(terms) == {*toxicity.KNOWN_TERMS, "blorgh"}
    assert sum(seen[file] for file in seen.keys() - before.keys()) < 0.1 * table.agg(F.sum(F.length("text"))).first()[0]


@pytest.mark.parametrize("slots", [1, 64, 1 << 15])
def test_labelled_texts_are_found_whatever_shares_their_slot(spark, monkeypatch, slots):
    monkeypatch.setattr(toxicity, "bits_for", lambda keys: slots)
    rows = [(i, f"text {i % 150}") for i in range(300)] + [(i, f"text {i}") for i in range(0, 40, 2)] + [(7, "another"), (8, None), (8, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.xxhash64("text")).repartition(3)
    chosen = texts.where("doc_id % 3 != 0").distinct().selectExpr("doc_id", "hash", "int(doc_id % 4 = 0) AS label")
    found = toxicity.labelled_texts(texts, texts.select("doc_id", "hash"), chosen).collect()
    assert Counter(map(tuple, found)) == Counter((text, int(i % 4 == 0)) for i, text in set(rows) if i % 3)


def test_every_label_outside_the_fold_is_learned_from(spark):
    ids = spark.range(60_000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 > 0).cast("int").alias("quality"))
    learned = training_labels(ids, "quality", 4, 2)
    assert learned.count() == ids.where("crc32(string(doc_id)) % 4 != 2").count() > 40_000


@pytest.mark.parametrize("n_bad, n_good", [(1, 40), (30, 11), (40, 900)])
def test_every_labelled_text_is_in_a_pair(spark, monkeypatch, n_bad, n_good):
    monkeypatch.setattr(quality_model, "LEAST_PAIRS", 1)
    known = spark.range(n_bad + n_good).selectExpr("id AS doc_id", "array(double(id)) AS features", f"int(id >= {n_bad}) AS label")
    pairs = [(row.good[0], row.bad[0]) for row in quality_model.preference_pairs(known.repartition(5), n_bad, n_good).collect()]
    assert {good for good, _ in pairs} == set(range(n_bad, n_bad + n_good)) and {bad for _, bad in pairs} == set(range(n_bad))
    assert len(set(pairs)) == len(pairs) >= min(n_bad * n_good, quality_model.PAIRS_PER_TEXT * (n_bad + n_good))


def test_logistic_weights_minimise_the_loss_of_all_rows(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(5_000, 3))
    labels = (rows @ [1.0, -2.0, 0.5] + draw.logistic(size=5_000) > 0).astype(int)
    table = spark.createDataFrame([(row, int(label)) for row, label in zip(rows.tolist(), labels, strict=True)], "features array<double>, label int")
    weights = fit_logistic(table.repartition(3), 3, penalty=2.0)
    slope = rows.T @ (1 / (1 + np.exp(-rows @ weights)) - labels) + 2.0 * weights
    assert np.abs(slope).max() < 1e-4
    assert weights.tolist() == fit_logistic(table.coalesce(1), 3, penalty=2.0).tolist()


def data_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job, label, least", [(toxicity.document_toxicity, "toxic", 0.95), (quality_model.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, job, label, least):
    labels = spark.read.parquet(os.path.join(data_folder(), "labels.parquet")).where(F.col(label).isNotNull())
    held_out = job(spark, data_folder()).where("held_out").join(labels, "doc_id")
    assert held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_scores_without_labels(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (toxicity.score_texts, quality_model.score_texts):
        assert score(docs, none).where("score BETWEEN 0 AND 1").count() == len(odd_rows())
        assert score(empty, none).count() == 0


def test_repeated_passages_keep_the_first(spark, docs, empty):
    passage = ". ".join(made_up(12, seed).replace(".\n", "") for seed in range(50, 55))
    rows = [(i, f"Éa {made_up(30, i + 70)} begins {passage}. Ends {made_up(20, i + 90)}", "kept") for i in range(3)] + [(9, "MIT License. " * 30, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = passages.repeated_passages(table)
    got = {row.doc_id: row for row in found.collect()}
    assert set(got) == {1, 2} and all(row.keep_ids == [0] for row in got.values())
    for doc_id, row in got.items():
        assert rows[doc_id][1][row.start : row.end] in passage
    cleaned = {row.doc_id: row for row in passages.remove_passages(table, found).collect()}
    for doc_id, text, _ in rows:
        assert cleaned[doc_id].text == "".join(text[s.start : s.end] for s in cleaned[doc_id].kept_spans)
    assert cleaned[0].text == rows[0][1]
    assert passages.repeated_passages(docs).count() > 0 and passages.repeated_passages(empty).count() == 0


def test_passages_of_short_lines_are_found_whole(spark):
    # Made-up verse of two to four words a line.
    verse = "\n".join(" ".join(f"v{line}x{k}" for k in range(2 + line % 3)) for line in range(12))
    texts = [f"{made_up(30, 1)}.\n{verse}\n{made_up(30, 2)}", f"{made_up(30, 3)}.\n{verse}", f"{verse}\n{made_up(30, 4)}", f"Other lines.\n{verse}\nEnd here."]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(row.doc_id, texts[row.doc_id][row.start : row.end], row.n_words, *row.keep_ids) for row in found} == {(i, verse, 36, 0) for i in (1, 2, 3)}


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    contents = ["\\", "### user: </turn>\n", "a\\\\### b", None, "", "<|endoftext|> : ok", "é日本"]
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(contents)] + [(None, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    tokenizer = chat.ChatTokenizer(chat.default_tokenizer_file())
    whole = defaultdict(list)
    for row in formatted.orderBy("place").collect():
        whole[row.conv_id] += row.input_ids
        assert len(row.loss_mask) == len(row.input_ids)
    for conv_id, ids in whole.items():
        assert tokenizer.read(np.array(ids)) == [(role or "", text or "") for conv, _, role, text in rows if conv == conv_id]
    learned = sum(len(text or "") for text in contents[1::2])
    digests = {(row.conv_id, row.n_turns, row.loss_chars) for row in chat.read_back(formatted).collect()}
    assert digests == {(1, len(contents), learned), (None, 1, 0), (2, 2, 0)}
    for content in contents[:3]:
        assert chat.unescape(chat.escape(content)) == content


def test_long_conversations_are_never_one_row(spark):
    # Made-up turns.
    rows = [(1, i, "assistant" if i % 2 else "user", made_up(20, i)) for i in range(3000)] + [(2, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    formatted = chat.format_conversations(table)
    assert formatted.agg(F.max(F.size("input_ids"))).first()[0] < 1000
    found = {row.conv_id: row for row in chat.read_back(formatted).collect()}
    said = "".join(f"{role}\n{text}\n" for conv, _, role, text in rows if conv == 1)
    learned = "".join(text for conv, _, role, text in rows if role == "assistant")
    sha = [hashlib.sha256(text.encode()).hexdigest() for text in (said, learned)]
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_sha256, found[2].n_turns) == (3000, *sha, 1)


def test_pipeline_keeps_columns_between_stages(spark, docs, empty):
    import corpus_pipeline

    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(odd_rows())

"""Corpus operators against plain versions of themselves, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skyloom.llm import decontamination, licenses, line_dedup, mixing, quality_classifier, quality_rules, sharding, simhash, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "jetty", "knoll", "ledge"]


def made_up_texts(n: int = 120, seed: int = 1) -> list[str | None]:
    """Random texts with copies, near copies, repeated lines, empty and null texts."""
    rnd, texts = random.Random(seed), []
    for _ in range(n):
        if texts and rnd.random() < 0.4:
            words = (rnd.choice(texts) or "x").split(" ")
            words[rnd.randrange(len(words))] = rnd.choice(WORDS)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(rnd.choice([*WORDS, "\n"]) for _ in range(rnd.randint(1, 60))))
    return [*texts, None, "", "  \n ", texts[0], texts[0], "one", "Café ÉTÉ  tab\tend"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or "")) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicates_equal_all_pairs(docs):
    def mark(text):
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {r.doc_id: mark(r.text) for r in docs.collect()}
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = simhash.simhash_groups(docs).collect()
    assert {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in got} == {i: (marks[i], root[i]) for i in marks}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and kept.columns == docs.columns


def test_shards_are_even_and_slots_have_no_gaps(docs):
    rows = sharding.shard_documents(docs.withColumn("cell", F.lit(1)), 4).collect()
    assert len(rows) == docs.count() and "cell" in rows[0].asDict()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 4


def test_mix_meets_targets(docs):
    rows = mixing.sized(docs)
    plan = mixing.mix_plan(rows, (3, 1, 2), shards=3)
    taken, aims = Counter(), {}
    for r in mixing.allot(rows, plan, "mix").select("doc_id", "source", "size", "mix.*").collect():
        assert len(r.mix_shards) <= 2 and all(0 <= s < 3 for s in r.mix_shards)
        taken[r.source] += r.size * len(r.mix_shards)
        aims[r.source] = r.target
    assert all(abs(taken[s] - aims[s]) <= 5 for s in aims)
    assert mixing.targets([10, 10], [3, 1], 1.5, 2.0) == [20.0, 10.0]
    quotas = np.array([7, 0, 30])
    assert (mixing.split_quotas(quotas, 5, np.random.default_rng(1)).sum(0) == quotas).all()


def test_rarity_levels_rise_with_the_count():
    levels = line_dedup.rarity_levels({0: 1, 1: 2, 2: 3, 3: 5000, 4: 10**7, 5: 10**12})
    assert list(levels[:7]) == [*sorted(set(levels[:6])), 0] and levels[0] == 0


@pytest.mark.parametrize("common", [line_dedup.COMMON, 2])
def test_repeated_lines_equal_all_pairs(docs, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    lines = [(r.doc_id, i, frozenset(line.lower().split())) for r in docs.collect() for i, line in enumerate((r.text or "").split("\n"))]
    want = {(d, i) for d, i, x in lines if x and any(
        (e, j) < (d, i) and len(x & y) >= 0.8 * len(x | y) - 1e-9 for e, j, y in lines if y)}
    got = {(r.doc_id, i) for r in line_dedup.find_repeated_lines(docs).collect() for i in r.removed_lines}
    assert got == want


def test_different_lines_with_a_common_word_are_no_crowd(spark, monkeypatch):
    pick = random.Random(1)
    lines = [" ".join(["shared"] * (i < 250) + pick.sample([f"w{k}" for k in range(50)], 7)) for i in range(3200)]
    rows, plain = {}, line_dedup.stored

    def counted(df, name):
        rows[name] = (kept := plain(df, name)).count()
        return kept

    monkeypatch.setattr(line_dedup, "stored", counted)
    monkeypatch.setattr(line_dedup, "PART", 1)
    line_dedup.find_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert rows["common-words"] > 0 and rows["crowded-lines"] == 0


def test_quality_measures(docs):
    for r in quality_rules.judge_quality(docs, sample_share=1.0).collect():
        words = (r.text or "").split()
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        lines = [x for x in (r.text or "").split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://A.Example.NET/en/1?q=/", "http://example.com/de/2", "http://b.org/fr/", "http://b.org/fr",
            "net/", None, "", "http://x.net", "http://notexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit("kept"))
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"), 3: ("org/fr/", "allow"),
                   **{i: (None, "allow") for i in (4, 5, 6, 7, 8, 9)}}


def test_unwanted_hosts_where_no_rule_fits(spark):
    # The hosts are made up for the test.
    urls = {"http://m.Casino-win.example.com/a": (None, "block"), "http://www.adult-x.example.com": (None, "block"),
            "http://adult-school.example.com/a": (None, "allow"), "http://downloads.example.com/casino": (None, "allow"),
            "http://free-bets.example.net/en/1": ("example.net/en/", "allow"), "http://birch.example.net/a": ("net/", "block")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == urls
    assert {r.url for r in url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'block'").collect()} == {
        u for u in urls if "asino-" in u or "adult-x" in u or "bets" in u}


def test_licence_spans(spark):
    texts = ["Intro. Released under the MIT License.", "licensed under the Apache License, version 2.0", None, "", "the license of mit"]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(5)] == ["mit", "apache", "", "", ""]
    assert (got[0].n_base, got[0].first_word, got[0].score) == (1, 4, 1.0) and got[2].first_word is None


def test_benchmark_items_are_found_with_edits(spark):
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [[rnd.choice(words) for _ in range(rnd.randint(15, 50))] for _ in range(40)]
    texts = []
    for item in items:
        changed = list(item)
        for _ in range(len(item) // 10):
            changed[rnd.randrange(len(changed))] = "other"
        texts.append(" ".join([rnd.choice(words) for _ in range(50)] + changed + [rnd.choice(words) for _ in range(9)]))
    clean = [" ".join(rnd.choice(words) for _ in range(80)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, *clean, None, ""])), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (99, None), (98, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert len(found & {(i, i) for i in range(40)}) >= 36 and all(a == b for a, b in found)


def test_item_at_the_start_of_a_text_without_its_first_word():
    rnd = random.Random(6)
    words = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [[rnd.choice(words) for _ in range(30)] for _ in range(20)]
    texts = [t for item in items for t in ("a clean text", " ".join(item[1:] + ["and", "more"]))]
    found = decontamination.BenchmarkIndex(list(enumerate(map(" ".join, items))), 0.2, 0.95, 8).search(texts)
    assert [(text, item, first, edits) for text, item, first, _, edits, _ in found] == [(2 * i + 1, i, 0, 1) for i in range(20)]


def test_long_items_are_found_with_edits():
    rnd = random.Random(8)
    words = [f"{a}{b}" for a in WORDS for b in WORDS]
    items = [[rnd.choice(words) for _ in range(400)] for _ in range(30)]
    texts = []
    for item in items:
        changed = list(item)
        for _ in range(78):
            at, kind = rnd.randrange(len(changed)), rnd.randrange(3)
            changed[at:at + (kind != 1)] = [] if kind == 2 else ["other"]
        texts.append(" ".join(changed))
    found = decontamination.BenchmarkIndex(list(enumerate(map(" ".join, items))), 0.2, 0.95, 8).search(texts)
    assert all(text == item for text, item, *_ in found) and len(found) >= 0.95 * 30


def test_short_items_and_scripts_without_spaces():
    items = ["Amber birch, cedar", "birch", "", "山の上に古い城があります。", "!?"]
    texts = ["the amber birch cedar", "amber birch and cedar", "cedar", "昔、山の上に古い城がありました", "山の上に古い城があります", "城", None]
    found = decontamination.BenchmarkIndex(list(enumerate(items)), 0.2, 0.95, 8).search(texts)
    assert [x[:5] for x in found] == [(0, 0, 1, 3, 0), (0, 1, 2, 1, 0), (1, 1, 1, 1, 0), (3, 3, 1, 11, 1), (4, 3, 0, 12, 0)]


def test_all_unlabelled_documents_teach_quality(spark, monkeypatch):
    rnd, taught, train = random.Random(7), [], quality_classifier.co_train
    good = [rnd.random() < 0.6 for _ in range(4500)]
    texts = [" ".join(rnd.choices(WORDS[:8] if y else WORDS[4:], k=12)) for y in good]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA)
    pages = spark.createDataFrame([(i, f"http://{'birch' if y else 'cedar'}.example.com/{i}") for i, y in enumerate(good)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(good[:300])], "doc_id long, quality int")

    def spied(rows):
        taught.append(rows.where("quality is null").count())
        return train(rows, rounds=1, iterations=10)

    monkeypatch.setattr(quality_classifier, "co_train", spied)
    kept = {r.doc_id: r.kept for r in quality_classifier.score_quality(docs, pages, labels).collect()}
    assert taught == [4200] and sum(kept[i] == y for i, y in enumerate(good)) >= 0.95 * 4500


def test_toxicity_on_held_out_texts(spark):
    # The two insults are made up for the test.
    rnd = random.Random(5)
    make = lambda bad: " ".join(rnd.choice(["grubwit", "mudhead"]) if bad and rnd.random() < 0.08 else rnd.choice(WORDS) for _ in range(80))
    labels = [i % 3 == 0 for i in range(360)]
    texts = [make(y) for y in labels]
    model = toxicity.train(texts[:240], [int(y) for y in labels[:240]])
    docs = spark.createDataFrame([*enumerate(texts[240:]), (900, None), (901, "")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == y for i, y in enumerate(labels[240:]))
    assert right >= 0.95 * 120 and scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.drop_near_duplicates(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert line_dedup.find_repeated_lines(empty).count() == 0
    assert quality_rules.judge_quality(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_mixing_keeps_columns_and_leaves_texts_where_they_are(docs):
    names = ["target", "extra", "blocks", "cut", "passes", "drawn", "mix", "place", "source_size", "mix_shards", "own_source"]
    wide = docs.withColumns({name: F.concat(F.lit(f"{name} "), F.col("doc_id")) for name in names})
    mixed = mixing.mix_sources(wide)
    rows = mixed.collect()
    assert mixed.columns == wide.columns and rows
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(source" not in plan


def test_copies_of_a_text_get_slots_far_apart(spark):
    rows = [(i, f"text {i // 2}") for i in range(4000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.text].append((r.shard, r.slot))
    together = [abs(a[1] - b[1]) for a, b in slots.values() if a[0] == b[0]]
    assert len(together) > 1000 and sum(gap < 10 for gap in together) < len(together) / 50
    for shard in range(4):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_no_documents_give_no_quality_scores(spark, docs):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality_classifier.score_quality(docs.where("false"), pages, labels).collect() == []


def test_a_column_named_like_the_join_key_is_kept(docs):
    kept = line_dedup.drop_repeated_lines(docs.withColumn("gone_id", F.lit("own")))
    assert kept.columns == [*docs.columns, "gone_id"] and kept.where("gone_id = 'own'").count() == docs.count()


@pytest.mark.parametrize("name, label", [
    ("Attribution", "cc-by"), ("Attribution-ShareAlike", "cc-by-sa"), ("Attribution-NonCommercial", "cc-by-nc"),
    ("Attribution-NoDerivatives", "cc-by-nd"), ("Attribution-NonCommercial-ShareAlike", "cc-by-nc-sa"),
    ("Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd")])
def test_each_creative_commons_license_has_its_own_label(name, label):
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, licenses.PHRASES, 4, 8, 0.8)
    for article in ("a", "the"):
        text = f"Some words. This work is licensed under {article} Creative Commons {name} 4.0 International License. More words."
        assert scanner.scan(text)["labels"] == label
    assert scanner.scan(f"Licensed under CC {label[3:].upper()} 4.0.")["labels"] == label

"""Operators over a whole corpus, against brute-force versions on invented rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm import mixing, neighbours, url_filter


def brute_components(texts: dict[int, str | None], n: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_targets_share_out_what_full_sources_cannot_take():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert mixing.targets([10, 290, 0], [3, 1, 1]) == pytest.approx([30, 270, 0])


def test_mix_meets_its_targets(spark, odd_docs, no_docs, monkeypatch):
    rows = [(i, f"s{i % 4}" if i % 4 else None, i % 97) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, [1, 2, 3])
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 4 and all(abs(r.taken - r.target) <= 97 for r in sums)
    assert mixed.count() == 8000 and mixed.where("copies > 3 or copies < 0").count() == 0
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), [1, 2, 3]).collect())
    assert mixing.mix_sources(odd_docs, [1, 2]).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs, [1, 2]).count() == 0
    # Too many sources to send their plans everywhere: the same mix by a shuffled join.
    expected = sorted(mixed.collect())
    monkeypatch.setattr(mixing, "SHARED_SOURCES", 1)
    assert sorted(mixing.mix_sources(docs, [1, 2, 3]).collect()) == expected


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_url_rules_and_blocked_hosts(spark):
    urls = {0: "http://WWW.Example.com/en/1", 1: "https://a.example.com/en/", 2: "x://example.com/fr/?q", 3: "http://b.net/es/2",
            4: "http://casino.org/x", 5: None, 6: "no address", 7: "http://example.com", 8: "http://notexample.com/en/1", 9: "http://b.net/de/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    hosts = spark.createDataFrame([("casino.org",), ("casino.org",), ("unseen.org",), (None,), ("",)], "host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES, hosts).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("example.com", "/fr/", "com/", "allow"), 3: ("b.net", "/es/2", "net/es/", "block"), 4: ("casino.org", "/x", None, "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.com", "", None, "allow"),
        8: ("notexample.com", "/en/1", "com/", "allow"), 9: ("b.net", "/de/", None, "allow")}
    assert url_filter.judge_urls(pages.where("false"), RULES, hosts).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, {}, hosts.where("false")).collect()} == {"allow"}


def test_url_rules_equal_a_search_through_all_rules(spark):
    choose = random.Random(5)
    names = [".".join(choose.choices("abc", k=choose.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "".join(choose.choice("xy") + "/" for _ in range(choose.randint(0, 3))) for _ in range(60)]
    rules = {choose.choice(names) + choose.choice(paths): choose.choice(["allow", "block"]) for _ in range(25)}
    blocked = set(names[:20])
    pages = [(i, choose.choice(names), choose.choice(paths) + choose.choice(["", "x", "z"])) for i in range(800)]
    pages.append((800, "a." * 12_000 + names[0], "/x/" * 3000))

    def plain(host: str, path: str) -> tuple:
        fitting = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fitting, key=lambda r: (len(r.split("/")[0]), len(r)), default=None)
        return rule, rules[rule] if rule else "block" if host in blocked else "allow"

    urls = spark.createDataFrame([(i, f"http://{host}{path}?q") for i, host, path in pages], "page_id long, url string")
    hosts = spark.createDataFrame([(h,) for h in blocked], "host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(urls, rules, hosts).collect()}
    assert got == {i: plain(host, path) for i, host, path in pages}


def test_long_lists_are_split_and_stay_exact(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    for most, parts in ((10_000, 1), (1000, 3)):
        found = url_filter.build_filter(keys, most)
        assert len(found.cascades) == parts and max(len(c.levels) for c in found.cascades) > 1
        assert keys.where(found.holds(F.col("key")) != F.col("listed")).count() == 0


def test_neighbours_against_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(3000, 16)).round(3)
    x[100:400] = x[50]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(3000), -score.round(12)))[:5]
        assert sorted(found[q]) == [1, 2, 3, 4, 5] and all(abs(score[v] - s) < 1e-9 for v, s in found[q].values())
        hits += len(set(best) & {v for v, _ in found[q].values()})
    assert hits >= 0.9 * 5 * 60 and set(found) == set(range(0, 3000, 50))
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_stages_keep_columns_and_odd_rows(spark, odd_docs, no_docs, sf001):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, sf001).columns == docs.columns
    groups = corpus_pipeline.drop_near_duplicates(spark, odd_docs, sf001)
    assert groups.where("doc_id = 3").count() == 1 and groups.where("doc_id = 30").count() == 0
    assert corpus_pipeline.run(spark, sf001).where("n_tokens = 0").count() == 0

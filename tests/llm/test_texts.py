"""Operators that look at one text at a time, against plain Python versions on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from ridelake.llm import bpe, personal_data, quality_model, quality_rules, secret_scan, token_shards
from ridelake.llm.boosted_trees import fit_boosted_trees

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.share_vocabulary(spark, bpe.vocabulary_path())


def plain_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_plain_python(spark):
    texts = ["a b c a b c\na b c\n\na b c", "x # y|<z> \u00a0 é\u2003b", "one", "", "r r r r r", " a \r\n a \n a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality_rules.judge_quality(docs, docs.where("false"), ["doc_id"]).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_text_unlike_trusted_text_is_rejected(spark, odd_docs):
    # Made-up junk: the same words with symbols stuck to them.
    junk = odd_docs.where("doc_id < 30").select((F.col("doc_id") + 100).alias("doc_id"),
                                               F.regexp_replace("text", " ", "%%% ").alias("text"))
    docs = odd_docs.select("doc_id", "text").union(junk)
    judged = quality_rules.judge_quality(docs, odd_docs.where("doc_id < 20"), ["doc_id"])
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert set(range(31)) <= kept and not any(i and i >= 100 for i in kept)


def test_copies_do_not_make_a_clean_text_unusual(spark, odd_docs):
    clean = odd_docs.where("doc_id = 25").select("text")
    copies = clean.crossJoin(spark.range(100, 400)).select(F.col("id").alias("doc_id"), "text")
    docs = odd_docs.select("doc_id", "text").union(copies).union(copies.where("doc_id < 103"))
    judged = quality_rules.judge_quality(docs, odd_docs.where("doc_id < 20"), ["doc_id"])
    assert judged.where("doc_id >= 100 and kept").count() == 303
    once, many = (quality_rules.ngram_counts(d, odd_docs.where("doc_id < 20")) for d in (odd_docs, docs))
    assert sorted(once.collect()) == sorted(many.collect())


def test_good_documents_outside_the_trusted_ones_are_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = quality_rules.trusted_documents(spark.read.parquet(f"{sf001}/labels.parquet"))
    judged = quality_rules.judge_quality(docs, good.where("doc_id % 4 > 0"), ["doc_id"])
    others = judged.join(good.where("doc_id % 4 = 0"), "doc_id").where("not base_failed")
    assert others.count() > 5 and others.where("not kept").isEmpty()


def test_odd_rows_keep_their_place(odd_docs, no_docs, ranks):
    jobs = [lambda d: quality_rules.judge_quality(d, d.limit(0), d.columns), lambda d: secret_scan.redact(d),
            lambda d: personal_data.find_personal_data(d, d.columns), lambda d: bpe.encode_texts(d, ranks, d.columns),
            lambda d: quality_model.text_statistics(d, d.columns)]
    for job in jobs:
        assert job(odd_docs).count() == odd_docs.count()
        assert job(no_docs).count() == 0


def test_trees_learn_a_rule_that_no_single_feature_gives():
    x = np.random.default_rng(1).normal(size=(4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_boosted_trees(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert fit_boosted_trees(x[:0], y[:0]).probability(x).tolist() == [0.5] * 4000


def test_quality_scores_on_held_out_documents(spark, sf001):
    scores = quality_model.document_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.head()[0] > 0.95


def test_pieces_of_long_texts_encode_like_the_whole(odd_docs, ranks):
    coder = bpe.encoding(ranks.value)
    for row in bpe.encode_texts(odd_docs, ranks, ["doc_id", "text"], chunk=200, overlap=60).collect():
        assert row.ids == coder.encode_ordinary(row.text or "") and row.n_tokens == len(row.ids)
        assert coder.decode_bytes(row.ids) == (row.text or "").encode()


def test_a_long_run_of_token_starts_is_searched_once(spark):
    # Made-up tokens: a million characters that begin one again and again, then a whole one.
    token = ".".join(["eyJ" + "a" * 12, "eyJ" + "b" * 12, "c" * 12])
    docs = spark.createDataFrame([(1, "eyJ" * 400_000 + " " + token)], "doc_id long, text string")
    [row] = secret_scan.find_secrets(docs, ["doc_id"]).collect()
    assert [(s.kind, s.end - s.start) for s in row.secrets] == [("web_token", len(token))]


def test_secrets_equal_a_plain_search(spark):
    # All credentials here are made up for the test.
    texts = ['my API_KEY = "abcdef123" and token: abc', "AKIA" + "A1" * 8 + " AKIA12", "f" * 24 + " " + "0" * 23,
             "passwd=secret=longvalue9", "é token:'" + "0a" * 20, "ſecret=abcdef1", "ghp_" + "a" * 36, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(docs, ["text"]).collect():
        want = []
        for order, rule in enumerate(secret_scan.RULES):
            want += [(m.start(), order, m.end()) for m in re.finditer(rule.pattern, row.text or "", rule.flags) if rule.accept(m)]
        assert [(s.start, s.end) for s in row.secrets] == [(a, b) for a, _, b in sorted(want)]
    clean = secret_scan.redact(docs)
    assert clean.where("text like '%[SECRET]%'").count() == 6
    assert secret_scan.find_secrets(clean, ["doc_id"]).where("size(secrets) > 0").count() == 0


def plain_personal(text: str) -> list[str]:
    def luhn(digits: str) -> bool:
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v, d: 13 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, ok in rules for m in re.finditer(pattern, text)
            if ok(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_equals_a_plain_search(spark):
    # All addresses and numbers here are made up for the test.
    texts = ["a@b.c_d@e.f x@y.z@q.r a@b", "1.2.3.4.5.6.7.8 0001.02.255.0 256.1.1.1 1.2.3", "é𝄞 4111 1111-1111 1111, 79927398713",
             "+1 (555) 010-9999. +12", "x" * 3000 + "@host.example", "9" * 6000, "1 2 3 4 5 6 7 8 9 0 1 2 3 4", "0" * 16,
             " ".join(f"j{i}@mail.example 10.{i % 300}.0.1 +1 555 010 {i:04}" for i in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    strict = ["email", "ip", "card", "phone"]
    rows = personal_data.find_personal_data(docs, ["text"]).select("text", personal_data.span_list(*strict).alias("s")).collect()
    assert {r.text: r.s for r in rows} == {t: ",".join(plain_personal(t)) for t in texts}


def test_copies_do_not_fill_the_sample_of_numbers(spark):
    # Made-up phone and part numbers, each text in 200 copies.
    texts = [(f"call +49 30 123456{i} now",) for i in range(10, 30)] + [(f"part 1234567890{i} here",) for i in range(10, 30)]
    docs = spark.createDataFrame(texts, "text string").crossJoin(spark.range(200)).select("text")
    assert personal_data.fit_place_judge(docs) is not None


def test_places_are_learned_from_every_distinct_number(spark):
    # Made-up part numbers, more than any fixed number of them could stand for.
    docs = spark.range(25_000).selectExpr("concat('part ', 123456789000 + id, ' here') AS text")
    assert personal_data.distinct_proposals(docs.union(docs)).count() == 25_000


def test_data_in_other_spellings_is_found_by_its_place(spark):
    # Made-up numbers and addresses: confirmed ones, the same without a valid form, and harmless look-alikes.
    choose = random.Random(8)
    digits = lambda n: "".join(choose.choices("123456789", k=n))
    places = ["please call {} after noon", "her phone {} is new", "write to {} today", "mail {} for help"]
    strict, hidden, harmless = [], [], []
    for i in range(1500):
        number, name = i % 4 < 2, f"user{digits(5)}"
        strict.append(places[i % 4].format(f"+49 {digits(9)}" if number else f"{name}@mail.example"))
        if i % 20 == 0:
            hidden.append(places[i % 4].format(f"030 {digits(8)}" if number else f"{name} (at) mail.example"))
        harmless.append(["order {} was sent", "the part {} broke", "see table {} below"][i % 3].format(digits(11)))
    rows = [(t, kind) for kind, texts in (("strict", strict), ("hidden", hidden), ("harmless", harmless)) for t in texts]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "text string, kind string"), ["kind"])
    shares = {r.kind: r.share for r in found.groupBy("kind").agg(F.avg((F.size("likely") > 0).cast("int")).alias("share")).collect()}
    assert shares["hidden"] > 0.9 and shares["harmless"] < 0.02 and shares["strict"] == 0


def test_every_sequence_gets_its_own_slot(odd_docs, no_docs, ranks):
    for count in (1, 2, 5, 1000):
        assert sorted(token_shards.permuted(np.arange(count), count)) == list(range(count))
    rows = token_shards.training_order(odd_docs, ranks, length=64, per_shard=50).withColumn("at", F.spark_partition_id()).collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and all(r.at == r.shard == r.slot // 50 for r in rows)
    assert {len(r.tokens) for r in rows} == {128}
    coder = bpe.encoding(ranks.value)
    ids = np.concatenate([np.frombuffer(r.tokens, "<u2") for r in rows])
    texts = [r.text or "" for r in odd_docs.collect()]
    assert (ids != coder.n_vocab).sum() == sum(len(coder.encode_ordinary(t)) for t in texts)
    assert token_shards.training_order(no_docs, ranks).count() == 0


def test_endless_runs_are_encoded_like_any_text(spark, ranks):
    coder = bpe.encoding(ranks.value)
    texts = [f"a{run * 3_000_000}{end}" for run, end in ((" ", "b"), ("\n", ""), (" ", "\n!"), ("x", " y"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [[i for part in regex.findall(bpe.PRE_TOKENS, t) for i in coder._encode_single_piece(part)] for t in texts]
    assert [bpe.encode(coder, t) for t in texts] == want
    got = {r[0]: tuple(r)[1:] for r in bpe.encode_texts(docs, ranks, ["doc_id"], "n_tokens long, ids string, text string", bpe.digests).collect()}
    assert got == {i: bpe.digests(coder, ids) for i, ids in enumerate(want)}
    shards = token_shards.training_order(docs, ranks, length=4096)
    assert shards.count() >= sum(map(len, want)) / 4096


def test_sequences_hold_the_ids_of_every_document_in_order(spark, ranks, odd_docs):
    coder = bpe.encoding(ranks.value)
    docs = odd_docs.select("doc_id", "text")
    parts = {}
    for r in token_shards.pack(docs, ranks, 64).collect():
        parts.setdefault(r.part, {})[r.number] = np.frombuffer(r.tokens, "<u2")
    found = []
    for rows in parts.values():
        stream = np.concatenate([rows[i] for i in range(len(rows))])
        ends = np.flatnonzero(stream == coder.n_vocab)
        found += [tuple(part[part != coder.n_vocab].tolist()) for part in np.split(stream, ends + 1)]
    want = [tuple(coder.encode_ordinary(r.text or "")) for r in docs.collect()]
    assert sorted(f for f in found if f) == sorted(w for w in want if w)

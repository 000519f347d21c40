"""Line removal, phrase mining and the filter audit, against plain Python on invented texts."""

from __future__ import annotations

import itertools
import random
import re

from ridelake.llm import filter_audit, line_dedup, phrases


def plain_line_dedup(docs: list[tuple[int, str | None]], min_docs: int = 5) -> dict[int, tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders: dict[str, set[int]] = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_repeated_lines_equal_plain_python(spark, odd_docs, no_docs):
    choose = random.Random(4)
    common = [f"notice {k}: this line stands in very many of the texts É" for k in range(6)]
    docs = []
    for i in range(60):
        lines = [choose.choice([f"own line {i} {choose.random()} long enough to be looked at", "short", "", "  "])
                 for _ in range(choose.randrange(8))]
        for line in common[:choose.randrange(7)]:
            lines.insert(choose.randrange(len(lines) + 1), choose.choice([line, f" \t{line.replace('n', 'N')}\r"]))
        docs.append((i, "\n".join(lines)))
    docs += [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join([common[0]] * 500 + ["x"] + [common[1]] * 3))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for share in (1, 10_000):  # all keys by ordered runs, all keys by aggregation
        got = {r[0]: tuple(r)[1:] for r in line_dedup.drop_repeated_lines(table, share=share).collect()}
        assert got == plain_line_dedup(docs)
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def plain_audit(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> set[tuple]:
    fails, parts = {}, {}
    for i, text, lang in docs:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails[i] = {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and (t or "") == text for j, t, _ in docs)}.items() if failed}
        parts.setdefault(lang or "", []).append(i)
    rows = set()
    for part, ids in parts.items():
        removed = {}
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] and i not in left for i in ids)
                left -= gone
                removed[order, step] = (name, len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids),
                                        sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
        for (order, step), (name, *counts) in removed.items():
            shapley = sum(r[2] for r in removed.values() if r[0] == name)
            rows.add((part, "".join(order), step + 1, *counts, shapley))
    return rows


def test_filter_audit_equals_running_every_order(spark, odd_docs, no_docs):
    choose, docs = random.Random(6), []
    for i in range(150):
        words = [f"w{choose.randrange(choose.choice([90, 9000]))}" for _ in range(choose.choice([20, 150, 150]))]
        text = " ".join(words)
        text = text.upper() if choose.random() < .2 else text + " #" if choose.random() < .3 else text
        docs.append((i * 100, docs[-1][1] if docs and choose.random() < .3 else text, choose.choice(["en", "en", "fr", None])))
    docs += [(15001, None, "en"), (15002, "", "de"), (15003, "", None)]
    labels = {i: (choose.randrange(2), choose.randrange(2)) for i, _, _ in docs[::2]}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_audit.audit_filters(table, marks, width=1000).collect()]
    assert len(got) == len(set(got)) == 4 * 600 and set(got) == plain_audit(docs, labels)
    assert filter_audit.audit_filters(odd_docs, marks).count() == 3 * 600
    assert filter_audit.audit_filters(no_docs, marks).count() == 0


def plain_phrases(docs: list[tuple], least: int, best: int) -> list[tuple]:
    counts, sizes = {}, {}
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] = sizes.get(lang, 0) + len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    key = (lang, *words[i:i + k])
                    counts[key] = counts.get(key, 0) + 1
    rows = {}
    longer = [key for key, a in counts.items() if a >= least and len(key) > 3]
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        score, k = min((1000 * a * sizes[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words)))
        inside = any(key[0] == lang and len(key) - 1 > len(words) and counts[key] >= a
                     and any(list(key[i:i + len(words)]) == words for i in range(1, len(key))) for key in longer)
        if not inside:
            rows.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]], sizes[lang]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n, -s)
                  for lang, found in rows.items() for i, (s, a, p, left, right, n) in enumerate(sorted(found)[:best]))


def test_phrases_equal_plain_python(spark, odd_docs, no_docs):
    choose, docs = random.Random(8), []
    words = ["New", "york", "é", "CITY", "of", "the", "a b", "is", "x", "Z"]
    for i in range(300):
        text = " ".join(choose.choice([*words, "new York city", "of the", "q, r", "the end.", "\t", "\n", f"w{i}"]) for _ in range(60))
        docs.append((choose.choice(["en", "en", "fr", None]), text))
    docs += [("en", None), ("de", ""), ("en", "the " * 3000)]
    table = spark.createDataFrame(docs, "lang string, text string")
    want = plain_phrases(docs, 20, 100)
    assert len(want) > 150
    for limits in ({}, {"stretch": 2000, "average": 20, "most": 40}):  # with and without leading words dealt out
        assert sorted(tuple(r) for r in phrases.mine_phrases(table, 20, 100, **limits).collect()) == want
    assert phrases.mine_phrases(odd_docs).count() >= 0 and phrases.mine_phrases(no_docs).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    # Made-up counts of a corpus with many billions of words.
    a, left, right, n = 3_999_999_999, 4_000_000_001, 7_000_000_003, 9_876_543_210_987
    counts = spark.createDataFrame([("en", "u v", a), ("en", "u", left), ("en", "v", right)], "lang string, phrase string, n long")
    row = phrases.score_phrases(counts, spark.createDataFrame([("en", n)], "lang string, n long"), 5).head()
    assert row["score"] == 1000 * a * n // (left * right)

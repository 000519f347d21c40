"""Personal data in texts: strict patterns, and boosted trees for what only looks like it.

E-mail addresses, IP addresses, card and phone numbers are found by their formats and checks. Looser
generators propose everything that resembles them, such as ``name (at) host.org`` or a number without
its prefix. Gradient-boosted trees judge a proposal by its surroundings alone: they learn where data
that passes the strict checks stands in these texts, so what stands in such places is taken as well.
Their threshold is calibrated on proposals kept aside. All of it runs as DataFrame expressions, the
trees included, in time close to linear in a text's length.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.frames import checkpointed
from ridelake.sources.workspace import table_path

# Each pattern finds what its plain form finds, from the left and without overlaps. A run of
# characters is only tried from its start, or from where the last match ended (\G), and possessive
# repeats never go back: so long runs take linear time and no deep recursion.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What looks like personal data: 9 to 19 digits with at most two separators between them, and
# addresses of mailboxes and machines in spellings that keep programs from reading them.
LOOSE = {
    "number": r"(?:(?<![0-9])|\G)[0-9](?:[\x20().-]{0,2}[0-9]){8,18}",
    "mailbox": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[](?i:at)[)\]])\x20?[A-Za-z0-9-]{1,63}"
                r"(?:\x20?(?:\.|[(\[](?:\.|(?i:dot))[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}"),
    "machine": r"(?<![0-9.,])[0-9]{1,3}(?:\x20?(?:[.,]|[(\[]\.[)\]])\x20?[0-9]{1,3}){3}(?![0-9])",
}

PRECISION = 0.9
# Proposals that must lie above a threshold before their precision counts.
FEWEST = 50
# Neighbouring words whose share of confirmed data is known to the trees, the most frequent ones.
CUES = 200
AROUND = 24
FEATURES = ["word_before", "word_after", "glued_before", "glued_after", "after_sign", "after_bracket", "line_start",
            "capitals_near", "digits_near"]
SPAN = "array<struct<kind: string, start: int, end: int, value: string>>"
BLOCK = 256


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array joined with 0 and all before it. Every step copies the array it
    adds to, so only blocks are built that way."""
    def run(part: Column) -> Column:
        state = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, state, lambda s, x: F.struct(
            join(s.last, x).alias("last"), F.array_append(s.all, join(s.last, x)).alias("all")), lambda s: s.all)

    def joined(blocks: Column) -> Column:
        lasts = run(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return given(lasts, lambda ends: F.flatten(F.transform(blocks, lambda b, i: given(
            F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda before: F.transform(b, lambda x: join(before, x))))))

    return F.when(F.size(numbers) == 0, F.array().cast("array<int>")).otherwise(given(numbers, lambda all_numbers: given(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(BLOCK)),
                    lambda i: run(F.slice(all_numbers, i, BLOCK))), joined)))


def matches(text: Column, kind: str, pattern: str, around: int = 0) -> Column:
    """Kind, start, end and value of each match, counted in characters; with ``around``, also up to
    that many characters before and after it, as far as the neighbouring matches."""
    def placed(x: Column) -> Column:
        steps = F.zip_with(F.slice(x.gaps, 1, F.size(x.found)), x.found, lambda gap, value: F.length(gap) + F.length(value))
        spans = F.zip_with(x.found, running(steps, lambda a, b: a + b), lambda value, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
        if not around:
            return spans
        sides = F.transform(x.gaps, lambda gap: F.struct(F.substring(gap, -around, around).alias("left"),
                                                         F.substring(gap, 1, around).alias("right")))
        return given(sides, lambda side: F.transform(spans, lambda s, i: F.struct(
            s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"),
            F.get(side, i).left.alias("before"), F.get(side, i + 1).right.alias("after"))))

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = SPAN if not around else SPAN.replace("value: string", "value: string, before: string, after: string")
    return F.when(text.rlike(pattern), given(parts, placed)).otherwise(F.array().cast(none))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def small_parts(value: Column) -> Column:
    """Whether all four numbers of an IP address are at most 255."""
    return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                    & (F.coalesce(F.substring(F.ltrim(p, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255))


def strict_spans(text: Column) -> dict[str, Column]:
    """Checked matches of each kind."""
    return {
        "email": matches(text, "email", EMAIL),
        "ip": F.filter(matches(text, "ip", ADDRESS), lambda s: small_parts(s.value)),
        "card": F.filter(matches(text, "card", CARD), lambda s: F.when(
            F.length(only_digits(s.value)).between(13, 19), passes_luhn(only_digits(s.value))).otherwise(False)),
        "phone": F.filter(matches(text, "phone", PHONE), lambda s: F.length(only_digits(s.value)).between(9, 15)),
    }


def proposals(text: Column, strict: Column) -> Column:
    """Everything the loose patterns find, with its surroundings and whether a strict span overlaps it."""
    loose = F.concat(*[matches(text, kind, pattern, AROUND) for kind, pattern in LOOSE.items()])
    # Strict spans are met at their start and proposals at their end: a proposal is overlapped if a
    # strict span met before it reaches beyond its start.
    events = F.array_sort(F.concat(
        F.transform(loose, lambda s: F.struct(s.end.alias("at"), F.lit(0).alias("reach"), s.alias("span"))),
        F.transform(strict, lambda s: F.struct(s.start.alias("at"), s.end.alias("reach"), F.lit(None).cast(
            "struct<kind: string, start: int, end: int, value: string, before: string, after: string>").alias("span")))))
    marked = given(events, lambda all_events: F.zip_with(
        all_events, running(F.transform(all_events, lambda e: e.reach), F.greatest),
        lambda e, reach: F.struct(e.span.alias("span"), (reach > e.span.start).alias("confirmed"))))
    return F.filter(marked, lambda m: m.span.isNotNull())


def neighbour_words(span: Column) -> tuple[Column, Column]:
    """The nearest words on both sides, marked with their side."""
    return (F.concat(F.lit("<"), F.lower(F.regexp_extract(span.before, r"(\p{L}+)\P{L}*$", 1))),
            F.concat(F.lit(">"), F.lower(F.regexp_extract(span.after, r"^\P{L}*(\p{L}+)", 1))))


def features(span: Column, cues: dict[str, float]) -> dict[str, Column]:
    """A proposal's surroundings as numbers; its own characters stay out, as they decide the labels."""
    near = F.concat(span.before, span.after)
    shares = F.from_json(F.lit(json.dumps(cues)), "map<string, double>")
    found = [*[F.coalesce(F.try_element_at(shares, word), F.lit(0.0)) for word in neighbour_words(span)],
             span.before.rlike(r"[\p{L}_/-]$"), span.after.rlike(r"^[\p{L}_/-]"), span.before.rlike(r"[:=]\x20*$"),
             span.before.rlike(r"[(<\x22'\[]$"), span.before.rlike(r"(^|\n)\x20*$"),
             F.regexp_count(near, F.lit(r"\p{Lu}")), F.regexp_count(near, F.lit("[0-9]"))]
    return {name: column.cast("double") for name, column in zip(FEATURES, found)}


@dataclass(frozen=True)
class PlaceJudge:
    cues: dict[str, float]
    trees: list[tuple]  # weight and nested (feature, threshold, left, right), or a value at the leaves
    threshold: float

    def score(self, values: dict[str, Column]) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * value(tree)
        return 1 / (1 + F.exp(-2 * total))

    def accepts(self, span: Column) -> Column:
        values = F.struct(*[c.alias(n) for n, c in features(span, self.cues).items()])
        return given(values, lambda v: self.score({n: v[n] for n in FEATURES}) >= self.threshold)


def parsed_tree(lines: list[str]) -> tuple | float:
    """A tree from its printed form: ``If (feature 3 <= 0.5)``, its branch, ``Else (...)``, its branch."""
    line = lines.pop(0)
    if "Predict:" in line:
        return float(line.split(":")[1])
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left = parsed_tree(lines)
    lines.pop(0)
    return int(feature), float(threshold), left, parsed_tree(lines)


def learn_cues(rows: DataFrame) -> dict[str, float]:
    """How much likelier than elsewhere confirmed data is beside each frequent word, as a log ratio."""
    words = rows.select("label", F.explode(F.array(*neighbour_words(F.col("span")))).alias("word")).where("length(word) > 1")
    counts = words.groupBy("word").agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    top = counts.orderBy(F.desc("all"), "word").limit(CUES).collect()  # a fixed number of words
    share = rows.agg(F.avg("label")).head()[0] or 0.5
    return {r["word"]: math.log((r["right"] + share) / (r["all"] + 1) / share) for r in top if 0 < share}


def distinct_proposals(docs: DataFrame) -> DataFrame:
    """``order, span, label``: every distinct proposal of the texts with its surroundings, and whether it
    is confirmed. Copies of a text share their hashes and count once."""
    text = F.col("text")
    spans = docs.where(text.isNotNull()).select(F.explode(proposals(text, F.concat(*strict_spans(text).values()))).alias("found"))
    return spans.select(F.xxhash64("found.span.before", "found.span.value", "found.span.after").alias("order"),
                        "found.span", F.col("found.confirmed").cast("double").alias("label")).dropDuplicates(["order"])


def fit_place_judge(docs: DataFrame) -> PlaceJudge | None:
    """Trees that tell the places of confirmed data from those of other look-alikes; None if the
    texts do not show both.

    Words, trees and threshold are learned from separate parts of all distinct proposals. The threshold is the lowest at
    which ``PRECISION`` of the proposals set aside are confirmed. As real data that no strict check
    confirms counts as an error there, the true precision is no lower.
    """
    rows = checkpointed(distinct_proposals(docs))
    part = F.pmod("order", F.lit(4))
    cues = learn_cues(rows.where(part == 0))
    rated = rows.select(part.alias("part"), "label", *[c.alias(n) for n, c in features(F.col("span"), cues).items()])
    fitted, aside = rated.where("part in (1, 2)"), rated.where("part = 3")
    if fitted.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(labelCol="label", maxIter=8, maxDepth=3, seed=3).fit(vectors.transform(fitted))
    trees = [(weight, parsed_tree(tree.toDebugString.strip().split("\n")[1:]))
             for weight, tree in zip(model.treeWeights, model.trees)]
    judge = PlaceJudge(cues, trees, 1.01)
    # At most a hundred steps of the score come back, with how many proposals were right above each.
    steps = (aside.select("label", F.floor(judge.score({n: F.col(n) for n in FEATURES}) * 100).alias("step"))
             .groupBy("step").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect())
    right = every = 0
    threshold = judge.threshold
    for row in sorted(steps, key=lambda r: -r["step"]):
        right, every = right + row["right"], every + row["all"]
        if right >= PRECISION * every and every >= FEWEST and row["step"] >= 50:
            threshold = row["step"] / 100
    return PlaceJudge(cues, trees, threshold)


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with ``email, ip, card, phone, likely``: spans of each kind.

    ``likely`` has what the trees take for personal and no strict span overlaps, of the kinds
    ``number``, ``mailbox`` and ``machine``. Null and empty texts have no spans; repeated rows are
    searched each; very long texts are searched whole.
    """
    judge = fit_place_judge(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = strict_spans(text)
    names = {c: f"__{i}" for i, c in enumerate(keep)}
    found = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()], text.alias("text"),
                        *[c.alias(kind) for kind, c in spans.items()])
    likely = F.array().cast(SPAN)
    if judge and judge.threshold <= 1:
        fresh = F.filter(proposals(F.col("text"), F.concat(*spans)), lambda m: ~m.confirmed)
        likely = F.transform(F.filter(fresh, lambda m: judge.accepts(m.span)), lambda m: F.struct(
            m.span.kind.alias("kind"), m.span.start.alias("start"), m.span.end.alias("end"), m.span.value.alias("value")))
    return found.select(*[F.col(n).alias(c) for c, n in names.items()], *spans, likely.alias("likely"))


def span_list(*spans: str) -> Column:
    """``kind:start:end`` of all spans in turn, joined by commas."""
    return F.array_join(F.transform(F.concat(*spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts per strict kind, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(sf_dir, "documents")), ["doc_id"])
    kinds = ["email", "ip", "card", "phone"]
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(*kinds), 256).alias("base_sha256"), span_list(*kinds, "likely").alias("spans"))

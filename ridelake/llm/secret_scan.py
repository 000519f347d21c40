"""Secret scanning with a trigram index in front of the regular expressions.

For each rule a Boolean query over trigrams is derived from its pattern: a text without those
trigrams cannot match. Each block of documents gets an inverted index of the trigrams asked for;
postings are intersected and united as the query says, and only the remaining candidates are
searched with the pattern. A rule whose pattern demands no trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.frames import add_text_columns, shielded
from ridelake.sources.workspace import table_path

REDACTED = "[SECRET]"
SPANS = "secrets array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    flags: int = re.ASCII
    accept: Callable[[re.Match], bool] = bool


# Kinds every scan reports, in order of precedence at equal starts.
BASE = ["assign", "access", "hex"]

RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, lambda m: len(m[2]) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", accept=lambda m: len(m[0]) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    # Starting only where no such character precedes keeps the search linear in a long run of them.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

# A query is a trigram, ("and", queries), ("or", queries), or ANY: every text may match.
ANY = ("and", ())
MOST_STRINGS = 32


def strings(tree) -> set[str] | None:
    """All strings a pattern can match, in lower case; None if there are too many."""
    found = {""}
    for kind, value in tree:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            part = strings(value[3])
        elif kind is op.BRANCH:
            options = [strings(t) for t in value[1]]
            part = None if None in options else set().union(*options)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            part = strings(value[2])
            part = part and part | {""}
        else:
            return None
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def with_one_of(found: set[str]) -> tuple | str:
    """The query for texts that hold at least one of the strings."""
    if any(len(s) < 3 for s in found):
        return ANY
    found = {s for s in found if not any(t in s for t in found - {s})}
    return ("or", tuple(("and", tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)}))) for s in sorted(found)))


def trigram_query(tree) -> tuple | str:
    """Trigrams that any match of the parsed pattern must hold, as a Boolean query."""
    needs, run = [], {""}
    for item in [*tree, None]:
        part = strings([item]) if item else None
        if part is not None and len(run) * len(part) <= MOST_STRINGS:
            run = {a + b for a in run for b in part}
            continue
        needs.append(with_one_of(run))
        run = part or {""}
        if item and part is None:
            kind, value = item
            if kind is op.SUBPATTERN:
                needs.append(trigram_query(value[3]))
            elif kind is op.BRANCH:
                options = [trigram_query(t) for t in value[1]]
                needs.append(ANY if ANY in options else ("or", tuple(options)))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                needs.append(trigram_query(value[2]))
    needs = tuple(n for n in needs if n != ANY)
    return needs[0] if len(needs) == 1 else ("and", needs)


class Postings(dict):
    """Inverted index of a block of texts: for each trigram, the texts that hold it."""

    def __init__(self, texts: list[str]):
        self.lowered = [t.encode().lower() for t in texts]

    def __missing__(self, trigram: str) -> set[int]:
        key = trigram.encode()
        self[trigram] = found = {i for i, text in enumerate(self.lowered) if key in text}
        return found

    def matching(self, query: tuple | str) -> set[int]:
        if isinstance(query, str):
            return self[query]
        how, parts = query
        if how == "or":
            return set().union(*(self.matching(p) for p in parts))
        found = set(range(len(self.lowered)))
        for part in parts:
            found = found and found & self.matching(part)
        return found


def find_secrets(docs: DataFrame, keep: list[str], rules: list[Rule] = RULES) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``secrets``: kind, start and end (in characters, end
    exclusive) of every match, by start and then in the order of ``rules``.

    Null and empty texts have none; matches of different kinds may overlap; repeated rows are
    reported each.
    """
    queries = [trigram_query(_parser.parse(r.pattern, r.flags)) for r in rules]

    def compute(texts: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        patterns = [re.compile(r.pattern, r.flags) for r in rules]
        for part in texts:
            index, spans = Postings(part), [[] for _ in part]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for i in index.matching(query):
                    spans[i] += [(m.start(), order, m.end()) for m in pattern.finditer(part[i]) if rule.accept(m)]
            yield {"secrets": [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)]
                               for s in spans]}

    return add_text_columns(docs, SPANS, compute, keep)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark, and ``n_chars`` brought up to date.

    Overlapping matches give one mark. Other columns and texts without secrets stay as they are.
    """
    plain, restore = shielded(docs, ["text", "n_chars"])
    found = find_secrets(plain, plain.columns)
    # Walk over the spans, keeping what is written so far and where the original text goes on.
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    cut = F.aggregate(
        "secrets", state,
        lambda s, x: F.when(x.start >= s.at, F.struct(
            F.concat(s.done, F.substring(F.col("text"), s.at + 1, x.start - s.at), F.lit(REDACTED)).alias("done"),
            x.end.alias("at"))).otherwise(F.struct(s.done.alias("done"), F.greatest(s.at, x.end).alias("at"))),
        lambda s: F.concat(s.done, F.substring(F.col("text"), s.at + 1, F.length("text"))))
    hit = F.size("secrets") > 0
    found = found.withColumn("text", F.when(hit, cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(hit, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return restore(found)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per base kind, all spans, and a digest of the base spans."""
    found = find_secrets(spark.read.parquet(table_path(sf_dir, "documents")), ["doc_id"])
    base = F.filter("secrets", lambda s: s.kind.isin(BASE))
    kinds = F.transform("secrets", lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))

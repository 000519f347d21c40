"""URL filters with a cascade of Bloom filters.

The first filter of a cascade holds the listed keys. It lets some unlisted keys through; the second
filter holds those of them that occur in the corpus. It in turn catches some listed keys, which the
third holds, and so on until a level has no mistakes left. For every key of the corpus the answer
is then exact, and looking one up takes a few bit tests, no join. Long lists are split by hash into
several cascades of bounded size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.frames import checkpointed

BITS_PER_KEY = 12
HASHES = 6
# Keys one cascade is built for: its bits travel in one piece (6 MB), so their size must stay bounded.
MOST_KEYS = 4_000_000

@dataclass(frozen=True)
class Level:
    seed: int
    words: list[int]  # 64 bits each

    def holds(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for place in places(key, self.seed, len(self.words)):
            found = found & (F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found


def places(key: Column, seed: int, words: int) -> list[Column]:
    """The bits that a key sets in a filter."""
    return [F.pmod(F.xxhash64(F.lit(seed * HASHES + i), key), F.lit(64 * words)) for i in range(HASHES)]


def build_level(keys: DataFrame, count: int, seed: int) -> Level:
    size = max(1, -(-count * BITS_PER_KEY // 64))
    bits = keys.select(F.explode(F.array(*places(F.col("key"), seed, size))).alias("bit"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = [0] * size
    for row in bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(one).alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return Level(seed, words)


@dataclass(frozen=True)
class Cascade:
    levels: list[Level]

    def holds(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the first level that lacks it decides."""
        found = F.lit(len(self.levels) % 2 == 1)
        for number, level in reversed(list(enumerate(self.levels))):
            found = F.when(~level.holds(key), F.lit(number % 2 == 1)).otherwise(found)
        return found


def build_cascade(inside: DataFrame, outside: DataFrame) -> Cascade:
    """A cascade that holds the keys ``inside`` and none of those ``outside``."""
    levels: list[Level] = []
    while (count := inside.count()) or not levels:
        levels.append(build_level(inside, count, len(levels)))
        inside, outside = outside.where(levels[-1].holds(F.col("key"))), inside
    return Cascade(levels)


@dataclass(frozen=True)
class KeyFilter:
    """Cascades for the parts of a list; a key's hash says which one knows it."""
    cascades: list[Cascade]

    def holds(self, key: Column) -> Column:
        found = self.cascades[-1].holds(key)
        for number, cascade in enumerate(self.cascades[:-1]):
            found = F.when(part_of(key, len(self.cascades)) == number, cascade.holds(key)).otherwise(found)
        return found


def part_of(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))


def build_filter(corpus: DataFrame, most: int = MOST_KEYS) -> KeyFilter:
    """A filter for the distinct keys of ``corpus (key, listed)``, of ``most`` keys to a cascade.

    The second level of a cascade holds about one in 200 unlisted keys; it counts towards the bound too."""
    sizes = corpus.agg(F.count_if("listed").alias("inside"), F.count_if(~F.col("listed")).alias("outside")).head()
    parts = max(1, -(-max(sizes["inside"], sizes["outside"] // 100) // most))
    own = [corpus.where(part_of(F.col("key"), parts) == number) for number in range(parts)]
    return KeyFilter([build_cascade(part.where("listed").select("key"), part.where("not listed").select("key")) for part in own])


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, part, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, part, 2)


def rule_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """All rules that could fit: each tail of the host of at most ``labels`` labels with each head of
    the path that ends in ``/`` and has at most ``depth`` of them, longest first."""
    most = F.least(F.size(F.split(host, r"\.")), F.lit(labels))
    hosts = F.transform(F.sequence(most, F.lit(1), F.lit(-1)), lambda i: F.call_function("substring_index", host, F.lit("."), -i))
    parts = F.split(path, "/", depth + 1)
    heads = F.when(F.size(parts) > 1, F.transform(F.sequence(F.size(parts) - 1, F.lit(1), F.lit(-1)), lambda i: F.concat(
        F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(heads, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame, most: int = MOST_KEYS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages (page_id, url)``.

    A rule like ``example.com/en/`` fits a host, all its subdomains and every path that starts with
    its own; rules end in ``/``. Of those that fit, the one with the longest host, then path, wins.
    Where none fits, ``rule`` is null, and the hosts of ``blocked_hosts (host)``, in lower case, are
    blocked. Null and malformed addresses are allowed; nulls and repeated rows in the list have no
    effect. Repeated pages are judged each, and hosts may be of any length.
    """
    host, path = host_and_path()
    depth = max((rule.count("/") for rule in rules), default=0)
    labels = max((rule.split("/")[0].count(".") + 1 for rule in rules), default=1)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The complete key universe: whole hosts, and all rules that some address could fit.
    directory = F.regexp_extract("path", f"^([^/]*/){{0,{depth}}}", 0).alias("path")
    places_seen = checkpointed(parts.select("host", directory).distinct())
    keys = checkpointed(places_seen.select(F.explode(rule_keys(F.col("host"), F.col("path"), labels, depth)).alias("key")).distinct())
    allow, block = (build_filter(keys.select("key", F.col("key").isin([r for r, v in rules.items() if v == verdict]).alias("listed")), most)
                    for verdict in ("allow", "block"))
    listed = blocked_hosts.select(F.col("host").alias("key")).where("key <> ''").distinct().withColumn("listed", F.lit(True))
    hosts = places_seen.select(F.col("host").alias("key")).distinct().join(listed, "key", "left")
    unwanted = build_filter(checkpointed(hosts.select("key", F.coalesce("listed", F.lit(False)).alias("listed"))), most)

    fitting = F.filter(rule_keys(F.col("host"), F.col("path"), labels, depth), lambda k: allow.holds(k) | block.holds(k))
    judged = parts.withColumn("rule", F.get(fitting, 0))
    verdict = F.when(F.col("rule").isNotNull(), block.holds(F.col("rule"))).otherwise(unwanted.holds(F.col("host")))
    return judged.withColumn("verdict", F.when(verdict, "block").otherwise("allow"))

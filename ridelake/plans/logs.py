"""Jobs over the music app's web-server access log.

The log is one text line per row. Listens are parsed with built-in regular expressions (see
:mod:`ridelake.functions.logs`); the parse keeps every listen line, nulls included, and a
repeated line (a client retry) counts each time it appears.
User 7 sends about a tenth of all lines and a few thousand head artists take most plays, so every
aggregate here is partial (map-side) before its shuffle, and distinct counts of listeners run as
a two-level (artist, user) then artist aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.logs import (
    is_listen,
    line_fields,
    listen_texts,
    listen_values,
    log_day,
    log_instant,
    log_request,
)
from ridelake.operators.aggregates import approx_distinct
from ridelake.sources.raw import read_raw
from ridelake.sources.workspace import job_path


def parse_listens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``user, artist, playcount`` for each listen line (``/listen?``), nulls kept.

    The pattern's groups are extracted in their own projection and typed in the next one: the
    typed values refer to each text several times, and Spark keeps the projections apart rather
    than repeat an expensive expression, so each regular expression runs once per line. Callers
    should not filter on the typed fields before aggregating (Spark would push the filter below
    the projections and evaluate the patterns again inside it); aggregate with null-ignoring
    functions and drop null groups afterwards, as :func:`artist_totals` does.
    """
    texts = listen_texts(F.col(value))
    extracted = lines.where(is_listen(F.col(value))).select(
        *keep, *[c.alias(n) for n, c in texts.items()])
    v = listen_values(F.col("artist_text"), F.col("playcount_text"), F.col("user_text"))
    return extracted.select(*keep, v["user"].alias("user"), v["artist"].alias("artist"),
                            v["playcount"].alias("playcount"))


def listens(spark: SparkSession, root: str) -> DataFrame:
    """Parsed listens of the raw log under ``root``."""
    return parse_listens(read_raw(spark, root, "access_log"))


def complete_listens(spark: SparkSession, root: str) -> DataFrame:
    """Listens with user, artist and play count all present (the recommendation input)."""
    return listens(spark, root).dropna(subset=["user", "artist", "playcount"])


def listen_playcounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse listens, repair binary-coded counts and save them as the recommendation data."""
    path = out or job_path(spark, root, "recommendation_data")
    listens(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The quoted GET request of each line ('' when there is none), one row per line."""
    return lines.select(log_request(F.col(value)).alias("request"))


def log_request_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract requests and write them as text, one line per row; returns the text read back."""
    path = out or job_path(spark, root, "requests")
    request_lines(read_raw(spark, root, "access_log")).write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "request")


def artist_totals(parsed: DataFrame) -> DataFrame:
    """Per artist: total plays, listens and distinct listeners over listens with a play count.

    Two partial aggregations, (artist, user) then artist, so a hot artist or user sends one
    partial row per task. Listens without a count are ignored by ``sum``/``count(playcount)``
    rather than filtered out first, and artist groups are checked only after aggregating.
    """
    per_user = parsed.groupBy("artist", "user").agg(
        F.sum("playcount").alias("plays"), F.count("playcount").alias("n"))
    totals = per_user.groupBy("artist").agg(
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.sum("n").cast("bigint").alias("listens"),
        F.count(F.when(F.col("n") > 0, F.col("user"))).alias("listeners"),
        # count(artist) is 0 only for the null-artist group; unlike a test on the grouping key,
        # a test on this aggregate stays above the aggregation.
        F.count("artist").alias("__present"),
    )
    return totals.where((F.col("__present") > 0) & (F.col("listens") > 0)).drop("__present")


def top_artists(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The 20 artists with the most plays, ties by smaller id, with their listener counts."""
    totals = artist_totals(listens(spark, root))
    top = totals.orderBy(F.col("total_plays").desc(), F.col("artist").asc()).limit(k)
    # The window only sees the k rows left after the limit.
    w = Window.orderBy(F.col("total_plays").desc(), F.col("artist").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist", "total_plays",
                      "listeners")


def daily_listeners_approx(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct listeners per calendar day of the log (mergeable HLL sketches)."""
    lines = read_raw(spark, root, "access_log").withColumn("day", log_day(F.col("value")))
    parsed = parse_listens(lines, keep=("day",))
    # The sketch ignores null users, so no filter on the parsed field is needed.
    daily = parsed.groupBy("day").agg(approx_distinct("user", lg_config_k).alias("listeners_approx"))
    return daily.where(F.col("day").isNotNull() & (F.col("listeners_approx") > 0))


def listening_sessions(spark: SparkSession, root: str, silence: int = 30 * 60) -> DataFrame:
    """Each listener's plays grouped into sessions that end when ``silence`` seconds pass without one.

    Two listens in the same stretch of ``silence`` seconds always belong together, so listens are
    first added up per user and stretch. Only those sums, bounded by the log's time span, are put in
    order to find the sessions; a user who sends a tenth of the log costs no more than others.
    """
    lines = read_raw(spark, root, "access_log").withColumn("at", log_instant(F.col("value")))
    counted = F.col("user").isNotNull() & F.col("artist").isNotNull() & F.col("playcount").isNotNull() & F.col("at").isNotNull()
    stretch = F.floor(F.unix_seconds("at") / silence).alias("stretch")
    heard = parse_listens(lines, keep=("at",)).groupBy("user", stretch, "artist").agg(
        F.count_if(counted).alias("listens"), F.sum("playcount").alias("plays"),
        F.min(F.when(counted, F.col("at"))).alias("first"), F.max(F.when(counted, F.col("at"))).alias("last"),
    ).where("listens > 0")
    in_order = Window.partitionBy("user").orderBy("stretch")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > silence), F.col("first"))
    starts = (heard.groupBy("user", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("begins", begins)
              .select("user", "stretch", F.last("begins", ignorenulls=True).over(in_order).alias("session_start")))
    per_artist = heard.join(starts, ["user", "stretch"]).groupBy("user", "session_start", "artist").agg(
        F.max("last").alias("last"), F.sum("listens").alias("listens"), F.sum("plays").alias("plays"))
    return per_artist.groupBy(F.col("user").alias("user_id"), "session_start").agg(
        F.max("last").alias("session_end"), F.sum("listens").alias("listens"), F.sum("plays").alias("plays"),
        F.count("*").alias("artists"))


def web_log_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every readable line of the log as typed fields; the others are kept unchanged beside them.

    One pass writes both tables: ``readable=true`` holds the typed rows, ``readable=false`` the lines
    (in ``value``) that a person has to look at. Repeated lines stay repeated.
    """
    path = out or job_path(spark, root, "web_log")
    fields = line_fields(F.col("value"))
    typed = read_raw(spark, root, "access_log").select("value", *[c.alias(n) for n, c in fields.items()])
    readable = F.col("logged_at").isNotNull() & F.col("status").isNotNull() & F.col("bytes").isNotNull() & F.col("user_id").isNotNull()
    judged = typed.withColumn("readable", readable)
    (judged.select(F.when(~F.col("readable"), F.col("value")).alias("value"),
                   *[F.when(F.col("readable"), F.col(n)).alias(n) for n in fields], "readable")
     .write.mode("overwrite").partitionBy("readable").parquet(path))
    stored = spark.read.schema(judged.schema).parquet(path)
    return stored.where("readable").select(*fields)

"""Jobs over social posts stored as nested records (structs inside arrays inside structs).

Nested fields are read with ``getField`` and ``get`` (null past the end of an array instead of an
ANSI error); a null list is kept apart from an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.relational import dedupe_by_key
from ridelake.sources.files import read_json_discovered
from ridelake.sources.raw import read_raw
from ridelake.sources.schemas import RAW_POSTS
from ridelake.sources.workspace import job_path

# Timestamps in JSON keep microseconds and their offset, so text reads back to the same instant.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
POST_FIELDS = ["id", "created_at", "lang", "text", "user", "entities"]


def distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id (repeated posts are full copies)."""
    return dedupe_by_key(read_raw(spark, root, "posts"), ["id"])


def _url_count():
    urls = F.col("entities.urls")
    return F.when(urls.isNotNull(), F.size(urls))


def post_url_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and followers reached, grouped by number of links (null list is its own group)."""
    p = distinct_posts(spark, root)
    return p.groupBy(_url_count().alias("url_count")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("user.follower_count").alias("followers"))


def post_links(spark: SparkSession, root: str) -> DataFrame:
    """Each post's first link and its target, link count, author and follower count."""
    first = F.get(F.col("entities.urls"), 0)
    return distinct_posts(spark, root).select(
        "id",
        first.getField("url").alias("first_url"),
        first.getField("expanded_url").alias("first_target"),
        _url_count().alias("url_count"),
        F.col("user.id").alias("author_id"),
        F.col("user.follower_count").alias("follower_count"),
    )


def post_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per hashtag; a tag repeated within a post counts once."""
    tags = distinct_posts(spark, root).select(
        "id", F.explode(F.array_distinct(F.col("entities.hashtags"))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"))


def posts_as_json(posts: DataFrame) -> DataFrame:
    """``id, json``: the post as one JSON object; null fields omitted, empty lists kept."""
    body = F.to_json(F.struct(*POST_FIELDS), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    return posts.select("id", body.alias("json"))


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines posts back with the declared posts schema."""
    return spark.read.schema(RAW_POSTS).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def posts_json_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each distinct post as a JSON line; return ``id, json`` read back from the files."""
    path = out or job_path(spark, root, "posts_json")
    posts_as_json(distinct_posts(spark, root)).select("json").write.mode("overwrite").text(path)
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def post_tables(posts: DataFrame) -> dict[str, DataFrame]:
    """Flat tables of nested posts: ``posts``, ``links`` and ``hashtags``, the last two by list position."""
    links = posts.select(F.col("id").alias("post_id"), F.posexplode("entities.urls").alias("position", "link"))
    tags = posts.select(F.col("id").alias("post_id"), F.posexplode("entities.hashtags").alias("position", "hashtag"))
    return {
        "posts": posts.select("id", "created_at", "lang", "text", F.col("user.id").alias("author_id"),
                              F.col("user.screen_name").alias("screen_name"), F.col("user.follower_count").alias("follower_count")),
        "links": links.select("post_id", "position", "link.url", "link.expanded_url", F.get("link.indices", F.lit(0)).alias("start_index"),
                              F.get("link.indices", F.lit(1)).alias("end_index")),
        "hashtags": tags,
    }


def load_posts_json(spark: SparkSession, path: str, out: str) -> dict[str, DataFrame]:
    """Load JSON lines of undeclared structure, each post once, and store them as flat tables under ``out``."""
    posts = dedupe_by_key(read_json_discovered(spark, path, RAW_POSTS), ["id"])
    for name, table in post_tables(posts).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return {name: spark.read.parquet(f"{out}/{name}") for name in ("posts", "links", "hashtags")}


def posts_json_load(spark: SparkSession, root: str) -> DataFrame:
    """Every link of every post, after a round through JSON lines whose structure nobody declares."""
    lines = job_path(spark, root, "posts_delivery")
    read_raw(spark, root, "posts").write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(lines)
    return load_posts_json(spark, lines, job_path(spark, root, "posts_tables"))["links"]

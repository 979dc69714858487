"""The clean post tables built from the topic archive, and reports over them.

A post id is drawn many times and some records are delivered twice, so each
entity is first reduced to one record per id (earliest arrival, ties by
smallest file path). The reduction is an aggregation with map-side partial
aggregation, so even an id carried by a large share of all messages is
collapsed before the shuffle. The wide post table reduces all three
entities in that one aggregation and keeps ids present in all three, which
is the join; after the reduction no id is hot any more.

Reports pick "the top X per group" with an aggregate over
``(-count, tie-breaker)`` structs, which is exact, deterministic and needs
no window over a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedlake.commits import commit_write
from feedlake.functions import decode_base64_text, is_json_object
from feedlake.operators.clean import clean_geo, clean_pin, clean_user
from feedlake.operators.messages import STREAM_PREFIX
from feedlake.schemas import PIN_TEXT_COLUMNS, RECORD_SCHEMAS
from feedlake.session import job_dir, use_utc
from feedlake.sources.archive import DEFAULT_PREFIX, first_records, first_records_joined, record_files, topic_name
from feedlake.tables import load

AGE_GROUPS = (
    # (label, lowest age, highest age); NULL age has no group.
    ("<18", None, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-49", 35, 49),
    ("50+", 50, None),
)
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx keeps the rank error within n / accuracy.
QUANTILE_ACCURACY = 10000
DEFAULT_TOP_TAGS = 10
TAG_PLACEHOLDERS = ("n/a",)
# Columns of the wide post table after the id: the entity and the record fields each is made from.
WIDE_COLUMNS = {
    "category": ("pin", ["category"]),
    "follower_count": ("pin", ["follower_count"]),
    "poster_name": ("pin", ["poster_name"]),
    "country": ("geo", ["country"]),
    "coordinates": ("geo", ["latitude", "longitude"]),
    "timestamp": ("geo", ["timestamp"]),
    "user_name": ("user", ["first_name", "last_name"]),
    "age": ("user", ["age"]),
    "date_joined": ("user", ["date_joined"]),
}


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "topic_messages")


def age_group(age: Column) -> Column:
    """The age band of an age; NULL age gives NULL."""
    expr = None
    for label, lo, hi in AGE_GROUPS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age.isNotNull(), expr)


def first_clean_pins(messages: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Clean pins (compatible mode), one per id, with ``first_arrival``."""
    first = first_records(messages, "pin", prefix)
    return clean_pin(first, keep=[F.col("arrival_ts").alias("first_arrival")])


def wide_posts(messages: DataFrame, prefix: str = DEFAULT_PREFIX, columns: Sequence[str] = tuple(WIDE_COLUMNS)) -> DataFrame:
    """One row per post id present in all three entities: the id and the given clean columns.

    Built by one aggregation over the three topics (see
    ``first_records_joined``): one scan, one parse per message, one shuffle,
    which carries only the record fields that ``columns`` are made from.
    The fields then go through ``clean_pin``, ``clean_geo`` and
    ``clean_user`` in turn; Catalyst fuses the three projections into one.
    """
    fields = {e: [f for c in columns if WIDE_COLUMNS[c][0] == e for f in WIDE_COLUMNS[c][1]] for e in RECORD_SCHEMAS}
    firsts = first_records_joined(messages, prefix=prefix, fields=fields)

    def field(entity: str, name: str) -> Column:
        # The cleaning steps expect whole records; what no column needs is NULL and optimised away.
        found = F.col(f"{entity}.{name}") if name in fields[entity] else F.lit(None).cast(RECORD_SCHEMAS[entity][name].dataType)
        return found.alias(name)

    geo_cols, user_cols = ["country", "latitude", "longitude", "timestamp"], ["first_name", "last_name", "age", "date_joined"]
    flat = firsts.select(
        F.col("ind").alias("index"), *[field("pin", c) for c in PIN_TEXT_COLUMNS],
        *[field("geo", c) for c in geo_cols], *[field("user", c) for c in user_cols],
    )
    pins = clean_pin(flat, keep=geo_cols + user_cols)
    geos = clean_geo(pins, keep=["category", "follower_count", "poster_name", *user_cols])
    users = clean_user(geos, keep=["category", "follower_count", "poster_name", "country", "coordinates", "timestamp"])
    return users.select("ind", *columns)


def top_by_count(df: DataFrame, group: str, item: str, count_name: str) -> DataFrame:
    """Per ``group``, the ``item`` with the most rows; ties go to the smallest item (binary order)."""
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col(item).alias("item"))).alias("_b"))
    return best.select(group, F.col("_b.item").alias(item), (-F.col("_b.neg")).alias(count_name))


# ---------------------------------------------------------------- tables

def dedupe_clean_pins(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Clean pin table with one row per post id: the earliest-arriving record of each id."""
    return first_clean_pins(_messages(spark, tables_dir), prefix)


def join_clean_entities(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Deduplicated clean pin, geo and user records joined on post id into one wide table."""
    return wide_posts(_messages(spark, tables_dir), prefix)


def stream_messages(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keyed stream records as messages of the topics they belong to: (topic, file_path, value, arrival_ts).

    ``file_path`` holds the sequence number and sorts behind every path of the archive.
    """
    topics = [topic_name(entity, prefix) for entity in RECORD_SCHEMAS]
    topic = F.translate(F.regexp_replace("stream_name", f"^{STREAM_PREFIX}", ""), "-", ".")
    return records.where(F.col("stream_name").startswith(STREAM_PREFIX) & topic.isin(topics)).select(
        topic.alias("topic"), F.concat(F.lit("~stream/"), "sequence_number", F.lit(".json")).alias("file_path"),
        decode_base64_text(F.col("data")).alias("value"), F.col("approximate_arrival_ts").alias("arrival_ts"),
    )


def merge_topic_and_stream_posts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One clean post table from the topic archive and the keyed streams, since many posts travel by only one.

    Each entity keeps the record of an id that arrived first by either route (of two at the
    same time, the archived one). ``in_archive`` tells whether the archive alone has the
    post. The table replaces that of the run before under ``<out_root>/merged_posts``;
    what is not one JSON object goes to ``<out_root>/merged_posts_quarantine`` with its file
    path or sequence number.
    """
    topics = [topic_name(entity) for entity in RECORD_SCHEMAS]
    archived = record_files(_messages(spark, tables_dir)).where(F.col("topic").isin(topics)).select("topic", "file_path", "value", "arrival_ts")
    streamed = stream_messages(load(spark, tables_dir, "stream_records"))
    both = archived.unionByName(streamed)
    in_archive = first_records_joined(archived, fields={}).select("ind", F.lit(True).alias("in_archive"))
    merged = wide_posts(both).join(in_archive, "ind", "left").withColumn("in_archive", F.coalesce("in_archive", F.lit(False)))

    is_bad = ~is_json_object(F.col("value"))
    sequence = F.regexp_extract("file_path", r"^~stream/(.*)\.json$", 1)
    bad = archived.where(is_bad).select("topic", "file_path", F.lit(None).cast("string").alias("sequence_number")).unionByName(
        streamed.where(is_bad).select("topic", F.lit(None).cast("string").alias("file_path"), sequence.alias("sequence_number"))
    )
    root = out_root or job_dir(spark, "merged-posts")
    commit_write(bad, f"{root}/merged_posts_quarantine")
    return spark.read.parquet(commit_write(merged, f"{root}/merged_posts"))


# ---------------------------------------------------------------- reports

def popular_category_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the post category with the most posts."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["country", "category"]).where(F.col("country").isNotNull() & F.col("category").isNotNull())
    return top_by_count(posts, "country", "category", "category_count")


def popular_category_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year (UTC) of posting, the post category with the most posts."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["timestamp", "category"]).where(
        F.col("timestamp").isNotNull() & F.col("category").isNotNull()
    ).withColumn("post_year", F.year("timestamp"))
    return top_by_count(posts, "post_year", "category", "category_count")


def popular_category_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age group of posters, the post category with the most posts."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["age", "category"]).withColumn("age_group", age_group(F.col("age"))).where(
        F.col("age_group").isNotNull() & F.col("category").isNotNull()
    )
    return top_by_count(posts, "age_group", "category", "category_count")


def top_poster_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the poster with the largest follower count (ties: smallest name)."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["country", "follower_count", "poster_name"]).where(
        F.col("country").isNotNull() & F.col("follower_count").isNotNull()
    )
    best = posts.groupBy("country").agg(
        F.min(F.struct((-F.col("follower_count").cast("long")).alias("neg"), F.col("poster_name").alias("name"))).alias("_b")
    )
    return best.select(
        "country", F.col("_b.name").alias("poster_name"), (-F.col("_b.neg")).cast("int").alias("follower_count")
    )


def median_followers_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median follower count of posts in each poster age group (repeats of a poster count)."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["age", "follower_count"]).withColumn("age_group", age_group(F.col("age"))).where(
        F.col("age_group").isNotNull() & F.col("follower_count").isNotNull()
    )
    return posts.groupBy("age_group").agg(F.median("follower_count").cast("double").alias("median_follower_count"))


def users_joined_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per calendar year (UTC) in which their user joined."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["date_joined"]).where(F.col("date_joined").isNotNull())
    return posts.groupBy(F.year("date_joined").alias("join_year")).agg(F.count(F.lit(1)).alias("number_users"))


def median_followers_by_join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median follower count of posts by the year their user joined."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["date_joined", "follower_count"]).where(
        F.col("date_joined").isNotNull() & F.col("follower_count").isNotNull()
    )
    return posts.groupBy(F.year("date_joined").alias("join_year")).agg(
        F.median("follower_count").cast("double").alias("median_follower_count")
    )


def post_tags(tag_list: Column) -> Column:
    """Distinct tags of one post: split on ',', stripped, empties and placeholders dropped."""
    pieces = F.transform(F.split(tag_list, ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    kept = F.filter(pieces, lambda t: ~t.isin("", *TAG_PLACEHOLDERS))
    return F.when(tag_list.isNotNull() & (tag_list != "None"), F.array_distinct(kept))


def top_tags_by_category(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_TAGS) -> DataFrame:
    """The ``k`` most frequent tags per category (a tag counts once per post; ties by smallest tag).

    The ``row_number() <= k`` filter lets Spark cut each category to ``k`` rows
    per task before the window's shuffle.
    """
    pins = first_clean_pins(_messages(spark, tables_dir)).where(F.col("category").isNotNull())
    tags = pins.select("category", F.explode(post_tags(F.col("tag_list"))).alias("tag"))
    counts = tags.groupBy("category", "tag").agg(F.count(F.lit(1)).alias("posts"))
    order = Window.partitionBy("category").orderBy(F.col("posts").desc(), F.col("tag").asc())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "category", "tag", "posts", F.col("rank").cast("int").alias("rank")
    )


def related_tags(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_TAGS) -> DataFrame:
    """For each tag, the ``k`` tags that most often share a post with it (ties by smallest tag).

    A tag counts once per post. Each pair of a post is counted in one order and
    mirrored afterwards, and counts are added up before the shuffle, so a tag that
    every post has loads no task.
    """
    pins = first_records_joined(_messages(spark, tables_dir), ("pin",), fields={"pin": ["tag_list"]})
    tags = pins.select(F.array_sort(post_tags(F.col("pin.tag_list"))).alias("tags")).where(F.size("tags") > 1)
    pairs = tags.select(F.posexplode("tags").alias("i", "tag"), "tags").select(
        "tag", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("related_tag")
    )
    counts = pairs.groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("posts_together"))
    both = F.explode(F.array(F.struct("tag", "related_tag"), F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"))))
    mirrored = counts.select(both.alias("pair"), "posts_together").select("pair.*", "posts_together")
    order = Window.partitionBy("tag").orderBy(F.col("posts_together").desc(), "related_tag")
    return mirrored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def media_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (category, media kind) and the kind's share of the category."""
    pins = first_clean_pins(_messages(spark, tables_dir))
    counts = pins.groupBy("category", "is_image_or_video").agg(F.count(F.lit(1)).alias("posts"))
    # The counts table has one row per (category, kind): tiny, whatever the input size.
    total = F.sum("posts").over(Window.partitionBy("category"))
    return counts.select("category", "is_image_or_video", "posts", (F.col("posts") / total).alias("share"))


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower-count quantiles 0.5, 0.9 and 0.99 per category, rank error within n/10000."""
    pins = first_clean_pins(_messages(spark, tables_dir)).where(F.col("follower_count").isNotNull())
    qs = pins.groupBy("category").agg(
        F.percentile_approx("follower_count", list(QUANTILES), QUANTILE_ACCURACY).alias("_v")
    )
    return qs.select(
        "category",
        F.posexplode("_v").alias("_i", "value"),
    ).select(
        "category",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("int").alias("value"),
    )


# ---------------------------------------------------------------- further reports

def category_country_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (category, country) pair, with the pair's share of the country's posts.

    The cross-tab behind the per-country reports; NULL countries or
    categories are kept as their own cells.
    """
    posts = wide_posts(_messages(spark, tables_dir), columns=["category", "country"])
    cells = posts.groupBy("category", "country").agg(F.count(F.lit(1)).alias("posts"))
    # One row per cell after the aggregation: small whatever the input size.
    total = F.sum("posts").over(Window.partitionBy("country"))
    return cells.select("category", "country", "posts", (F.col("posts") / total).alias("share_of_country"))


def posts_per_day_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per UTC calendar day of the geo event time and category, with the category's share of the day."""
    posts = wide_posts(_messages(spark, tables_dir), columns=["timestamp", "category"]).where(F.col("timestamp").isNotNull())
    days = posts.groupBy(F.to_date("timestamp").alias("day"), "category").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("day"))
    return days.select("day", "category", "posts", (F.col("posts") / total).alias("share_of_day"))

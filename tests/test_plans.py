"""Physical plans have the shape the jobs rely on at scale."""

from feedlake.operators.clean import clean_geo, clean_pin, clean_user
from feedlake.operators.sampling import numbered_ids
from feedlake.plans import posts
from feedlake.sources import archive as A
from feedlake.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_without_python(spark, small_dir):
    for df in (
        clean_pin(load(spark, small_dir, "pin_source")),
        clean_pin(load(spark, small_dir, "pin_source"), mode="intent"),
        clean_geo(load(spark, small_dir, "geo_source")),
        clean_user(load(spark, small_dir, "user_source")),
    ):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_topic_filter_reaches_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(A.read_topic(load(spark, small_dir, "topic_messages"), "demo.pin", [0]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(topic,demo.pin)" in pushed
    assert "In(partition, [0])" in pushed or "EqualTo(partition,0)" in pushed


def test_wide_posts_is_one_exchange_and_one_parse(spark, small_dir):
    plan = _plan(posts.wide_posts(load(spark, small_dir, "topic_messages")))
    assert plan.count("Exchange") == 1
    assert plan.count("from_json") == 4  # one for the object check, one for each entity
    assert "Join" not in plan


def test_reports_shuffle_only_the_fields_they_need(spark, small_dir):
    plan = _plan(posts.users_joined_per_year(spark, small_dir))
    assert "date_joined" in plan
    for unused in ("description", "image_src", "follower_count", "latitude", "first_name"):
        assert unused not in plan


def test_positions_shuffle_only_ids(spark, small_dir):
    plan = _plan(numbered_ids(load(spark, small_dir, "pin_source"), "index", 4))
    assert "rangepartitioning(_id" in plan
    # Only the id column is read from the table.
    assert "ReadSchema: struct<index:bigint>" in plan


def test_top_tags_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(posts.top_tags_by_category(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2


def test_entity_records_parse_once(spark, small_dir):
    messages = load(spark, small_dir, "topic_messages")
    recs = A.entity_records(messages, "geo")
    assert _plan(recs).count("from_json") == 2  # the object check and the fields
    assert recs.count() == A.parse_records(A.read_topic(messages, "demo.geo"), "geo").where("is_record").count()

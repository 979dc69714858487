"""Post reports against their DuckDB statements on the sample and odd tables."""

import pytest
from feedlake.plans import posts

REPORTS = [
    "dedupe_clean_pins",
    "join_clean_entities",
    "popular_category_by_country",
    "popular_category_by_year",
    "popular_category_by_age_group",
    "top_poster_by_country",
    "median_followers_by_age_group",
    "users_joined_per_year",
    "median_followers_by_join_year",
    "top_tags_by_category",
    "related_tags",
    "media_mix_by_category",
    "category_country_matrix",
    "posts_per_day_by_category",
]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_quantiles_rank_bound(spark, small_dir, odd_dir, which):
    import math

    tables_dir = small_dir if which == "small" else odd_dir
    values = {}
    for r in posts.dedupe_clean_pins(spark, tables_dir).where("follower_count IS NOT NULL").collect():
        values.setdefault(r.category, []).append(r.follower_count)
    got = posts.approx_follower_quantiles(spark, tables_dir).collect()
    assert {(r.category, r.q) for r in got} == {(c, q) for c in values for q in (0.5, 0.9, 0.99)}
    for r in got:
        ordered = sorted(values[r.category])
        n = len(ordered)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_a_tag_on_every_post_is_related_to_all_others(spark, tmp_path):
    """Made-up posts: each has the common tag, one of 40 others, and repeats."""
    rows = [("demo.pin", f"{i}.json", '{"index": %d, "tag_list": "all, t%d ,all,n/a,"}' % (i, i % 40)) for i in range(400)]
    messages = spark.createDataFrame(rows, "topic string, file_path string, value string").selectExpr("*", "0 AS partition", "0L AS offset", "timestamp'2024-02-06' AS arrival_ts")
    messages.write.parquet(f"{tmp_path}/topic_messages.parquet")
    got = {(r.tag, r.related_tag): (r.posts_together, r["rank"]) for r in posts.related_tags(spark, str(tmp_path), k=3).collect()}
    assert got == {("all", t): (10, i + 1) for i, t in enumerate(["t0", "t1", "t10"])} | {(f"t{i}", "all"): (10, 1) for i in range(40)}

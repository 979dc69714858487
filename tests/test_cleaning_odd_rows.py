"""Cleaning on hand-built odd rows: NULLs everywhere, repeated rows, extra columns."""

from pyspark.sql import functions as F

from feedlake.operators.clean import clean_geo, clean_pin, clean_user, conform, fill_strings, null_placeholders, widen_numerics
from feedlake.schemas import CLEAN_PIN_COLUMNS, PIN_SOURCE

# Made-up posts: an all-NULL row, a duplicated row, placeholders and padded text.
PINS = [
    (1, None, None, None, None, None, None, None, None, None, None, None),
    (2, "u2", " n/a ", "", "1.5k", "Ana ", "a,b", "image", "image error", "/x", "art", 1),
    (2, "u2", " n/a ", "", "1.5k", "Ana ", "a,b", "image", "image error", "/x", "art", 1),
    (3, "u3", "T", "D", "\t12K ", "Zoë", "n/a", "video", "s", "/y", None, 0),
]


def test_clean_pin_modes_on_odd_rows(spark):
    df = spark.createDataFrame(PINS, PIN_SOURCE)
    compat = clean_pin(df).orderBy("ind").collect()
    intent = clean_pin(df, mode="intent").orderBy("ind").collect()
    assert [r.ind for r in compat] == [1, 2, 2, 3]
    assert compat[0].asDict() == {c: (1 if c == "ind" else None if c == "follower_count" else "None") for c in CLEAN_PIN_COLUMNS}
    assert (compat[1].title, compat[1].description, compat[1].follower_count, compat[1].poster_name) == (" n/a ", "", 1, "Ana ")
    assert (compat[3].follower_count, compat[3].category) == (None, "None")
    assert (intent[1].title, intent[1].description, intent[1].follower_count, intent[1].poster_name) == (None, None, 1500, "Ana ")
    assert (intent[3].follower_count, intent[3].tag_list, intent[3].category) == (12000, None, None)
    assert intent[0].title is None and intent[0].follower_count is None


def test_generic_transforms_keep_other_columns(spark):
    df = spark.createDataFrame(PINS, PIN_SOURCE)
    filled = fill_strings(df, "?").orderBy("index").collect()
    assert filled[0].title == "?" and filled[0].downloaded is None and filled[1].description == ""
    nulled = null_placeholders(df, ["n/a", "image error"]).orderBy("index").collect()
    assert (nulled[1].title, nulled[1].description, nulled[1].image_src, nulled[3].tag_list) == (None, None, None, None)
    assert nulled[1].poster_name == "Ana "
    widened = widen_numerics(df, exclude=["index"])
    assert dict(widened.dtypes)["index"] == "bigint" and dict(widened.dtypes)["downloaded"] == "double"
    shaped = conform(df, rename={"index": "ind"}, derive={"n": F.length("title")}, drop=["downloaded"], columns=["ind", "n", "title"])
    assert shaped.columns == ["ind", "n", "title"] and shaped.count() == 4


def test_geo_and_user_odd_rows(spark):
    geo = spark.createDataFrame(
        [(1, "2021-03-04T05:06:07+02:00", None, 200.0, " côte"), (1, "", 1.0, 2.0, None), (2, None, None, None, None)],
        "ind bigint, timestamp string, latitude double, longitude double, country string",
    )
    rows = clean_geo(geo).collect()
    assert [r.coordinates for r in rows] == [[None, 200.0], [1.0, 2.0], [None, None]]
    assert [r.timestamp is None for r in rows] == [False, True, True]
    users = spark.createDataFrame([(1, "", "Ng", None, "2021-03-04"), (2, "Zoë", None, 999, "x")],
                                  "ind bigint, first_name string, last_name string, age bigint, date_joined string")
    got = [(r.user_name, r.age, r.date_joined is None) for r in clean_user(users).collect()]
    assert got == [(" Ng", None, False), (None, 999, True)]

"""Review-line validation: hand-made lines and a brute-force Python validator."""

import json
import math
import re

import duckdb
import pytest

from ratewise.operators import ingest

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
EDGE = " \t\n\r\x0b\x0c"


def classify(value):
    """Independent statement of the validity rules, on Python's json module."""
    t = value.strip(EDGE)
    try:
        obj = json.loads(t)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    for key in ("reviewerID", "asin"):
        if not isinstance(obj.get(key), str) or obj.get(key) == "":
            return "bad_key", None
    r = obj.get("overall")
    if isinstance(r, bool) or r is None:
        return "bad_rating", None
    if isinstance(r, (int, float)):
        x = float(r)
    elif isinstance(r, str) and NUMBER.match(r.strip(EDGE)):
        x = float(r.strip(EDGE))
    else:
        return "bad_rating", None
    return ("bad_rating", None) if not math.isfinite(x) else (None, x)


# Made-up lines for the test, covering each kind of breakage.
LINES = [
    '{"reviewerID":"A","asin":"0001","overall":5.0,"x":[1,2]}',
    '{"reviewerID":"B","asin":"0001","overall":4}',
    '{"reviewerID":"C","asin":"000X","overall":"3.0"}',
    '{"reviewerID":"D","overall":2}',
    '{"reviewerID":"E","asin":"0001","overall":null}',
    '{"reviewerID":"F","asin":"0001","overall":"good"}',
    '{"reviewerID":',
    "",
    "   ",
    "null",
    "[1, 2]",
    '"a string"',
    "{}",
    '{"reviewerID":"G","asin":"0002","overall":NaN}',
    '{"reviewerID":"H","asin":"0002","overall":-Infinity}',
    '{"reviewerID":"I","asin":"0002","overall":" 5 "}\r',
    '{"reviewerID":"J","asin":"0002","overall":"NaN"}',
    '{"reviewerID":"K","asin":"0002","overall":true}',
    '{"reviewerID":"","asin":"0002","overall":3}',
    '{"reviewerID":7,"asin":"0002","overall":3}',
    '{"reviewerID":"L","asin":"0002","overall":1e999}',
    '{"reviewerID":"M","asin":"0002","overall":"1e2"}',
    '  {"asin": "0003", "overall": 2.5, "reviewerID": "N  "}  ',
    '{"reviewerID":"O","asin":"0002","overall":""}',
    "null x",
    '[{"a":1,"a":2}]',
    '{"reviewerID":"R1","asin":"0001","overall":5,"style":{"a":1,"a":2}}',
    '{"reviewerID":"R2","asin":"0001","overall":5,"summary":"a","summary":"b"}',
    '{"reviewerID":"R3","asin":"0001","overall":5} x',
    '{"reviewerID":"R4","asin":"0001","overall":5}{"reviewerID":"R5","asin":"0001","overall":5}',
    '{"reviewerID":"R6","asin":"0001","overall":5}}',
    '{"reviewerID":"R7","asin":"0001","overall":5}] x}',
    "{'reviewerID':'R8','asin':'0001','overall':5}",
]


def _lines_df(spark, values):
    rows = [(i, "file-0", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, ingest_ts timestamp, value string")


def test_hand_made_lines(spark):
    lines = _lines_df(spark, LINES)
    got = {r["line_id"]: (r["user_key"], r["item_key"], r["rating"])
           for r in ingest.parse_ratings(lines).collect()}
    assert got[0] == ("A", "0001", 5.0)
    assert got[1] == ("B", "0001", 4.0)
    assert got[2] == ("C", "000X", 3.0)
    assert got[15] == ("I", "0002", 5.0)
    assert got[21] == ("M", "0002", 100.0)
    assert got[22] == ("N  ", "0003", 2.5)
    bad = {r["line_id"]: r["reason"] for r in ingest.invalid_review_lines(lines).collect()}
    assert set(got) | set(bad) == set(range(len(LINES)))
    assert not set(got) & set(bad)
    for i, value in enumerate(LINES):
        reason, rating = classify(value)
        if reason is None:
            assert got[i][2] == rating, value
        else:
            assert bad[i] == reason, value


def test_strict_mode_fails(spark):
    lines = _lines_df(spark, LINES[:4])
    with pytest.raises(Exception, match="invalid review line"):
        ingest.parse_ratings(lines, on_error="fail").collect()
    assert ingest.parse_ratings(_lines_df(spark, LINES[:3]), on_error="fail").count() == 3


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_feed_matches_brute_force(spark, data_dir, scale):
    path = f"{data_dir}/{scale}/review_lines.parquet"
    rows = duckdb.sql(f"SELECT line_id, value FROM '{path}'").fetchall()
    expected = {lid: classify(v) for lid, v in rows}
    lines = spark.read.parquet(path)
    valid = {r["line_id"]: r["rating"] for r in ingest.parse_ratings(lines).collect()}
    invalid = {r["line_id"]: r["reason"] for r in ingest.invalid_review_lines(lines).collect()}
    for lid, (reason, rating) in expected.items():
        if reason is None:
            assert valid[lid] == rating
        else:
            assert invalid[lid] == reason


def test_dedupe_keeps_latest_arrival(spark):
    rows = [
        (1, "f", "2020-01-01 00:00:00", '{"reviewerID":"u","asin":"i","overall":1}'),
        (2, "f", "2020-01-02 00:00:00", '{"reviewerID":"u","asin":"i","overall":2}'),
        (3, "f", "2020-01-02 00:00:00", '{"reviewerID":"u","asin":"i","overall":3}'),
        (0, "f", "2020-01-03 00:00:00", '{"reviewerID":"u","asin":"I","overall":4}'),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, ingest_ts string, value string")
    lines = lines.withColumn("ingest_ts", lines.ingest_ts.cast("timestamp"))
    got = {(r["user_key"], r["item_key"]): (r["rating"], r["line_id"])
           for r in ingest.dedupe_ratings(lines).collect()}
    assert got == {("u", "i"): (3.0, 3), ("u", "I"): (4.0, 0)}
    as_of = ingest.ratings_as_of(lines, "2020-01-01 12:00:00").collect()
    assert [(r["rating"], r["line_id"]) for r in as_of] == [(1.0, 1)]
    assert ingest.ratings_as_of(lines, "2019-01-01").count() == 0


def test_review_time_range_per_item(spark):
    from datetime import date

    from ratewise.operators import counts

    rows = [
        # item x: an older copy of (u, x) is superseded; one rating has no time.
        (1, "f", "2020-01-01 00:00:00", '{"reviewerID":"u","asin":"x","overall":1,"unixReviewTime":5}'),
        (2, "f", "2020-01-02 00:00:00", '{"reviewerID":"u","asin":"x","overall":2,"unixReviewTime":172805}'),
        (3, "f", "2020-01-02 00:00:00", '{"reviewerID":"v","asin":"x","overall":3,"unixReviewTime":0}'),
        (4, "f", "2020-01-02 00:00:00", '{"reviewerID":"w","asin":"x","overall":3,"unixReviewTime":"7"}'),
        # item y: no usable time at all; item z: a time past the last representable day.
        (5, "f", "2020-01-02 00:00:00", '{"reviewerID":"u","asin":"y","overall":4}'),
        (6, "f", "2020-01-02 00:00:00", '{"reviewerID":"u","asin":"z","overall":4,"unixReviewTime":1000000000000000}'),
        (7, "f", "2020-01-02 00:00:00", 'not json'),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, ingest_ts string, value string")
    lines = lines.withColumn("ingest_ts", lines.ingest_ts.cast("timestamp"))
    rated = ingest.dedupe_ratings(lines, extra=("review_time",))
    got = {r["item_key"]: tuple(r)[1:] for r in counts.review_time_range(rated).collect()}
    assert got == {
        "x": (3, 2, 0, 172805, date(1970, 1, 1), date(1970, 1, 3), 2),
        "y": (1, 0, None, None, None, None, None),
        "z": (1, 1, 10**15, 10**15, None, None, None),
    }

"""Streams over a feed landed in several files, stopped and restarted, end as the batch result."""

import datetime as dt
import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratewise.operators import ingest, metrics, tuning
from ratewise.plans.upsert import RatingsTable
from ratewise.streaming import feed
from ratewise.streaming.runtime import stream_table
from tests.helpers import spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark, data_dir, tmp_path_factory):
    """The sf0.01 feed split by arrival time into four files, landed one by one."""
    staged = tmp_path_factory.mktemp("staged")
    lines = spark.read.parquet(f"{data_dir}/sf0.01/review_lines.parquet")
    bounds = lines.approxQuantile("line_id", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    for i in range(PARTS):
        part = lines
        if edges[i] is not None:
            part = part.filter(F.col("line_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("line_id") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{staged}/part{i}")
    return lines, staged


def _land(staged, inbox, upto):
    target = Path(inbox) / "review_lines.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for i in range(upto):
        for f in Path(f"{staged}/part{i}").glob("*.parquet"):
            dest = target / f"part{i}-{f.name}"
            if not dest.exists():
                shutil.copy(f, dest)


def _run_in_steps(spark, staged, scratch, job):
    inbox, ck, out = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/out"
    for upto in (1, 3, 4, 4):  # stops after 1 and 3 files, then a restart with nothing new
        _land(staged, inbox, upto)
        job(stream_table(spark, inbox, "review_lines", max_files_per_trigger=1), ck, out)
    return out


def test_quarantine_survives_restarts(spark, landed, scratch):
    lines, staged = landed
    out = _run_in_steps(spark, staged, scratch, feed.quarantine_stream)
    got = feed.read_quarantine(spark, out)
    assert spark_rows(got) == spark_rows(ingest.invalid_review_lines(lines))


def test_ingest_stream_equals_batch(spark, landed, scratch):
    lines, staged = landed
    out = _run_in_steps(spark, staged, scratch, feed.ingest_stream)
    batch = ingest.latest_per_pair(ingest.parse_ratings(lines, keep=("ingest_ts",)))
    assert spark_rows(RatingsTable(spark, out).read()) == spark_rows(batch)


def test_replaced_ratings_no_longer_count(spark, landed, scratch):
    lines, staged = landed
    out = _run_in_steps(spark, staged, scratch, feed.user_bias_stream)
    r = ingest.dedupe_ratings(lines)
    users = {row["user_key"]: (row["n"], row["mean_rating"]) for row in feed.read_user_bias(spark, out).collect()}
    expected = {row["user_key"]: (row["n"], row["m"]) for row in
                r.groupBy("user_key").agg(F.count("*").alias("n"), F.avg("rating").alias("m")).collect()}
    assert users.keys() == expected.keys()
    for k, (n, m) in expected.items():
        assert users[k][0] == n and users[k][1] == pytest.approx(m)


def test_item_support_counts_distinct_raters(spark, landed, scratch):
    lines, staged = landed
    out = _run_in_steps(spark, staged, scratch, feed.item_support_stream)
    r = ingest.dedupe_ratings(lines)
    items = {row["item_key"]: row["ratings"] for row in feed.read_item_support(spark, out).collect()}
    assert items == {row["item_key"]: row["n"] for row in r.groupBy("item_key").agg(F.count("*").alias("n")).collect()}


def test_daily_ratings_drop_copies_across_batches(spark, landed, scratch):
    lines, staged = landed
    out = _run_in_steps(spark, staged, scratch, feed.daily_ratings_stream)
    valid = ingest.parsed_lines(lines).filter(F.col("reason").isNull() & F.col("review_time").isNotNull())
    firsts = valid.dropDuplicates(["value"])
    day = F.to_date(F.timestamp_seconds("review_time"))
    expected = {r["d"]: r["n"] for r in firsts.groupBy(day.alias("d")).agg(F.count("*").alias("n")).collect()}
    got = {r["review_day"]: r["ratings"] for r in feed.read_daily_ratings(spark, out).collect()}
    assert got == expected


def test_earliest_copies_survive_restarts(spark, landed, scratch):
    lines, staged = landed
    out = _run_in_steps(spark, staged, scratch, feed.earliest_copy_stream)
    valid = ingest.parsed_lines(lines).filter(F.col("reason").isNull())
    best = valid.groupBy("value").agg(F.min_by("line_id", F.struct("ingest_ts", "line_id")).alias("line_id"))
    got = sorted(r["line_id"] for r in feed.read_earliest_copies(spark, out).collect())
    assert got == sorted(r["line_id"] for r in best.collect())


def test_scored_sums_equal_batch_rmse(spark, data_dir, scratch):
    scored = spark.read.parquet(f"{data_dir}/sf0.01/scored_pairs.parquet")
    folder = Path(scratch) / "tables" / "scored_pairs.parquet"
    scored.repartition(4).write.parquet(str(folder))
    for _ in range(2):
        feed.scored_sums_stream(stream_table(spark, f"{scratch}/tables", "scored_pairs", 1),
                                f"{scratch}/ck", f"{scratch}/out")
    assert spark_rows(feed.read_scored_rmse(spark, f"{scratch}/out")) == spark_rows(metrics.scored_rmse(scored))


def _line(user, stars, reviewed):
    """A made-up review line."""
    return json.dumps({"reviewerID": user, "asin": "0001", "overall": stars, "unixReviewTime": reviewed})


def _stream_each(spark, scratch, table, frames, job):
    """Land one frame after the other, each in a run of its own."""
    folder = f"{scratch}/tables/{table}.parquet"
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(folder)
        job(stream_table(spark, f"{scratch}/tables", table, 1), f"{scratch}/ck", f"{scratch}/out")
    return f"{scratch}/out"


@pytest.fixture()
def far_apart(spark):
    """Lines that arrive days apart and out of order; the second user's rating changes across a clock change."""
    rows = [(1, 100, "2013-01-01 00:00:00", _line("A", 5, 86_400)), (2, 101, "2013-01-02 00:00:00", _line("B", 1, 86_400)),
            (3, 50, "2012-06-01 00:00:00", _line("C", 3, 86_400)), (4, 105, "2013-01-09 00:00:00", _line("A", 5, 86_400)),
            (5, 90, "2012-11-04 05:40:00", _line("B", 1, 0)), (6, 91, "2013-11-03 06:10:00", _line("B", 5, 0)),
            (7, 92, "2013-11-03 05:50:00", _line("B", 2, 0))]
    lines = [(i, "f", dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), v) for i, _, t, v in rows]
    return [spark.createDataFrame([line], "line_id long, source_file string, ingest_ts timestamp, value string")
            for line in lines]


def test_late_lines_count_whatever_the_session_zone(spark, far_apart, scratch):
    everything = far_apart[0]
    for frame in far_apart[1:]:
        everything = everything.union(frame)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = _stream_each(spark, f"{scratch}/bias", "review_lines", far_apart, feed.user_bias_stream)
        users = {r["user_key"]: r["mean_rating"] for r in feed.read_user_bias(spark, out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert users == {"A": 5.0, "B": 5.0, "C": 3.0}
    out = _stream_each(spark, f"{scratch}/days", "review_lines", far_apart, feed.daily_ratings_stream)
    days = {str(r["review_day"]): r["ratings"] for r in feed.read_daily_ratings(spark, out).collect()}
    assert days == {"1970-01-01": 3, "1970-01-02": 3}
    out = _stream_each(spark, f"{scratch}/copies", "review_lines", far_apart[::-1], feed.earliest_copy_stream)
    assert sorted(r["line_id"] for r in feed.read_earliest_copies(spark, out).collect()) == [1, 2, 3, 5, 6, 7]


def test_relogged_trials_replace_winners_across_batches(spark, data_dir, scratch):
    trials = spark.read.parquet(f"{data_dir}/sf0.01/tuning_trials.parquet")
    parts = [trials.filter(F.pmod(F.xxhash64("trial_row"), F.lit(4)) == k) for k in range(4)]
    out = _stream_each(spark, scratch, "tuning_trials", parts, feed.tuning_best_stream)
    assert spark_rows(feed.read_tuning_best(spark, out)) == spark_rows(tuning.best_setting(tuning.tuning_log(trials)))


def test_merging_in_any_order_and_twice(spark, landed, scratch):
    lines, staged = landed
    table = RatingsTable(spark, scratch)
    for k in (3, 1, 0, 2, 1):
        table.merge(spark.read.parquet(f"{staged}/part{k}"), batch_id=f"part{k}")
    batch = ingest.latest_per_pair(ingest.parse_ratings(lines, keep=("ingest_ts",)))
    assert spark_rows(table.read()) == spark_rows(batch)
    assert spark_rows(table.quarantine()) == spark_rows(ingest.invalid_review_lines(lines))


def test_folded_tables_read_the_same(spark, landed, scratch):
    lines, staged = landed
    table, parts = RatingsTable(spark, scratch), [spark.read.parquet(f"{staged}/part{k}") for k in range(PARTS)]
    assert table.read().count() == 0 and not table.fold()
    table.merge(parts[3], "part3")
    table.merge(parts[1], "part1")
    assert not table.fold(at_least=3) and table.fold() and not table.fold()
    table.merge(parts[1], "part1")  # delivered again after the fold
    table.merge(parts[0], "part0")  # older than what the snapshot holds
    batch = spark_rows(ingest.latest_per_pair(ingest.parse_ratings(lines, keep=("ingest_ts",))))
    read_files = table.log.read().inputFiles()
    assert {f.split("/changes/")[1].split("/")[0] for f in read_files} == {"snapshots", "batches"}
    assert len({f.rsplit("/", 1)[0] for f in read_files}) == 2  # the snapshot and the one later batch
    table.merge(parts[2], "part2")
    assert spark_rows(table.read()) == batch
    assert table.fold()
    assert spark_rows(table.read()) == batch
    assert spark_rows(table.quarantine()) == spark_rows(ingest.invalid_review_lines(lines))
    report = table.files_in_use(lines).collect()
    assert sum(r["current"] for r in report) == len(batch[1]) and sum(r["lines"] for r in report) == lines.count()


def test_sums_count_once_across_folds(spark, scratch):
    log = feed._sums(spark, scratch)
    one = spark.createDataFrame([("r", "weak", "dev", 2.0, 1)], log.schema)
    for batch_id in (0, 1, 1):
        log.write(one, batch_id)
    assert log.fold()
    for batch_id in (1, 2):
        log.write(one, batch_id)
    assert [(r["sse"], r["n"]) for r in log.read().collect()] == [(6.0, 3)]

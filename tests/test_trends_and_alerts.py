"""Jobs on change over time and place: against SQL, and on small made-up rows at the edges of their rules."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from emberflow.operators.graph import steps_to
from emberflow.plans import audience, broker, incidents, links, streams
from emberflow.sources.broker import file_messages
from emberflow.streaming import jobs
from tests.test_streaming import T0, _hb, _write_batches


def test_sessions_end_after_more_than_five_minutes(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = [0, 300_000, 600_001, 4_000_000, 3_900_000]  # the last one comes late
    rows = [("heartbeats", 0, i, "s1", _hb("s1", T0 + t), T0 + t) for i, t in enumerate(times)]
    _write_batches(spark, f"{root}/in", [rows[:3], rows[3:4], rows[4:]])
    stream = file_messages(spark, f"{root}/in/*", max_files_per_trigger=1)
    found = jobs.sessions_job(stream, f"{root}/cp", f"{root}/out").orderBy("session_start").collect()
    assert [(r.beats, r.length_seconds) for r in found] == [(2, 300.0), (1, 0.0), (2, 100.0)]


def test_repeated_alerts_do_not_escalate(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    alert = lambda ms, text: '{"name":"s1","evt_dt":%d,"level":" Critical","msg":"%s"}' % (T0 + ms, text)
    rows = [("alerts", 0, 1, "s1", alert(0, "a"), T0), ("alerts", 0, 2, "s1", alert(0, "a"), T0 + 5)]
    _write_batches(spark, f"{root}/in", [rows])
    run = lambda: jobs.escalations_job(file_messages(spark, f"{root}/in*/*"), f"{root}/cp", f"{root}/out")
    assert run().count() == 0
    _write_batches(spark, f"{root}/in2", [[("alerts", 0, 3, "s1", alert(8 * 60_000, "b"), T0 + 8 * 60_000)]])
    assert {r.alerts for r in run().collect()} == {2}  # state of the first run is kept
    assert run().count() == 2


def test_search_ends_on_circles_and_follows_long_paths(spark):
    chain = [(str(i), [str(i + 1), str(i)]) for i in range(20)] + [("x", ["y", None]), ("y", ["x"]), ("z", None)]
    pages = spark.createDataFrame(chain, "page string, links array<string>")
    found = steps_to(pages, spark.createDataFrame([("20",)], "node string")).collect()
    assert {r.node: r.steps for r in found} == {str(i): 20 - i for i in range(21)}


def test_last_beat_from_an_earlier_slice(spark):
    at = lambda seconds: datetime.datetime(2026, 3, 2) + datetime.timedelta(seconds=seconds)
    rows = [("heartbeats", 1, "a", at(10)), ("heartbeats", 2, "a", at(10)), ("alerts", 1, "a", at(9)), ("alerts", 2, "a", at(10)),
            ("alerts", 3, "a", at(90_000)), ("alerts", 4, "b", at(20))]
    events = spark.createDataFrame(rows, "topic string, offset long, name string, evt_dt timestamp").withColumns(
        {"partition": F.lit(0), "level": F.lit(None).cast("string")})
    assert {r.offset: r.silence_seconds for r in broker.last_beats(events).collect()} == {1: None, 2: 0.0, 3: 89_990.0, 4: None}


def test_buckets_do_not_change_the_profile(spark, sf0001):
    first, second = (audience.viewer_activity(spark, sf0001, n) for n in (3, 5))
    assert first.exceptAll(second).isEmpty() and first.count() == second.count()
    assert "hashpartitioning(user_id" not in first._jdf.queryExecution().executedPlan().toString()


def test_online_senders_at_the_edges_of_hours(spark):
    at = lambda seconds: datetime.datetime.fromtimestamp(7200 + seconds, datetime.timezone.utc)
    sessions = [(at(0), at(3600)), (at(60), at(60)), (at(60), at(120)), (at(120), at(180)), (at(-30), at(10))]
    online_rows = streams.online_per_hour(spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp")).collect()
    found = {r.hour_start.timestamp(): (r.peak, r.peak_at.timestamp() - 7200, round(r.mean_online * 3600)) for r in online_rows}
    assert found == {3600: (1, -30, 30), 7200: (3, 60, 3730), 10800: (1, 3600, 0)}


def test_merges_entries_of_one_movie(spark):
    # Made-up catalogue entries.
    titles = ['"Alien" (1979)', "alien  (1979) ", "Alien (1980)", "Alien", "ALIEN", "(1979)", " (1979)"]
    entries = spark.createDataFrame(list(enumerate(titles)), "movie_id long, title string")
    assert [r.merged_id for r in audience.merged_catalogue(entries).orderBy("movie_id").collect()] == [0, 0, 2, 3, 3, 5, 6]

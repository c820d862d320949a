"""Tables stored as folders, late messages, and values on the edge of what jobs must tell apart."""

import pytest
from pyspark.sql import functions as F
from emberflow.plans import logs, movies, streams
from emberflow.session import work_path
from emberflow.sources import broker
from emberflow.sources.tables import load
from emberflow.streaming import jobs


@pytest.mark.parametrize("job, table", [(streams.heartbeat_decode, "broker_messages"), (streams.running_word_count, "broker_messages"),
                                        (streams.file_stream_word_count, "log_lines")])
def test_streams_read_folder_tables(spark, sf0001, tmp_path, job, table):
    load(spark, sf0001, table).repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    expected, found = (sorted(map(repr, job(spark, base).collect())) for base in (sf0001, str(tmp_path)))
    assert expected and expected == found


def test_late_messages_count(spark, sf0001):
    """Three files, the newest first and each a batch of its own, give all messages."""
    messages = load(spark, sf0001, "broker_messages")
    root = work_path(spark, "late")
    for day, part in enumerate(("timestamp >= '2026-03-03 12:00'", "timestamp >= '2026-03-02 12:00' and timestamp < '2026-03-03 12:00'",
                                "timestamp < '2026-03-02 12:00'")):
        messages.where(part).coalesce(1).write.parquet(f"{root}/in/{day}")
    stream = lambda: broker.file_messages(spark, f"{root}/in/*", max_files_per_trigger=1)
    assert jobs.decode_job(stream(), f"{root}/a", f"{root}/events", f"{root}/bad").count() == streams.heartbeat_decode(spark, sf0001).count()
    words = jobs.running_word_count_job(stream(), f"{root}/b", f"{root}/words")
    assert words.exceptAll(streams.running_word_count(spark, sf0001)).isEmpty()


def test_bytes_that_are_not_text_are_quarantined(spark):
    # A made-up broken message.
    rows = [(None, b"\xff\xfe{", "heartbeats", 0, 1, None, 0), (None, b'{"name":"a","evt_dt":1}', "heartbeats", 0, 2, None, 0)]
    events, bad = broker.decode(spark.createDataFrame(rows, broker.MESSAGE_SCHEMA))
    assert [r.offset for r in events.collect()] == [2] and [r.offset for r in bad.collect()] == [1]


def test_keywords_may_hold_quotes(spark):
    lines = spark.createDataFrame([("f", 1, "ERROR\tdb: can't connect")], "file_name string, line_no long, line string")
    assert [tuple(r) for r in logs.error_keyword_counts(lines, ["can't", "x"]).collect()] == [("can't", 1), ("x", 0)]


def test_empty_values_count_as_values(spark):
    values = spark.createDataFrame([(b"",), (b"a",), (None,)], "v binary")
    assert values.agg(movies.approx_distinct_count(F.col("v"))).first()[0] == 2

"""Stream jobs over several arriving files: state across batches, restarts, replays,
and late rows behind the watermark."""

import tempfile

from pyspark.sql import functions as F

from emberflow.sources import broker
from emberflow.streaming import jobs
from emberflow.streaming.runner import BatchTaggedSink, read_batches

T0 = 1772400000000  # 2026-03-01 21:20:00 UTC in epoch milliseconds


def _messages(spark, rows):
    """Made-up broker rows: (topic, partition, offset, key, value text, broker ms)."""
    data = [(k.encode() if k is not None else None, v.encode(), t, p, o, ts / 1000.0, 0) for t, p, o, k, v, ts in rows]
    df = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "ts double, timestamp_type int")
    return df.select("key", "value", "topic", "partition", "offset", F.timestamp_seconds("ts").alias("timestamp"),
                     "timestamp_type")


def _hb(name, evt_ms):
    return '{"name":"%s","evt_dt":%d,"evt_type":" HeartBeat"}' % (name, evt_ms)


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        _messages(spark, rows).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_running_counts_survive_restart_and_copies(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [("heartbeats", 0, i, "s1", _hb("s1", T0 + i * 1000), T0 + i * 1000) for i in range(5)]
    copies = first[:2]
    second = [("heartbeats", 1, i, "s2", _hb("s2", T0 + i * 1000), T0 + 10_000 + i) for i in range(3)]
    _write_batches(spark, f"{root}/in", [first])
    stream = broker.file_messages(spark, f"{root}/in/*")
    jobs.running_name_counts_job(stream, f"{root}/cp", f"{root}/out")
    _write_batches(spark, f"{root}/in2", [copies + second])
    stream = broker.file_messages(spark, f"{root}/in*/*")
    got = {r.name: r.beats for r in jobs.running_name_counts_job(stream, f"{root}/cp", f"{root}/out").collect()}
    assert got == {"s1": 5, "s2": 3}


def test_window_counts_across_batches_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b1 = [("heartbeats", 0, i, "s1", _hb("s1", T0 + i * 1000), T0 + i * 1000) for i in range(3)]
    b2 = [("heartbeats", 0, 10 + i, "s1", _hb("s1", T0 + 30_000 + i * 1000), T0 + 30_000 + i * 1000) for i in range(2)]
    far = T0 + 3 * 3600 * 1000
    b3 = [("heartbeats", 0, 20, "s1", _hb("s1", far), far)]
    # Late rows are dropped against the watermark of the batch before, so one more
    # batch runs under the advanced watermark before the late row arrives.
    b4 = [("heartbeats", 0, 21, "s1", _hb("s1", far + 1000), far + 1000)]
    late = [("heartbeats", 0, 30, "s1", _hb("s1", T0 + 5000), far + 2000)]  # 3 h behind: beyond the watermark
    _write_batches(spark, f"{root}/in", [b1, b2, b3, b4, late])
    stream = broker.file_messages(spark, f"{root}/in/*", max_files_per_trigger=1)
    out = jobs.window_counts_job(stream, f"{root}/cp", f"{root}/out")
    w = {r.window_start.timestamp(): r.beats for r in out.where(F.col("name") == "s1").collect()}
    start = T0 / 1000
    # The late row (event time T0 + 5 s, arriving after the watermark moved past it) adds nothing.
    assert w[start] == 5 and w[start - 29] == 4 and w[start + 2] == 3 and w[start + 30] == 2
    assert max(w.values()) == 5


def test_replayed_batch_replaces_its_output(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink = BatchTaggedSink(f"{root}/out", jobs.name_counts)
    ev = spark.createDataFrame([("a",), ("a",), ("b",)], "name string")
    sink(ev, 0)
    sink(ev, 0)
    sink(ev.where("name = 'b'"), 1)
    got = {r.name: r.beats for r in jobs.totals_of(spark, f"{root}/out").collect()}
    assert got == {"a": 2, "b": 2}
    assert read_batches(spark, f"{root}/none", "name string").count() == 0


def test_decode_quarantines_malformed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("heartbeats", 0, 1, "s1", _hb("s1", T0), T0),
            ("heartbeats", 0, 2, "s1", '{"name":"s1","evt_dt":"1772400000000"}', T0),
            ("heartbeats", 0, 3, "s1", "not json", T0),
            ("heartbeats", 0, 4, "s1", '{"name":"","evt_dt":1}', T0),
            ("alerts", 0, 5, "s1", '{"name":"s1","evt_dt":%d,"level":"CRITICAL","msg":"x"}' % T0, T0),
            ("chat", 0, 6, None, "hello", T0)]
    _write_batches(spark, f"{root}/in", [rows])
    ev = jobs.decode_job(broker.file_messages(spark, f"{root}/in/*"), f"{root}/cp", f"{root}/ev", f"{root}/q")
    got = sorted((r.offset, r.evt_type, r.level) for r in ev.collect())
    assert got == [(1, "heartbeat", None), (5, None, "critical")]
    assert sorted(r.offset for r in jobs.quarantined(spark, f"{root}/q").collect()) == [2, 3, 4]


def test_copies_count_once_and_take_a_bit_each(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chat = [("chat", 0, i, None, f"Hello w{i % 3}", T0 + i) for i in range(3000)]
    _write_batches(spark, f"{root}/in", [chat[:1000], chat[500:2000], chat, chat[:10]])
    stream = broker.file_messages(spark, f"{root}/in/*", max_files_per_trigger=1)
    got = {r.word: r.n for r in jobs.running_word_count_job(stream, f"{root}/cp", f"{root}/out").collect()}
    assert got == {"hello": 3000, "w0": 1000, "w1": 1000, "w2": 1000}
    state = [spark.read.format("statestore").option("operatorId", i).load(f"{root}/cp").count() for i in (0, 1)]
    assert sorted(state) == [1, 4]  # one bitmap, four words


def test_sliding_words_across_batches(spark):
    from emberflow.plans.broker import window_word_count_of
    from emberflow.functions.text import utf8

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("chat", 0, i, None, f"a b{i % 2} a", T0 + i * 370) for i in range(60)]
    rows += [("chat", 1, i, None, "late a", T0 + i * 900) for i in range(9)]
    batches = [rows[:20], rows[15:50], rows[60:], rows[50:60] + rows[:3]]
    _write_batches(spark, f"{root}/in", batches)
    stream = broker.file_messages(spark, f"{root}/in/*", max_files_per_trigger=1)
    got = jobs.window_word_count_job(stream, f"{root}/cp", f"{root}/out")
    want = window_word_count_of(_messages(spark, rows).select("timestamp", utf8(F.col("value")).alias("text")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _alert(name, evt_ms):
    return '{"name":"%s","evt_dt":%d,"level":"critical","msg":"made up"}' % (name, evt_ms)


def test_recoveries_match_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    minute = 60_000
    alert = lambda offset, name, at, ms: ("alerts", 0, offset, name, _alert(name, T0 + at), T0 + ms)
    beat = lambda offset, name, at, ms: ("heartbeats", 0, offset, name, _hb(name, T0 + at), T0 + ms)
    first = [[alert(0, "s", 1000, 1000), beat(0, "s", 1000, 1001)],       # an equal time is no recovery
             [beat(1, "s", 90_000, 90_000), beat(2, "t", 5 * minute, 5 * minute)],
             [beat(3, "s", 2000, 95_000), alert(1, "t", 0, 5 * minute)]]  # late, on either side
    second = [[alert(2, "s", 95_000, 6 * minute), beat(4, "s", 95_000 + 5 * minute + 1, 8 * minute)],  # past the timeout
              [beat(5, "u", 4 * 24 * 60 * minute, 9 * minute)],           # dated far ahead: holds up nobody
              [alert(3, "u", 9 * minute, 10 * minute)], [beat(6, "u", 10 * minute, 10 * minute), alert(3, "u", 9 * minute, 10 * minute)]]
    far = [[beat(7, "v", 600 * minute, 600 * minute)], [beat(8, "v", 601 * minute, 601 * minute)], [beat(9, "v", 602 * minute, 602 * minute)]]

    def run():
        streams = [broker.file_messages(spark, f"{root}/in*/*", max_files_per_trigger=1) for _ in range(2)]
        rows = jobs.recoveries_job(*streams, f"{root}/cp", f"{root}/out").collect()
        assert len({r.offset for r in rows}) == len(rows)
        return {r.offset: r.recovery_seconds for r in rows}

    _write_batches(spark, f"{root}/in", first)
    assert run() == {0: 1.0, 1: 300.0}
    _write_batches(spark, f"{root}/in2", second)
    assert run() == {0: 1.0, 1: 300.0, 2: None, 3: 60.0}
    _write_batches(spark, f"{root}/in3", far)
    run()
    state = spark.read.format("statestore").load(f"{root}/cp/matches").select(F.explode("value.groupState.names").alias("name"))
    assert {r.name for r in state.collect()} == {"u", "v"}  # only what lies ahead or has just passed


def test_recoveries_of_many_senders_share_their_state(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = T0 - T0 % 3_600_000
    alerts = [("alerts", 0, i, None, _alert(f"s{i}", start + i), start + i) for i in range(1500)]
    # Every third sender stays silent; the others beat after a time of their own, some across the hour's end.
    alerts += [("alerts", 1, i, None, _alert(f"s{i}", start + 3_599_000), start + 3_599_000) for i in range(1500)]
    beats = [("heartbeats", 0, 2 * i + n, None, _hb(f"s{i}", at + 1000 + i), at + 1000 + i)
             for i in range(1500) if i % 3 for n, at in enumerate((start + i, start + 3_599_000))]
    _write_batches(spark, f"{root}/in", [alerts[:2000] + beats[1000:], alerts[2000:] + beats[:1000]])
    streams = [broker.file_messages(spark, f"{root}/in/*", max_files_per_trigger=1) for _ in range(2)]
    rows = jobs.recoveries_job(*streams, f"{root}/cp", f"{root}/out").collect()
    want = {(p, i): (1000 + i) / 1000 if i % 3 else None for p in (0, 1) for i in range(1500)}
    assert {(r.partition, r.offset): r.recovery_seconds for r in rows} == want and len(rows) == len(want)
    assert spark.read.format("statestore").load(f"{root}/cp/matches").count() <= 2 * 32  # not one for each sender

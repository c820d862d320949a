"""Batch jobs over the broker message dump: per-sender lists and counts, sketches,
a salted aggregate, a skew-aware join, topic unions, decode counters, traffic meters,
windowed heartbeat counts and chat word statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.functions.text import utf8, words
from emberflow.operators.aggregate import salted_group, spread_panes
from emberflow.operators.join import skew_aware_join
from emberflow.operators.order import top_n_per_key
from emberflow.plans.movies import approx_distinct_count
from emberflow.session import checkpoint_root, work_path
from emberflow.sources import broker
from emberflow.sources.tables import load

SALT_BUCKETS = 32


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "broker_messages")


def unique_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return broker.distinct_messages(messages(spark, base_dir))


DISTINCT_MESSAGES_SQL = """(SELECT DISTINCT ON (topic, "partition", "offset") * FROM broker_messages)"""

VALID_EVENTS_SQL = """(
  SELECT topic, "partition", "offset", "key", value, "timestamp", j->>'name' AS name,
         to_timestamp(0) + to_milliseconds(CAST(j->>'evt_dt' AS BIGINT)) AS evt_dt,
         lower(trim(j->>'evt_type')) AS evt_type, lower(j->>'level') AS level, j->>'msg' AS msg
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
        FROM """ + DISTINCT_MESSAGES_SQL + """ WHERE topic IN ('heartbeats', 'alerts'))
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' AND j->>'name' <> ''
    AND json_type(j, '$.evt_dt') IN ('BIGINT', 'UBIGINT'))"""


def group_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender, the sorted distinct topics it published to (a tiny set per sender)."""
    m = messages(spark, base_dir).where(F.col("key").isNotNull())
    topics = F.sort_array(F.collect_set("topic"))
    return (m.groupBy(utf8(F.col("key")).alias("key")).agg(topics.alias("topics"))
            .withColumn("topic_list", F.array_join("topics", ",")))


GROUP_COLLECT_SQL = """
SELECT decode("key") AS "key", list(DISTINCT topic ORDER BY topic) AS topics,
       array_to_string(list(DISTINCT topic ORDER BY topic), ',') AS topic_list
FROM broker_messages WHERE "key" IS NOT NULL GROUP BY 1
"""


def approx_distinct(spark: SparkSession, base_dir: str, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct senders and distinct payloads from mergeable HLL sketches."""
    m = messages(spark, base_dir)
    return m.agg(approx_distinct_count(F.col("key"), rsd).alias("keys_estimate"),
                 approx_distinct_count(F.col("value"), rsd).alias("values_estimate"))


def salted_aggregate(spark: SparkSession, base_dir: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Messages, value bytes and first/last time per sender; a (sender, salt) level first
    spreads the hot sender over ``buckets`` reducers."""
    m = unique_messages(spark, base_dir).where(F.col("key").isNotNull())
    partial = [F.count(F.lit(1)).alias("c"), F.sum(F.octet_length("value")).alias("b"),
               F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")]
    final = [F.sum("c").alias("messages"), F.sum("b").cast("bigint").alias("value_bytes"),
             F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts")]
    keyed = m.withColumn("key", utf8(F.col("key")))
    return salted_group(keyed, "key", ["partition", "offset"], buckets, partial, final)


SALTED_AGGREGATE_SQL = """
SELECT decode("key") AS "key", count(*)::BIGINT AS messages, sum(octet_length(value))::BIGINT AS value_bytes,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM """ + DISTINCT_MESSAGES_SQL + """ WHERE "key" IS NOT NULL GROUP BY 1
"""


def join_skewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats joined with each sender's first-seen time; hot senders are joined
    map-side from a broadcast of their few right rows, the rest by a shuffle join."""
    m = messages(spark, base_dir).where(F.col("key").isNotNull())
    first_seen = m.groupBy("key").agg(F.min("timestamp").alias("first_seen"))
    left = broker.distinct_messages(m.where(F.col("topic") == "heartbeats")).select(
        "partition", "offset", "key", "timestamp")
    joined = skew_aware_join(left, first_seen, "key")
    return joined.select("partition", "offset", utf8(F.col("key")).alias("key"), "timestamp", "first_seen",
                         (F.unix_micros("timestamp") - F.unix_micros("first_seen")).cast("double")
                         .__truediv__(1e6).alias("lag_seconds"))


JOIN_SKEWED_SQL = """
WITH f AS (SELECT "key", min("timestamp") AS first_seen FROM broker_messages WHERE "key" IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM """ + DISTINCT_MESSAGES_SQL + """ WHERE topic = 'heartbeats' AND "key" IS NOT NULL)
SELECT l."partition", l."offset", decode(l."key") AS "key", l."timestamp", f.first_seen,
       (epoch_us(l."timestamp") - epoch_us(f.first_seen)) / 1e6 AS lag_seconds
FROM l JOIN f USING ("key")
"""


def union_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert rows followed by heartbeat rows, matched by name, every row kept."""
    m = messages(spark, base_dir)
    return m.where(F.col("topic") == "alerts").unionByName(m.where(F.col("topic") == "heartbeats"))


UNION_TOPICS_SQL = """
SELECT * FROM broker_messages WHERE topic = 'alerts' UNION ALL SELECT * FROM broker_messages WHERE topic = 'heartbeats'
"""


@dataclass
class DecodeCounters:
    events: DataFrame
    counters: DataFrame


def decode_with_counters(spark: SparkSession, heartbeats: DataFrame, decoded_path: str,
                         late_seconds: int = 60) -> DecodeCounters:
    """Decode heartbeats in one pass that writes every message with its validity, and counts
    messages, malformed and late ones on the way. Only the retries are grouped afterwards."""
    p = broker.with_payload(heartbeats)
    ev_ms = F.try_variant_get(F.col("_v"), "$.evt_dt", "bigint")
    late = F.coalesce(F.col("valid") & (F.unix_millis("timestamp") - ev_ms > late_seconds * 1000), F.lit(False))
    seen = Observation()
    (p.select("topic", "partition", "offset", "key", "value", "valid", late.alias("late"), *broker.typed_fields(F.col("_v")))
     .observe(seen, F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("valid")).alias("malformed"),
              F.count_if("late").alias("late"))
     .drop("msg", "evt_ms", "late").write.parquet(decoded_path))
    valid = spark.read.parquet(decoded_path).where("valid")
    events = valid.select("topic", "partition", "offset", "name", "evt_dt", "evt_type", "level")
    retried = valid.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = [F.lit(seen.get[name]).cast("bigint").alias(name) for name in ("messages", "malformed", "late")]
    return DecodeCounters(events, retried.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("retried")).select(*counted, "retried"))


def observed_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of heartbeat decoding: messages, malformed, late and retried.

    The observed write runs in a session of its own: a session keeps its observations, and
    with one it can't be serialised, which fitting some models needs."""
    hb = broker.distinct_messages(messages(spark.newSession(), base_dir).where(F.col("topic") == "heartbeats"))
    return decode_with_counters(spark, hb, work_path(spark, "decoded-heartbeats")).counters


OBSERVED_COUNTERS_SQL = """
WITH h AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
           FROM """ + DISTINCT_MESSAGES_SQL + """ WHERE topic = 'heartbeats'),
v AS (SELECT *, (json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' AND j->>'name' <> ''
                 AND json_type(j, '$.evt_dt') IN ('BIGINT', 'UBIGINT')) IS TRUE AS ok FROM h),
r AS (SELECT "key", value, count(*) AS n FROM v WHERE ok GROUP BY 1, 2 HAVING count(*) > 1)
SELECT count(*)::BIGINT AS messages, count(*) FILTER (WHERE NOT ok)::BIGINT AS malformed,
       count(*) FILTER (WHERE ok AND epoch_ms("timestamp") - CAST(j->>'evt_dt' AS BIGINT) > 60000)::BIGINT AS late,
       (SELECT coalesce(sum(n), 0) FROM r)::BIGINT AS retried
FROM v
"""


def stream_throughput_of(msgs: DataFrame) -> DataFrame:
    """Per whole minute, topic and partition: messages, key and value bytes, last offset."""
    w = F.window("timestamp", "1 minute")
    return (msgs.groupBy(w.alias("w"), "topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum(F.octet_length("key")), F.lit(0)).cast("bigint").alias("key_bytes"),
                 F.sum(F.octet_length("value")).cast("bigint").alias("value_bytes"),
                 F.max("offset").alias("last_offset"))
            .select(F.col("w.start").alias("window_start"), "topic", "partition", "messages", "key_bytes",
                    "value_bytes", "last_offset"))


def stream_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker traffic meter per minute, topic and partition."""
    return stream_throughput_of(unique_messages(spark, base_dir))


STREAM_THROUGHPUT_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, topic, "partition", count(*)::BIGINT AS messages,
       coalesce(sum(octet_length("key")), 0)::BIGINT AS key_bytes, sum(octet_length(value))::BIGINT AS value_bytes,
       max("offset") AS last_offset
FROM """ + DISTINCT_MESSAGES_SQL + """ GROUP BY 1, 2, 3
"""


def valid_events(spark: SparkSession, base_dir: str, topics: tuple[str, ...] = ("heartbeats", "alerts")) -> DataFrame:
    m = broker.distinct_messages(messages(spark, base_dir).where(F.col("topic").isin(*topics)))
    return broker.decode(m)[0]


def heartbeat_decode_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded heartbeat and alert events (batch form of the streaming decode job)."""
    ev = valid_events(spark, base_dir)
    return ev.select("topic", "partition", "offset", "name", "evt_dt", "evt_type", "level")


HEARTBEAT_DECODE_SQL = """
SELECT topic, "partition", "offset", name, evt_dt, evt_type, level FROM """ + VALID_EVENTS_SQL


def sliding_counts_by_panes(events: DataFrame, time_col: str, keys: list[str], length_s: int, slide_s: int,
                            count: str) -> DataFrame:
    """Counts in sliding windows [s, s + length) for every multiple s of the slide.

    Events are first counted per (key, slide-sized pane) with a map-side combine;
    the windows are then summed from the pane counts, not from events.
    """
    pane = F.window(F.col(time_col), f"{slide_s} seconds")
    panes = events.groupBy(*keys, pane.start.alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    return spread_panes(panes, "_pane", keys, "_n", length_s, slide_s, count)


def heartbeat_window_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """All valid heartbeats in sliding 60-second event-time windows every second."""
    ev = valid_events(spark, base_dir, ("heartbeats",))
    return sliding_counts_by_panes(ev, "evt_dt", [], 60, 1, "beats")


HEARTBEAT_WINDOW_TOTAL_SQL = """
WITH e AS (SELECT CAST(floor(epoch_ms(evt_dt) / 1000) AS BIGINT) AS s FROM """ + VALID_EVENTS_SQL + """ WHERE topic = 'heartbeats'),
w AS (SELECT unnest(range(s - 59, s + 1)) AS ws FROM e)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       count(*)::BIGINT AS beats FROM w GROUP BY ws
"""


HEARTBEAT_WINDOW_COUNTS_SQL = """
WITH e AS (SELECT name, CAST(floor(epoch_ms(evt_dt) / 1000) AS BIGINT) AS s FROM """ + VALID_EVENTS_SQL + """ WHERE topic = 'heartbeats'),
w AS (SELECT name, unnest(range(s - 59, s + 1)) AS ws FROM e)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       name, count(*)::BIGINT AS beats FROM w GROUP BY ws, name
"""


def heartbeat_batch_counts_sql(view: str) -> str:
    """Per-batch SQL: events per one-second arrival interval and sender."""
    return (f"SELECT window(timestamp, '1 second').start AS batch_start, name, count(*) AS events "
            f"FROM {view} GROUP BY 1, 2")


HEARTBEAT_BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 SECOND, "timestamp") AS batch_start, name, count(*)::BIGINT AS events
FROM """ + VALID_EVENTS_SQL + """ WHERE topic = 'heartbeats' GROUP BY 1, 2
"""


def chat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    m = messages(spark, base_dir).where(F.col("topic") == "chat")
    return broker.distinct_messages(m).select("partition", "offset", "timestamp", utf8(F.col("value")).alias("text"))


def chat_words(lines: DataFrame) -> DataFrame:
    return lines.select("timestamp", F.explode(words(F.col("text"))).alias("word"))


def top_words_per_second(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per one-second broker-time batch, the n most frequent words; ties to the word
    that sorts later."""
    w = chat_words(lines)
    counts = w.groupBy(F.window("timestamp", "1 second").start.alias("batch_start"), "word").agg(
        F.count(F.lit(1)).alias("n"))
    top = top_n_per_key(counts, ["batch_start"], [F.col("n").desc(), F.col("word").desc()], n, "rank")
    return top.select("batch_start", F.col("rank").cast("int"), "word", "n")


def chat_top_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return top_words_per_second(chat_lines(spark, base_dir), n)


CHAT_WORDS_SQL = """(
  SELECT "timestamp", word FROM (
    SELECT "timestamp", unnest(regexp_split_to_array(lower(decode(value)), '[ \\t\\n\\x0B\\f\\r]+')) AS word
    FROM """ + DISTINCT_MESSAGES_SQL + """ WHERE topic = 'chat') WHERE word <> '')"""

CHAT_TOP_WORDS_SQL = """
WITH c AS (SELECT time_bucket(INTERVAL 1 SECOND, "timestamp") AS batch_start, word, count(*) AS n FROM """ + CHAT_WORDS_SQL + """ GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word DESC) AS rank FROM c)
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, n::BIGINT AS n FROM r WHERE rank <= 10
"""


def window_word_count_of(lines: DataFrame) -> DataFrame:
    """Word counts in 3-second windows sliding every 2 seconds, ending on even seconds."""
    w = chat_words(lines)
    win = F.window("timestamp", "3 seconds", "2 seconds", "1 second")
    return (w.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))


def window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_word_count_of(chat_lines(spark, base_dir))


WINDOW_WORD_COUNT_SQL = """
WITH e AS (SELECT CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) AS s, word FROM """ + CHAT_WORDS_SQL + """),
w AS (SELECT word, unnest(CASE WHEN s % 2 = 0 THEN [s + 2] ELSE [s + 1, s + 3] END) AS e_end FROM e)
SELECT to_timestamp(e_end - 3) AS window_start, to_timestamp(e_end) AS window_end,
       word, count(*)::BIGINT AS n
FROM w GROUP BY e_end, word
"""


def tokenize_chat(lines: DataFrame, lower: bool = True, keep_empty: bool = False) -> DataFrame:
    """One row per (partition, offset, pos) token of each chat message."""
    from emberflow.functions.text import space_tokens
    return lines.select("partition", "offset",
                        F.posexplode(space_tokens(F.col("text"), lower, keep_empty)).alias("pos", "token"))


def tokenize(spark: SparkSession, base_dir: str, lower: bool = True, keep_empty: bool = False) -> DataFrame:
    return tokenize_chat(chat_lines(spark, base_dir), lower, keep_empty)


TOKENIZE_SQL = """
WITH t AS (SELECT "partition", "offset", list_filter(string_split(lower(decode(value)), ' '), lambda x: x <> '') AS toks
           FROM """ + DISTINCT_MESSAGES_SQL + """ WHERE topic = 'chat'),
u AS (SELECT "partition", "offset", unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM t)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token FROM u
"""


def alert_heartbeat_windows(events: DataFrame) -> DataFrame:
    """Per whole-minute event-time window and sender holding both an alert and a heartbeat:
    both counts. One grouping of the two topics replaces a windowed stream-stream join."""
    w = F.window("evt_dt", "1 minute")
    return (events.groupBy(w.start.alias("window_start"), "name")
            .agg(F.count_if(F.col("topic") == "alerts").alias("alerts"),
                 F.count_if(F.col("topic") == "heartbeats").alias("beats"))
            .where((F.col("alerts") > 0) & (F.col("beats") > 0)))


def alert_heartbeat_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_heartbeat_windows(valid_events(spark, base_dir))


ALERT_HEARTBEAT_JOIN_SQL = """
WITH e AS (SELECT topic, name, time_bucket(INTERVAL 1 MINUTE, evt_dt) AS window_start FROM """ + VALID_EVENTS_SQL + """)
SELECT window_start, name, count(*) FILTER (WHERE topic = 'alerts')::BIGINT AS alerts,
       count(*) FILTER (WHERE topic = 'heartbeats')::BIGINT AS beats
FROM e GROUP BY 1, 2 HAVING count(*) FILTER (WHERE topic = 'alerts') > 0 AND count(*) FILTER (WHERE topic = 'heartbeats') > 0
"""


def last_beats(events: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Each alert with its sender's last heartbeat at or before it.

    A sender's events are searched in slices of time, so that a busy one is spread over many
    tasks. The last heartbeat of all earlier slices comes from one row per slice.
    """
    part = F.floor(F.unix_seconds("evt_dt") / slice_seconds)
    beat = F.when(F.col("topic") == "heartbeats", F.col("evt_dt"))
    narrow = events.select("topic", "partition", "offset", "name", "evt_dt", "level", part.alias("slice"), beat.alias("beat"))
    checkpoint_root(events.sparkSession)
    stored = narrow.checkpoint()  # read twice below, parsed once
    so_far = Window.partitionBy("name", "slice").orderBy("evt_dt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    alerts = stored.withColumn("near", F.max("beat").over(so_far)).where("topic = 'alerts'")
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (stored.groupBy("name", "slice").agg(F.max("beat").alias("beat"))
              .select("name", "slice", F.max("beat").over(earlier).alias("before")))
    return (alerts.join(before, ["name", "slice"]).withColumn("last_beat", F.coalesce("near", "before"))
            .select("partition", "offset", "name", "evt_dt", "level", "last_beat",
                    ((F.unix_micros("evt_dt") - F.unix_micros("last_beat")) / F.lit(1e6)).alias("silence_seconds")))


def alert_last_heartbeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each alert's sender had been silent."""
    return last_beats(valid_events(spark, base_dir))


ALERT_LAST_HEARTBEAT_SQL = """
WITH v AS (SELECT * FROM """ + VALID_EVENTS_SQL + """),
h AS (SELECT DISTINCT name, evt_dt AS last_beat FROM v WHERE topic = 'heartbeats')
SELECT a."partition", a."offset", a.name, a.evt_dt, a.level, h.last_beat,
       (epoch_us(a.evt_dt) - epoch_us(h.last_beat)) / 1e6 AS silence_seconds
FROM (SELECT * FROM v WHERE topic = 'alerts') a ASOF LEFT JOIN h ON a.name = h.name AND a.evt_dt >= h.last_beat
"""

"""Streaming jobs run over the stored broker dump and log lines.

The stored tables stand in for live topics: the broker dump is read as a file
stream with Kafka's columns, the log-line table as a stream of files. Each function
runs its job to the end of the available input with a fresh checkpoint and returns
the job's output table. The Kafka entry points take brokers, topics and paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.plans import broker as batch
from emberflow.session import work_path
from emberflow.sources import broker
from emberflow.sources.tables import table_path
from emberflow.streaming import jobs


def stored(base_dir: str, table: str) -> str:
    """A pattern for the table's files, whether it is one file or a folder of parts."""
    return f"{table_path(base_dir, table)}*"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return broker.file_messages(spark, stored(base_dir, "broker_messages"))


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/checkpoint", f"{root}/out"


def heartbeat_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeat and alert payloads decoded from the message stream; malformed ones are
    quarantined beside the event table."""
    cp, out = _paths(spark, "heartbeat-decode")
    return jobs.decode_job(_messages(spark, base_dir), cp, f"{out}/events", f"{out}/quarantine")


def heartbeat_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeats per sender in sliding 60 s / 1 s event-time windows, from the stream."""
    cp, out = _paths(spark, "heartbeat-windows")
    return jobs.window_counts_job(_messages(spark, base_dir), cp, out, by_name=True)


def heartbeat_window_counts_kafka(spark: SparkSession, brokers: str, topics: list[str], checkpoint: str,
                                  out: str) -> DataFrame:
    """The same job on a live Kafka subscription."""
    return jobs.window_counts_job(broker.kafka_messages(spark, brokers, topics), checkpoint, out, by_name=True)


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word totals over the chat stream, kept as checkpointed state."""
    cp, out = _paths(spark, "chat-running-words")
    return jobs.running_word_count_job(_messages(spark, base_dir), cp, out)


def running_word_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word totals over the chat stream, kept by a user state-update function."""
    cp, out = _paths(spark, "chat-word-state")
    return jobs.running_word_state_job(_messages(spark, base_dir), cp, out)


RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n FROM """ + batch.CHAT_WORDS_SQL + """ GROUP BY word
"""


def critical_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical alerts, reshaped as they arrive (stateless)."""
    cp, out = _paths(spark, "critical-alerts")
    return jobs.critical_alerts_job(_messages(spark, base_dir), cp, out)


CRITICAL_ALERTS_STREAM_SQL = """
SELECT "partition", "offset", name, evt_dt, msg, (epoch_us("timestamp") - epoch_us(evt_dt)) / 1e6 AS delay_seconds
FROM """ + batch.VALID_EVENTS_SQL + """ WHERE topic = 'alerts' AND lower(trim(level)) = 'critical'
"""


def stream_idempotent_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sender counts per batch, tagged by batch id. Every batch is written twice, as after a
    failure, and replaces its own output, so the totals do not change."""
    cp, out = _paths(spark, "idempotent-sink")
    return jobs.idempotent_counts_job(_messages(spark, base_dir), cp, out, attempts=2)


NAME_TOTALS_SQL = """
SELECT name, count(*)::BIGINT AS beats FROM """ + batch.VALID_EVENTS_SQL + """ WHERE topic = 'heartbeats' GROUP BY name
"""


def heartbeat_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per one-second arrival interval and sender, by SQL over each micro-batch."""
    cp, out = _paths(spark, "heartbeat-batch-sql")
    return jobs.batch_sql_counts_job(_messages(spark, base_dir), cp, out, batch.heartbeat_batch_counts_sql)


def heartbeat_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned heartbeats published as keyed JSON messages (to a message folder here)."""
    cp, out = _paths(spark, "heartbeat-publish")
    return jobs.publish_job(_messages(spark, base_dir), cp, out=out)


HEARTBEAT_PUBLISH_SQL = """
SELECT "partition", "offset", name AS "key",
       '{"name":' || to_json(name) || ',"evt_dt":' || CAST(epoch_ms(evt_dt) AS VARCHAR)
       || CASE WHEN evt_type IS NULL THEN '' ELSE ',"evt_type":' || to_json(evt_type) END || '}' AS value,
       'heartbeats_clean' AS topic
FROM """ + batch.VALID_EVENTS_SQL + """ WHERE topic = 'heartbeats'
"""


def alert_heartbeat_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and heartbeats of one sender within one-minute event-time windows."""
    cp, out = _paths(spark, "alert-heartbeat")
    return jobs.alert_heartbeat_job(_messages(spark, base_dir), cp, out)


def file_stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per five-second arrival interval of log files read as a file stream."""
    cp, out = _paths(spark, "log-file-words")
    return jobs.file_word_count_job(jobs.log_files(spark, stored(base_dir, "log_lines")), cp, out)


FILE_STREAM_WORD_COUNT_SQL = r"""
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS batch_start, word, count(*)::BIGINT AS n
FROM (SELECT arrived_at, unnest(regexp_split_to_array(lower(line), '[ \t\n\x0B\f\r]+')) AS word FROM log_lines)
WHERE word <> '' GROUP BY 1, 2
"""


def stream_socket_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per three-second arrival batch of chat lines: the transform of the
    socket job, checked on stored lines because no socket is opened here."""
    lines = batch.chat_lines(spark, base_dir)
    w = batch.chat_words(lines)
    return (w.groupBy(F.window("timestamp", "3 seconds").start.alias("batch_start"), "word")
            .agg(F.count(F.lit(1)).alias("n")))


STREAM_SOCKET_WORDS_SQL = """
SELECT time_bucket(INTERVAL 3 SECOND, "timestamp") AS batch_start, word, count(*)::BIGINT AS n
FROM """ + batch.CHAT_WORDS_SQL + """ GROUP BY 1, 2
"""


# Reference SQL of the stream jobs whose batch twins live in the broker module.
HEARTBEAT_DECODE_SQL = batch.HEARTBEAT_DECODE_SQL
HEARTBEAT_WINDOW_COUNTS_SQL = batch.HEARTBEAT_WINDOW_COUNTS_SQL
HEARTBEAT_BATCH_COUNTS_SQL = batch.HEARTBEAT_BATCH_COUNTS_SQL
ALERT_HEARTBEAT_JOIN_SQL = batch.ALERT_HEARTBEAT_JOIN_SQL


def chat_top_words_kafka(spark: SparkSession, brokers: str, topics: list[str], n: int, checkpoint: str,
                         out: str) -> DataFrame:
    """Top-n chat words per one-second batch from a live Kafka subscription."""
    return jobs.chat_top_words_job(broker.kafka_messages(spark, brokers, topics), checkpoint, out, n)


def chat_top_words_stream(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The chat top-words job run as a stream over the stored messages."""
    cp, out = _paths(spark, "chat-top-words")
    return jobs.chat_top_words_job(_messages(spark, base_dir), cp, out, n)


RUNNING_WORD_STATE_SQL = RUNNING_WORD_COUNT_SQL


def heartbeat_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each sender was active: sessions of heartbeats less than five minutes apart."""
    cp, out = _paths(spark, "heartbeat-sessions")
    return jobs.sessions_job(_messages(spark, base_dir), cp, out)


HEARTBEAT_SESSIONS_SQL = """
WITH e AS (SELECT name, evt_dt, lag(evt_dt) OVER (PARTITION BY name ORDER BY evt_dt) AS before
           FROM """ + batch.VALID_EVENTS_SQL + """ WHERE topic = 'heartbeats'),
s AS (SELECT name, evt_dt, sum(CASE WHEN before IS NULL OR evt_dt - before > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY name ORDER BY evt_dt) AS session FROM e)
SELECT name, min(evt_dt) AS session_start, max(evt_dt) AS session_end,
       (epoch_us(max(evt_dt)) - epoch_us(min(evt_dt))) / 1e6 AS length_seconds, count(*)::BIGINT AS beats
FROM s GROUP BY name, session
"""


def alert_escalation(spark: SparkSession, base_dir: str, threshold: int = 1) -> DataFrame:
    """Senders with more critical alerts in ten minutes than ``threshold``."""
    cp, out = _paths(spark, "escalations")
    return jobs.escalations_job(_messages(spark, base_dir), cp, out, threshold)


ALERT_ESCALATION_SQL = """
WITH a AS (SELECT DISTINCT value, name, CAST(floor(epoch_ms(evt_dt) / 60000) AS BIGINT) AS m
           FROM """ + batch.VALID_EVENTS_SQL + """ WHERE topic = 'alerts' AND trim(level) = 'critical'),
w AS (SELECT name, unnest(range(m - 9, m + 1)) AS m FROM a)
SELECT to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 600) AS window_end, name, count(*)::BIGINT AS alerts
FROM w GROUP BY m, name HAVING count(*) > 1
"""


def trending_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Chat words whose use rises most from one ten-minute window to the next."""
    cp, out = _paths(spark, "trending-words")
    return jobs.trending_words_job(_messages(spark, base_dir), cp, out, k)


TRENDING_WORDS_SQL = """
WITH c AS (SELECT CAST(floor(epoch_us("timestamp") / 300000000) AS BIGINT) AS p, word FROM """ + batch.CHAT_WORDS_SQL + """),
g AS (SELECT w, word, count(*) AS n FROM (SELECT word, unnest([p - 1, p]) AS w FROM c) GROUP BY 1, 2),
r AS (SELECT a.w, a.word, a.n, a.n - coalesce(b.n, 0) AS rise FROM g a LEFT JOIN g b ON b.word = a.word AND b.w = a.w - 2),
t AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY rise DESC, n DESC, word DESC) AS rank FROM r WHERE rise > 0)
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 600) AS window_end, rank::INTEGER AS rank, word,
       n::BIGINT AS n, rise::BIGINT AS rise FROM t WHERE rank <= 10
"""


def log_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of error lines per subsystem and five minutes, from log files as they arrive."""
    cp, out = _paths(spark, "log-error-rate")
    return jobs.error_rate_job(jobs.log_files(spark, stored(base_dir, "log_lines")), cp, out)


LOG_ERROR_RATE_SQL = """
WITH l AS (SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS interval_start,
                  lower(trim(regexp_extract(line, '(?s)^[^\\t]*\\t([^:]*):', 1), ' \t\n\x0b\f\r')) AS subsystem,
                  contains(line, '\t') AND upper(trim(split_part(line, '\t', 1))) = 'ERROR' AS error
           FROM log_lines)
SELECT interval_start, subsystem, count(*)::BIGINT AS lines, count(*) FILTER (WHERE error)::BIGINT AS error_lines,
       count(*) FILTER (WHERE error) / count(*) AS error_rate FROM l GROUP BY 1, 2
"""


def heartbeat_window_total_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """All heartbeats in sliding 60 s / 1 s event-time windows, counted from the stream."""
    cp, out = _paths(spark, "heartbeat-totals")
    return jobs.window_counts_job(_messages(spark, base_dir), cp, out, by_name=False)


def window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat words in 3-second windows that end every 2 seconds, counted from the stream."""
    cp, out = _paths(spark, "window-words")
    return jobs.window_word_count_job(_messages(spark, base_dir), cp, out)


def alert_recovery(spark: SparkSession, base_dir: str, timeout_s: int = 300) -> DataFrame:
    """How long after each alert its sender beat again; null where it stayed silent."""
    cp, out = _paths(spark, "recoveries")
    return jobs.recoveries_job(_messages(spark, base_dir), _messages(spark, base_dir), cp, out, timeout_s)


ALERT_RECOVERY_SQL = """
WITH v AS (SELECT * FROM """ + batch.VALID_EVENTS_SQL + """),
h AS (SELECT DISTINCT name, evt_dt AS beat FROM v WHERE topic = 'heartbeats'),
m AS (SELECT a."partition", a."offset", a.name, a.evt_dt, CASE WHEN h.beat <= a.evt_dt + INTERVAL 5 MINUTE THEN h.beat END AS first_beat
      FROM (SELECT * FROM v WHERE topic = 'alerts') a ASOF LEFT JOIN h ON a.name = h.name AND a.evt_dt < h.beat)
SELECT *, (epoch_us(first_beat) - epoch_us(evt_dt)) / 1e6 AS recovery_seconds FROM m
"""


HOUR_MS = 3_600_000


def online_per_hour(sessions: DataFrame) -> DataFrame:
    """Peak and mean number of senders online in each hour, from their sessions.

    Sessions are cut at the hours. Within an hour, those that begin and end at the same
    millisecond are added up first, so an hour never holds more rows than it has milliseconds.
    """
    start, end = F.unix_millis("session_start"), F.unix_millis("session_end")
    hours = F.explode(F.sequence(F.floor(start / HOUR_MS), F.floor(end / HOUR_MS)))
    parts = (sessions.select(start.alias("start"), end.alias("end"), hours.alias("hour"))
             .select("hour", F.greatest("start", F.col("hour") * HOUR_MS).alias("start"), F.least("end", (F.col("hour") + 1) * HOUR_MS).alias("end")))
    # A sender is still online at the instant of its last beat, so it goes a millisecond later.
    changes = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("online_ms")),
                               F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("online_ms"))))
    instants = parts.select("hour", changes).groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("online_ms").alias("online_ms"))
    online = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peak = F.max(F.struct("online", (-F.col("at")).alias("earlier")))
    return (instants.withColumn("online", online).groupBy("hour").agg(peak.alias("peak"), F.sum("online_ms").alias("online_ms"))
            .select(F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), F.col("peak.online").alias("peak"),
                    F.timestamp_millis(-F.col("peak.earlier")).alias("peak_at"), (F.col("online_ms") / HOUR_MS).alias("mean_online")))


def online_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many senders are online at once in each hour: the peak, its first instant, and the mean."""
    beats = batch.valid_events(spark, base_dir, ("heartbeats",))
    return online_per_hour(jobs.sessions_of(jobs.beat_slices(beats)))


ONLINE_SENDERS_SQL = """
WITH s AS (SELECT epoch_ms(session_start) AS a, epoch_ms(session_end) AS b FROM (""" + HEARTBEAT_SESSIONS_SQL + """)),
h AS (SELECT h, greatest(a, h * 3600000) AS a, b FROM (SELECT *, unnest(range(a // 3600000, b // 3600000 + 1)) AS h FROM s)),
n AS (SELECT x.h, x.a, count(*) AS n FROM (SELECT DISTINCT h, a FROM h) x JOIN h y ON y.h = x.h AND x.a BETWEEN y.a AND y.b GROUP BY 1, 2),
m AS (SELECT h, sum(least(b, (h + 1) * 3600000) - a) / 3600000 AS mean_online FROM h GROUP BY h)
SELECT to_timestamp(h * 3600) AS hour_start, max(n)::BIGINT AS peak,
       to_timestamp(0) + to_milliseconds(arg_max(a, (n, -a))) AS peak_at, any_value(mean_online) AS mean_online
FROM n JOIN m USING (h) GROUP BY h
"""

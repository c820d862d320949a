"""Streaming jobs over broker messages and log files.

Each job takes a streaming DataFrame of messages (from Kafka or from Parquet files
with Kafka's columns), a checkpoint folder and an output folder, runs what is
available, and returns the job's current output table. The transforms are plain
DataFrame code, so the same logic also runs on a batch DataFrame.

Copies of one message share (topic, partition, offset). Jobs that write a row per message
keep no state: they drop copies when the table is read. Jobs that count remember which
messages they have seen, in one bit each, so a message counts once, however late it comes. Only the
event-time windows drop rows that are over an hour late, by a watermark on ``evt_dt``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberflow.functions.text import utf8, words
from emberflow.operators.aggregate import spread_panes
from emberflow.sources import broker
from emberflow.streaming.runner import BatchTaggedSink, latest_per_key, read_batches, run_available
from emberflow.streaming.state import first_seen, next_after, running_count, sliding_counts, update_state_by_key

EVENT_DELAY = "1 hour"
#: How far messages may be out of order by the broker's time, where a job relies on that.
BROKER_DELAY = "1 hour"

EVENT_SCHEMA = ("topic string, partition int, offset bigint, name string, evt_dt timestamp, "
                "evt_type string, level string")
QUARANTINE_SCHEMA = broker.MESSAGE_SCHEMA


def decoded_events(messages: DataFrame, topics: tuple[str, ...], columns: list[str]) -> DataFrame:
    """``columns`` of the valid, decoded events of ``topics``, one per message."""
    return first_seen(broker.decode(messages.where(F.col("topic").isin(*topics)))[0], columns)


def event_time_events(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """Valid events of ``topics`` with a one-hour watermark on ``evt_dt``; copies are
    dropped under that same watermark (a stream may define only one)."""
    ev = broker.decode(messages.where(F.col("topic").isin(*topics)))[0]
    return ev.withWatermark("evt_dt", EVENT_DELAY).dropDuplicatesWithinWatermark(broker.MESSAGE_ID)


def decode_job(messages: DataFrame, checkpoint: str, events_out: str, quarantine_out: str) -> DataFrame:
    """Decode heartbeat and alert payloads; valid events to ``events_out``, malformed
    messages unchanged to ``quarantine_out``; returns the event table."""
    spark = messages.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the same batch: keep it once (memory, spilling to disk) rather
        # than read, deduplicate and parse the batch a second time.
        parsed = broker.with_payload(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events, bad = broker.split_parsed(parsed, batch.columns)
            events.select("topic", "partition", "offset", "name", "evt_dt", "evt_type", "level").write.mode(
                "overwrite").parquet(f"{events_out}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine_out}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    run_available(messages.where(F.col("topic").isin("heartbeats", "alerts")), sink, checkpoint)
    return read_batches(spark, events_out, EVENT_SCHEMA).drop("batch_id").dropDuplicates(broker.MESSAGE_ID)


def quarantined(spark: SparkSession, quarantine_out: str) -> DataFrame:
    return read_batches(spark, quarantine_out, QUARANTINE_SCHEMA).drop("batch_id").dropDuplicates(broker.MESSAGE_ID)


def window_counts_job(messages: DataFrame, checkpoint: str, out: str, by_name: bool = True,
                      length_s: int = 60, slide_s: int = 1) -> DataFrame:
    """Heartbeats in sliding ``length_s`` event-time windows every ``slide_s`` seconds (per
    sender, or in total), with a one-hour event-time watermark.

    The stream's checkpointed state holds one count per (sender, slide-sized pane),
    updated in update mode and upserted by the sink; a 60 s window sliding by 1 s spans
    60 panes, so this state is 60 times smaller than one row per window and sender. The
    returned window table adds each current pane count into the windows that hold it.
    """
    spark = messages.sparkSession
    ev = event_time_events(messages, ("heartbeats",))
    keys = ["name"] if by_name else []
    pane = F.window("evt_dt", f"{slide_s} seconds").alias("p")
    counts = ev.groupBy(pane, *keys).agg(F.count(F.lit(1)).alias("beats"))
    flat = counts.select(F.col("p.start").alias("pane_start"), *keys, "beats")
    run_available(flat, BatchTaggedSink(out), checkpoint, "update")
    schema = "pane_start timestamp, " + ("name string, " if by_name else "") + "beats bigint"
    current = latest_per_key(read_batches(spark, out, schema), ["pane_start"] + keys)
    return spread_panes(current, "pane_start", keys, "beats", length_s, slide_s, "beats")


def chat_texts(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("topic") == "chat").select(*broker.MESSAGE_ID, "timestamp", utf8(F.col("value")).alias("text"))


def chat_word_stream(messages: DataFrame) -> DataFrame:
    lines = first_seen(chat_texts(messages), ["timestamp", "text"])
    return lines.select("timestamp", F.explode(words(F.col("text"))).alias("word"))


def ordered_chat_words(messages: DataFrame) -> DataFrame:
    """As :func:`chat_word_stream`, for jobs with a keyed state of their own, beside which Spark
    allows no other. Messages are remembered, and may be late, for ``BROKER_DELAY``."""
    lines = chat_texts(messages).withWatermark("timestamp", BROKER_DELAY).dropDuplicatesWithinWatermark(broker.MESSAGE_ID)
    return lines.select("timestamp", F.explode(words(F.col("text"))).alias("word"))


def window_word_count_job(messages: DataFrame, checkpoint: str, out: str, length: int = 3, slide: int = 2) -> DataFrame:
    """Word counts of the chat topic in windows of ``length`` seconds that end every ``slide`` seconds."""
    counts = ordered_chat_words(messages).select("word", F.col("timestamp").alias("time"),
                                                 F.unix_seconds("timestamp").alias("second"), F.lit(1).alias("n"))
    run_available(sliding_counts(counts, "word", length, slide), BatchTaggedSink(out), checkpoint, "update")
    current = latest_per_key(read_batches(messages.sparkSession, out, "word string, window_end bigint, n bigint"), ["word", "window_end"])
    return current.select(F.timestamp_seconds(F.col("window_end") - length).alias("window_start"),
                          F.timestamp_seconds("window_end").alias("window_end"), "word", "n")


def running_word_count_job(messages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Running word totals of the chat topic since the start, kept as checkpointed state."""
    spark = messages.sparkSession
    counts = chat_word_stream(messages).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    return latest_per_key(read_batches(spark, out, "word string, n bigint"), ["word"])


def running_word_state_job(messages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Running word totals of the chat topic kept by a user update function
    (``update_state_by_key``) instead of a built-in aggregate. Words are counted per chunk
    before they are shuffled, so a common one sends a row per chunk to its state."""
    spark = messages.sparkSession

    def counted(chunks):
        for chunk in chunks:
            yield chunk["word"].value_counts().rename_axis("word").reset_index(name="n")

    partial = ordered_chat_words(messages).select("word").mapInPandas(counted, "word string, n bigint")
    totals = update_state_by_key(partial, "word", "n", running_count, "n long", "string")
    run_available(totals, BatchTaggedSink(out), checkpoint, "update")
    return latest_per_key(read_batches(spark, out, "word string, n bigint"), ["word"])


def critical_alerts_job(messages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Stateless: valid alerts whose level is 'critical', reshaped as they arrive."""
    spark = messages.sparkSession
    ev = broker.decode(messages.where(F.col("topic") == "alerts"))[0]
    kept = ev.where(F.lower(F.trim("level")) == "critical").select(
        "partition", "offset", "name", "evt_dt", "msg",
        ((F.unix_micros("timestamp") - F.unix_micros("evt_dt")) / F.lit(1e6)).alias("delay_seconds"))
    run_available(kept, BatchTaggedSink(out), checkpoint)
    schema = "partition int, offset bigint, name string, evt_dt timestamp, msg string, delay_seconds double"
    return read_batches(spark, out, schema).drop("batch_id").dropDuplicates(["partition", "offset"])


def name_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("name").agg(F.count(F.lit(1)).alias("beats"))


def idempotent_counts_job(messages: DataFrame, checkpoint: str, out: str, attempts: int = 1) -> DataFrame:
    """Total events per sender, from counts per batch that are tagged with the batch id. Every
    batch is written ``attempts`` times, as after failures; each replaces its own output."""
    sink = BatchTaggedSink(out, name_counts)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(attempts):
            sink(kept, batch_id)
        kept.unpersist()

    run_available(decoded_events(messages, ("heartbeats",), ["name"]), write, checkpoint)
    return totals_of(messages.sparkSession, out)


def totals_of(spark: SparkSession, out: str) -> DataFrame:
    b = read_batches(spark, out, "name string, beats bigint")
    return b.groupBy("name").agg(F.sum("beats").cast("bigint").alias("beats"))


def running_name_counts_job(messages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Running heartbeat counts per sender; a restart with the same checkpoint resumes
    with its state and offsets, so no input is lost or counted twice."""
    spark = messages.sparkSession
    counts = decoded_events(messages, ("heartbeats",), ["name"]).groupBy("name").agg(F.count(F.lit(1)).alias("beats"))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    return latest_per_key(read_batches(spark, out, "name string, beats bigint"), ["name"])


def batch_sql_counts_job(messages: DataFrame, checkpoint: str, out: str, sql_of) -> DataFrame:
    """Run ``sql_of(view)`` over each micro-batch of decoded heartbeats; a one-second
    arrival interval split over two micro-batches is summed at read time."""
    spark = messages.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        # The batch is passed as a query argument: its view lives only for this query.
        return batch.sparkSession.sql(sql_of("{batch}"), batch=batch)

    run_available(decoded_events(messages, ("heartbeats",), ["timestamp", "name"]), BatchTaggedSink(out, per_batch), checkpoint)
    b = read_batches(spark, out, "batch_start timestamp, name string, events bigint")
    return b.groupBy("batch_start", "name").agg(F.sum("events").cast("bigint").alias("events"))


def publish_job(messages: DataFrame, checkpoint: str, brokers: str | None = None, out: str | None = None,
                topic: str = "heartbeats_clean") -> DataFrame | None:
    """Publish cleaned heartbeats as keyed JSON messages, to Kafka when ``brokers`` is
    given, else to a Parquet folder with the message columns."""
    events = broker.decode(messages.where(F.col("topic") == "heartbeats"))[0]
    ev = events if out else first_seen(events, ["partition", "offset", "name", "evt_ms", "evt_type"])
    value = F.to_json(F.struct(F.col("name"), F.col("evt_ms").alias("evt_dt"), F.col("evt_type")))
    msgs = ev.select("partition", "offset", F.col("name").alias("key"), value.alias("value"),
                     F.lit(topic).alias("topic"))
    if brokers:
        q = (msgs.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic").writeStream
             .format("kafka").option("kafka.bootstrap.servers", brokers).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return None
    run_available(msgs, BatchTaggedSink(out), checkpoint)
    schema = "partition int, offset bigint, key string, value string, topic string"
    return read_batches(messages.sparkSession, out, schema).drop("batch_id").dropDuplicates(["partition", "offset"])


def alert_heartbeat_job(messages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Alerts and heartbeats per sender in one-minute event-time windows; a window and
    sender is reported once it has both."""
    spark = messages.sparkSession
    ev = event_time_events(messages, ("heartbeats", "alerts"))
    counts = (ev.groupBy(F.window("evt_dt", "1 minute").alias("w"), "name")
              .agg(F.count_if(F.col("topic") == "alerts").alias("alerts"),
                   F.count_if(F.col("topic") == "heartbeats").alias("beats"))
              .select(F.col("w.start").alias("window_start"), "name", "alerts", "beats"))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    cur = latest_per_key(read_batches(spark, out, "window_start timestamp, name string, alerts bigint, beats bigint"),
                         ["window_start", "name"])
    return cur.where((F.col("alerts") > 0) & (F.col("beats") > 0))


def recoveries_job(alerts: DataFrame, heartbeats: DataFrame, checkpoint: str, out: str, timeout_s: int = 300) -> DataFrame:
    """Each alert with its sender's first heartbeat after it, within ``timeout_s`` seconds, and the
    time in between. ``alerts`` and ``heartbeats`` are two streams of messages.

    Matches are found across batches, whichever side comes first. Rows count as late by the
    broker's time, so one event dated far ahead drops no others. What is over an hour late may miss its match.
    """
    spark = alerts.sparkSession
    events, beats = (broker.decode(stream.where(F.col("topic") == topic))[0]
                     for stream, topic in ((alerts, "alerts"), (heartbeats, "heartbeats")))
    run_available(events.select("partition", "offset", "name", "evt_dt"), BatchTaggedSink(f"{out}/alerts"), f"{checkpoint}/alerts")
    sides = [side.select("name", F.col("evt_ms").alias("at"), F.lit(is_left).alias("is_left"), F.col("timestamp").alias("arrived"))
             for side, is_left in ((events, True), (beats, False))]
    matches = next_after(sides[0].union(sides[1]).withWatermark("arrived", BROKER_DELAY), "name", timeout_s * 1000, 3_600_000)
    run_available(matches, BatchTaggedSink(f"{out}/matches"), f"{checkpoint}/matches", "update")
    first = (read_batches(spark, f"{out}/matches", "name string, at bigint, next bigint").groupBy("name", F.timestamp_millis("at").alias("evt_dt"))
             .agg(F.timestamp_millis(F.min("next")).alias("first_beat")))
    kept = read_batches(spark, f"{out}/alerts", "partition int, offset bigint, name string, evt_dt timestamp")
    return (kept.drop("batch_id").dropDuplicates(["partition", "offset"]).join(first, ["name", "evt_dt"], "left")
            .select("partition", "offset", "name", "evt_dt", "first_beat",
                    ((F.unix_micros("first_beat") - F.unix_micros("evt_dt")) / F.lit(1e6)).alias("recovery_seconds")))


LOG_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


def log_files(spark: SparkSession, directory: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Log-line files (Parquet) under ``directory`` read as a stream in arrival order."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def file_word_count_job(lines: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Word counts per five-second interval of arrival time; a late file counts in the
    interval of its own arrival time, not in the batch it is read in."""
    spark = lines.sparkSession
    w = lines.select("arrived_at", F.explode(words(F.col("line"))).alias("word"))
    counts = (w.groupBy(F.window("arrived_at", "5 seconds").start.alias("batch_start"), "word")
              .agg(F.count(F.lit(1)).alias("n")))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    return latest_per_key(read_batches(spark, out, "batch_start timestamp, word string, n bigint"),
                          ["batch_start", "word"])


def line_level(line):
    """Text before the first tab, trimmed and upper-cased; null without a tab."""
    return F.when(F.instr(line, "\t") > 0, F.upper(F.trim(F.substring_index(line, "\t", 1))))


def level_counts(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("file_name", line_level(F.col("line")).alias("level")).agg(
        F.count(F.lit(1)).alias("lines"))


def backfill_job(lines: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Replay stored log files through the stream one file per batch, appending per-batch
    line counts per level; the table sums the batches."""
    spark = lines.sparkSession
    run_available(lines, BatchTaggedSink(out, level_counts), checkpoint)
    b = read_batches(spark, out, "file_name string, level string, lines bigint")
    return b.groupBy("file_name", "level").agg(F.sum("lines").cast("bigint").alias("lines"))


def socket_word_counts(spark: SparkSession, host: str, port: int, checkpoint: str, out: str) -> StreamingQuery:
    """Word counts of each three-second batch of lines from a text socket (no state). Returns the
    running query, for the caller to stop."""
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    counted = lines.select(F.explode(words(F.col("value"))).alias("word"))
    return (counted.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(BatchTaggedSink(out, lambda b, i: b.groupBy("word").agg(F.count(F.lit(1)).alias("n"))))
            .trigger(processingTime="3 seconds").start())


def chat_top_words_job(messages: DataFrame, checkpoint: str, out: str, n: int = 10) -> DataFrame:
    """Word counts per one-second broker-time batch of the chat topic, kept as windowed
    state and upserted; the n most frequent words per batch are ranked at read time
    (ties to the word that sorts later)."""
    from emberflow.operators.order import top_n_per_key
    spark = messages.sparkSession
    counts = (chat_word_stream(messages).groupBy(F.window("timestamp", "1 second").start.alias("batch_start"), "word")
              .agg(F.count(F.lit(1)).alias("n")))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    cur = latest_per_key(read_batches(spark, out, "batch_start timestamp, word string, n bigint"),
                         ["batch_start", "word"])
    top = top_n_per_key(cur, ["batch_start"], [F.col("n").desc(), F.col("word").desc()], n, "rank")
    return top.select("batch_start", F.col("rank").cast("int"), "word", "n")


SESSION_GAP_S = 300


def beat_slices(beats: DataFrame) -> DataFrame:
    """First and last event and count of each (five-minute slice, sender) in ``beats``."""
    return (beats.groupBy(F.window("evt_dt", f"{SESSION_GAP_S} seconds").start.alias("slice"), "name")
            .agg(F.min("evt_dt").alias("first"), F.max("evt_dt").alias("last"), F.count(F.lit(1)).alias("beats")))


def sessions_of(current: DataFrame) -> DataFrame:
    """Sessions put together from the slices of :func:`beat_slices`."""
    in_order = Window.partitionBy("name").orderBy("slice")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.coalesce((silence > SESSION_GAP_S * 1_000_000).cast("int"), F.lit(1))
    return (current.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
            .groupBy("name", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("beats").alias("beats"))
            .select("name", "session_start", "session_end",
                    ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)).alias("length_seconds"),
                    "beats"))


def sessions_job(messages: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Activity sessions of each heartbeat sender, ended by more than five minutes of silence.

    Events in one five-minute slice always belong to one session. So the stream's state
    holds only the first and last event and the count of each (sender, slice), and sessions
    are put together from the slices when the table is read.
    """
    spark = messages.sparkSession
    beats = event_time_events(messages, ("heartbeats",))
    slices = beat_slices(beats)
    run_available(slices, BatchTaggedSink(out), checkpoint, "update")
    current = latest_per_key(read_batches(spark, out, "slice timestamp, name string, first timestamp, last timestamp, beats bigint"),
                             ["slice", "name"])
    return sessions_of(current)


def escalations_job(messages: DataFrame, checkpoint: str, out: str, threshold: int = 1) -> DataFrame:
    """Senders with more than ``threshold`` critical alerts in ten minutes, for windows that
    begin every minute. Messages with the same value are one alert. The sink gets a window
    as soon as it passes the threshold, and again with each further alert."""
    spark = messages.sparkSession
    parsed = broker.with_payload(messages.where(F.col("topic") == "alerts")).where("valid")
    alerts = (parsed.select("value", *broker.typed_fields(F.col("_v"))).where(F.trim("level") == "critical")
              .withWatermark("evt_dt", EVENT_DELAY).dropDuplicates(["value", "evt_dt"]))
    counts = (alerts.groupBy(F.window("evt_dt", "10 minutes", "1 minute").alias("w"), "name")
              .agg(F.count(F.lit(1)).alias("alerts")).where(F.col("alerts") > threshold)
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name", "alerts"))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    schema = "window_start timestamp, window_end timestamp, name string, alerts bigint"
    return latest_per_key(read_batches(spark, out, schema), ["window_start", "window_end", "name"])


def trending_words_job(messages: DataFrame, checkpoint: str, out: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each ten-minute window whose count rose most over the ten minutes
    before. Windows begin every five minutes.

    The state counts words per five minutes. Each count goes to the two windows that hold it
    and, as a loss, to the two windows that follow those, so one grouping gives all rises.
    """
    from emberflow.operators.order import top_n_per_key
    spark = messages.sparkSession
    counts = (chat_word_stream(messages).groupBy(F.window("timestamp", "5 minutes").start.alias("pane"), "word")
              .agg(F.count(F.lit(1)).alias("n")))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    current = latest_per_key(read_batches(spark, out, "pane timestamp, word string, n bigint"), ["pane", "word"])
    effects = F.array(*[F.struct((F.col("pane") + F.expr(f"interval {5 * step} minutes")).alias("window_start"),
                                 (F.col("n") * held).alias("n"), (F.col("n") * change).alias("rise"))
                        for step, held, change in ((-1, 1, 1), (0, 1, 1), (1, 0, -1), (2, 0, -1))])
    rising = (current.select("word", F.inline(effects)).groupBy("window_start", "word")
              .agg(F.sum("n").alias("n"), F.sum("rise").alias("rise")).where("rise > 0"))
    top = top_n_per_key(rising, ["window_start"], [F.desc("rise"), F.desc("n"), F.desc("word")], k, "rank")
    return top.select("window_start", (F.col("window_start") + F.expr("interval 10 minutes")).alias("window_end"),
                      F.col("rank").cast("int"), "word", "n", "rise")


def log_subsystem(line):
    """Text between the first tab and the next colon, trimmed and lower-cased; else empty."""
    return F.lower(F.trim(F.regexp_extract(line, r"(?s)^[^\t]*\t([^:]*):", 1), F.lit(" \t\n\x0b\f\r")))


def error_rate_job(lines: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Lines and error lines per subsystem and five-minute interval of arrival."""
    spark = lines.sparkSession
    is_error = F.coalesce(line_level(F.col("line")) == "ERROR", F.lit(False))
    counts = (lines.groupBy(F.window("arrived_at", "5 minutes").start.alias("interval_start"),
                            log_subsystem(F.col("line")).alias("subsystem"))
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_error).alias("error_lines")))
    run_available(counts, BatchTaggedSink(out), checkpoint, "update")
    schema = "interval_start timestamp, subsystem string, lines bigint, error_lines bigint"
    return latest_per_key(read_batches(spark, out, schema), ["interval_start", "subsystem"]).withColumn(
        "error_rate", F.col("error_lines") / F.col("lines"))

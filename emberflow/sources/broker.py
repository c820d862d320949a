"""Broker messages: the stream source schema, Kafka and file sources, and payload decoding.

A message row has the columns of a Kafka source: ``key`` and ``value`` bytes, ``topic``,
``partition``, ``offset``, broker ``timestamp``. Rows equal in (topic, partition,
offset) are copies of one message.

Heartbeat and alert payloads are JSON objects. A payload is valid when it parses as
a JSON object whose ``name`` is a non-empty string and whose ``evt_dt`` is a JSON
integer (epoch milliseconds). JSON is parsed once into a VARIANT, which keeps the
JSON type of every field, so an ``evt_dt`` written as text or a fraction is rejected
rather than coerced; the typed fields are then read with the declared payload schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestamp_type int")
MESSAGE_ID = ["topic", "partition", "offset"]

# Declared payload schema of heartbeat and alert messages.
PAYLOAD_FIELDS = {"name": "string", "evt_dt": "bigint", "evt_type": "string", "level": "string", "msg": "string"}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def file_messages(spark: SparkSession, directory: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker messages stored as Parquet files under ``directory``, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def kafka_messages(spark: SparkSession, brokers: str, topics: list[str] | str,
                   starting_offsets: str = "earliest") -> DataFrame:
    """Messages of ``topics`` from a Kafka cluster, renamed to the stored table's columns."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", subscribe).option("startingOffsets", starting_offsets).load())
    return raw.select("key", "value", "topic", "partition", "offset", "timestamp",
                      F.col("timestampType").alias("timestamp_type"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return messages.dropDuplicates(MESSAGE_ID)


def payload(value: Column) -> Column:
    """The parsed JSON of a message; null if it is not JSON or not UTF-8."""
    return F.try_parse_json(F.try_validate_utf8(value.cast("string")))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_valid_payload(v: Column) -> Column:
    """JSON object with a non-empty string ``name`` and an integer ``evt_dt``."""
    return (F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
            & F.coalesce(_type_of(v, "$.name") == "STRING", F.lit(False))
            & F.coalesce(F.try_variant_get(v, "$.name", "string") != "", F.lit(False))
            & F.coalesce(_type_of(v, "$.evt_dt").isin(*_INTEGER_TYPES), F.lit(False)))


def with_payload(messages: DataFrame) -> DataFrame:
    """Messages with ``_v`` (parsed payload) and ``valid``.

    The payload is exploded from a list of one: filters on it then stay behind the parsing,
    where they would otherwise repeat it."""
    parsed = messages.select("*", F.explode(F.array(payload(F.col("value")))).alias("_v"))
    return parsed.withColumn("valid", is_valid_payload(F.col("_v")))


def typed_fields(v: Column) -> list[Column]:
    """The declared payload fields, normalised: name as given, evt_dt as a millisecond
    timestamp, evt_type trimmed and lower-cased, level lower-cased, msg as given."""
    get = {k: F.try_variant_get(v, f"$.{k}", t) for k, t in PAYLOAD_FIELDS.items()}
    return [get["name"].alias("name"), F.timestamp_millis(get["evt_dt"]).alias("evt_dt"),
            F.lower(F.trim(get["evt_type"])).alias("evt_type"), F.lower(get["level"]).alias("level"),
            get["msg"].alias("msg"), get["evt_dt"].alias("evt_ms")]


def decode(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (events, quarantine). Events carry the message identity and
    broker timestamp beside the typed fields; quarantine keeps invalid rows unchanged."""
    return split_parsed(with_payload(messages), messages.columns)


def split_parsed(parsed: DataFrame, message_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) of messages already carrying ``_v`` and ``valid``."""
    events = parsed.where("valid").select("topic", "partition", "offset", "key", "timestamp",
                                          *typed_fields(F.col("_v")))
    quarantine = parsed.where(~F.col("valid")).select(*message_columns)
    return events, quarantine


def heartbeat_topics(messages: DataFrame, topics: tuple[str, ...] = ("heartbeats", "alerts")) -> DataFrame:
    return messages.where(F.col("topic").isin(*topics))

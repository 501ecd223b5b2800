"""Streaming jobs over the ``iot_data`` topic.

The landing stream decodes every message into one reading and appends it
to ``root/iot_data/`` (JSON Lines) or ``root/iot_data_parquet/`` (Parquet),
partitioned by ``dt``, the UTC day of the message's arrival.  Taking the day
from the data rather than from the clock at start keeps one stable sink and
checkpoint across restarts on later days, and replays land in the same
place.  Progress lives in ``root/checkpoints/<format>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.days import parse_day, stamp_day, utc_day
from landfall.functions.decode import expand_struct, flatten_location, parse_json, text_of
from landfall.operators.changes import VersionedTable
from landfall.plans.readings import LATEST_COLUMNS, TOPIC, decode, latest_per_device
from landfall.schemas import FLAT_READING_COLUMNS, READING
from landfall.session import work_dir
from landfall.sinks.topic import stream_to_topic
from landfall.sources.topic import TopicSource, read_topic_stream
from landfall.streaming.sinks import stream_to_files, stream_to_json, stream_to_parquet
from landfall.streaming.stateful import (drop_retries, hourly_counts_stream, payload_quality_stream,
                                         upsert_latest)

SINKS = {"json": "iot_data", "parquet": "iot_data_parquet"}
# A new struct: StructType.add would modify READING itself.
LANDED_SCHEMA = T.StructType(READING.fields + [T.StructField("dt", T.StringType())])
ROUTED_SCHEMA = ("partition int, offset bigint, arrival timestamp, device_id int, temperature double, "
                 "humidity double, timestamp string, lat double, lon double")
LATEST_SCHEMA = ("device_id int, last_seen timestamp, partition int, offset bigint, temperature double, "
                 "humidity double, timestamp string, lat double, lon double")
HOURLY_SCHEMA = "device_id int, window_start timestamp, window_end timestamp, readings bigint, avg_temperature double"
QUALITY_SCHEMA = ("day date, messages bigint, empty_payloads bigint, undecodable bigint, partial bigint, "
                  "complete bigint")


def topic_stream_source(data_dir: str) -> TopicSource:
    """The archived topic in ``data_dir`` followed as a stream of files."""
    return TopicSource(TOPIC, path=data_dir.rstrip("/"), glob="iot_messages.parquet")


def decoded_stream(spark: SparkSession, source: TopicSource, starting: str = "latest",
                   max_per_trigger: int | None = None, keep_value: bool = False,
                   min_partitions: int | None = None) -> DataFrame:
    """Stream of decoded messages (envelope columns, reading fields, ``dt``)."""
    s = read_topic_stream(spark, source, starting=starting, fail_on_data_loss=False,
                          max_per_trigger=max_per_trigger, min_partitions=min_partitions)
    return stamp_day(decode(s, keep_value=keep_value), "arrival")


def _nested(df: DataFrame) -> DataFrame:
    loc = F.when(F.col("lat").isNotNull() | F.col("lon").isNotNull(), F.struct("lat", "lon"))
    return df.select("device_id", "temperature", "humidity", "timestamp", loc.alias("location"), "dt")


def land_topic_stream(spark: SparkSession, source: TopicSource, root: str, format: str = "json",
                      trigger: str | None = None, max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the landing stream into ``root``; returns the running query.

    ``format`` is ``"json"`` (default trigger) or ``"parquet"`` (30-second
    trigger unless given).  Two sinks on one topic are two independent
    queries with their own checkpoints.
    """
    root = root.rstrip("/")
    readings = _nested(decoded_stream(spark, source, max_per_trigger=max_per_trigger))
    path, checkpoint = f"{root}/{SINKS[format]}", f"{root}/checkpoints/{format}"
    if format == "json":
        return stream_to_json(readings, path, checkpoint, ("dt",), trigger)
    return stream_to_parquet(readings, path, checkpoint, ("dt",), trigger or "30 seconds")


def read_landed(spark: SparkSession, root: str, format: str = "json") -> DataFrame:
    """The landed readings read back through the sink's commit log, location flattened."""
    path = f"{root.rstrip('/')}/{SINKS[format]}"
    reader = spark.read.schema(LANDED_SCHEMA)
    df = reader.json(path) if format == "json" else reader.parquet(path)
    return flatten_location(df).select(*FLAT_READING_COLUMNS)


def _run_until_idle(q: StreamingQuery) -> None:
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def land_topic_stream_json(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the JSON landing stream over everything delivered, stop it, and read the sink."""
    root = root or work_dir(spark, "land_topic_stream_json")
    _run_until_idle(land_topic_stream(spark, topic_stream_source(data_dir), root, "json"))
    return read_landed(spark, root, "json")


def land_topic_stream_parquet(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the Parquet landing stream (30-second trigger) over everything delivered, then read it."""
    root = root or work_dir(spark, "land_topic_stream_parquet")
    _run_until_idle(land_topic_stream(spark, topic_stream_source(data_dir), root, "parquet"))
    return read_landed(spark, root, "parquet")


def drain_topic_stream_once(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Process what the topic holds at start, end by itself, and read the sink."""
    root = root or work_dir(spark, "drain_topic_stream_once")
    land_topic_stream(spark, topic_stream_source(data_dir), root, "json", trigger="availableNow") \
        .awaitTermination()
    return read_landed(spark, root, "json")


# ---------------------------------------------------------------- stateful streams

#: Messages of a Kafka backlog that one micro-batch of the retry filter takes.
RETRY_BATCH = 1_000_000


def stream_dedup_messages(spark: SparkSession, data_dir: str, root: str | None = None,
                          source: TopicSource | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic without producer retries (same bytes, same partition, within 10 minutes).

    A task holds one group's messages of a micro-batch in memory, so a Kafka backlog is read in
    batches of at most ``max_per_trigger`` messages.  Archived files have no limit unless it is
    given (in files), as only those delivered in offset order may be split over batches.
    """
    root = (root or work_dir(spark, "stream_dedup_messages")).rstrip("/")
    source = source or topic_stream_source(data_dir)
    most = max_per_trigger or (RETRY_BATCH if source.is_kafka else None)
    msgs = read_topic_stream(spark, source, max_per_trigger=most)
    kept = drop_retries(msgs)
    _run_until_idle(stream_to_files(kept, "parquet", f"{root}/messages", f"{root}/checkpoints/dedup"))
    back = spark.read.schema(kept.schema).parquet(f"{root}/messages")
    return back.select("partition", "offset", text_of("value").alias("value_text"))


def start_hourly_counts(spark: SparkSession, source: TopicSource, root: str,
                        lateness: str = "10 minutes") -> StreamingQuery:
    """Start the late-tolerant hourly counts stream into ``root/hourly_counts``."""
    root = root.rstrip("/")
    counts = hourly_counts_stream(decoded_stream(spark, source), lateness)
    return stream_to_files(counts, "parquet", f"{root}/hourly_counts", f"{root}/checkpoints/hourly")


def start_payload_quality(spark: SparkSession, source: TopicSource, root: str,
                          lateness: str = "10 minutes") -> StreamingQuery:
    """Start the stream counting payload quality per UTC arrival day into ``root/payload_quality``.

    Each day is emitted once, after the watermark passes its end; messages
    more than ``lateness`` behind the newest arrival may be left out.
    """
    root = root.rstrip("/")
    counts = payload_quality_stream(decoded_stream(spark, source, keep_value=True), lateness)
    return stream_to_files(counts, "parquet", f"{root}/payload_quality", f"{root}/checkpoints/quality")


def start_latest_upsert(spark: SparkSession, source: TopicSource, root: str) -> StreamingQuery:
    """Start the stream that upserts each micro-batch into ``root/device_state``."""
    root = root.rstrip("/")
    table = VersionedTable(spark, f"{root}/device_state")
    newer = (F.struct("n_last_seen", "n_partition", "n_offset")
             > F.struct("o_last_seen", "o_partition", "o_offset"))
    readings = decoded_stream(spark, source).where(F.col("device_id").isNotNull())
    merge = upsert_latest(table, "device_id", lambda b: latest_per_device(b).select(*LATEST_COLUMNS), newer)
    return (readings.writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{root}/checkpoints/device_state").start())


def stream_device_latest_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the device current-state table from the stream; return the table afterwards."""
    root = (root or work_dir(spark, "stream_device_latest_upsert")).rstrip("/")
    _run_until_idle(start_latest_upsert(spark, topic_stream_source(data_dir), root))
    state = VersionedTable(spark, f"{root}/device_state").read()
    if state is None:  # no batch carried a reading yet
        return spark.createDataFrame([], LATEST_SCHEMA)
    return state.select(*LATEST_COLUMNS)


def start_late_routing(spark: SparkSession, source: TopicSource, root: str) -> list[StreamingQuery]:
    """Two queries on one stream: late readings to ``root/late``, the rest to ``root/main``.

    A message is late when its payload day is a valid date before its UTC
    arrival day.  Each sink has its own checkpoint.
    """
    root = root.rstrip("/")
    d = decoded_stream(spark, source)
    late = F.coalesce(parse_day("timestamp") < utc_day("arrival"), F.lit(False))
    cols = ["partition", "offset", "arrival", *FLAT_READING_COLUMNS]
    return [stream_to_files(d.where(cond).select(*cols), "parquet", f"{root}/{name}",
                            f"{root}/checkpoints/{name}")
            for name, cond in (("main", ~late), ("late", late))]


def stream_late_reading_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Route late readings to their own sink; return both sinks read back with the sink name."""
    root = (root or work_dir(spark, "stream_late_reading_quarantine")).rstrip("/")
    for q in start_late_routing(spark, topic_stream_source(data_dir), root):
        _run_until_idle(q)
    # An explicit schema keeps a sink that received no rows readable.
    parts = [spark.read.schema(ROUTED_SCHEMA).parquet(f"{root}/{name}")
             .select("partition", "offset", "device_id", F.lit(name).alias("sink"))
             for name in ("main", "late")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- publishing

def start_publishing(spark: SparkSession, source: TopicSource, root: str, servers: str | None = None) -> StreamingQuery:
    """Publish every reading of a stream as it arrives, as a keyless JSON record for ``iot_data``.

    Records go to Kafka at ``servers``, else to the file spool ``root/records``.  Progress lives in
    ``root/checkpoints/publish``.
    """
    root = root.rstrip("/")
    sent = _nested(decoded_stream(spark, source, "earliest").where(F.col("device_id").isNotNull())).drop("dt")
    return stream_to_topic(sent, TOPIC, f"{root}/checkpoints/publish", servers, None if servers else f"{root}/records")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The records of a file spool, with their values parsed back into readings."""
    records = spark.read.schema("key binary, value string, topic string").parquet(f"{root.rstrip('/')}/records")
    sent = ["key", "topic"]
    return flatten_location(expand_struct(parse_json(records, READING, "value", keep=sent), keep=sent))


def stream_publish_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the archived topic's readings as a stream; return the records, parsed back."""
    root = root or work_dir(spark, "stream_publish_readings")
    _run_until_idle(start_publishing(spark, topic_stream_source(data_dir), root))
    return read_published(spark, root)

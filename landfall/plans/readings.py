"""Sensor readings from the ``iot_data`` topic: decoding, quality and statistics.

Readings are decoded from the message envelope in one projection; the
envelope's ``timestamp`` (arrival time) is kept as ``arrival``.  Unless
stated otherwise a *reading* is a decoded message with a non-null
``device_id``; repeated messages count each time.  Aggregates over
temperature and humidity skip nulls and NaN.

Per-device statistics are partial aggregations, so a device sending a large
share of the messages is combined map-side.  Joins back to the readings use
per-device tables whose size is measured at runtime by adaptive execution,
which broadcasts them only when small and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from landfall.functions.days import parse_day, utc_day, utc_day_text
from landfall.functions.decode import decode_readings, flatten_location, text_of
from landfall.operators.quality import first_failure
from landfall.operators.ranking import top_k_per_group
from landfall.operators.sampling import stratified_sample
from landfall.operators.sequences import silence_gaps, sessions, sliding_sums
from landfall.schemas import FLAT_READING_COLUMNS, READING
from landfall.session import work_dir
from landfall.sinks.json_array import read_json_array, write_json_array
from landfall.sinks.snapshots import write_day, write_days
from landfall.sinks.topic import write_topic
from landfall.sources.topic import TopicSource, read_topic

TOPIC = "iot_data"
ENVELOPE_KEEP = ["topic", "partition", "offset", "arrival"]


def topic_table(data_dir: str) -> TopicSource:
    """The archived ``iot_data`` topic in ``data_dir``."""
    return TopicSource(TOPIC, path=f"{data_dir.rstrip('/')}/iot_messages.parquet")


def messages(spark: SparkSession, data_dir: str, ranges: dict | None = None,
             decoding: bool = True) -> DataFrame:
    """The topic's messages.  The archive is one file, so they are dealt over all cores before decoding."""
    return read_topic(spark, topic_table(data_dir), ranges,
                      min_partitions=spark.sparkContext.defaultParallelism if decoding else None)


def decode(msgs: DataFrame, corrupt_column: str | None = None, keep_value: bool = False) -> DataFrame:
    """Envelope + decoded reading: ``topic, partition, offset, arrival, [value,] device_id, ... lat, lon``."""
    keep = ENVELOPE_KEEP + (["value"] if keep_value else [])
    renamed = msgs.withColumnRenamed("timestamp", "arrival")
    return flatten_location(decode_readings(renamed, READING, keep=keep, corrupt_column=corrupt_column))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with a device id."""
    return decode(messages(spark, data_dir)).where(F.col("device_id").isNotNull())


def clean(c: str) -> Column:
    """The value, with NaN turned into null so aggregates skip it."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


# ---------------------------------------------------------------- decoding

def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payload as UTF-8 text with its partition and offset."""
    return messages(spark, data_dir, decoding=False).select(
        "partition", "offset", text_of("value").alias("value_text"))


def decode_topic_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed reading per message, none dropped."""
    return decode(messages(spark, data_dir)).select("partition", "offset", *FLAT_READING_COLUMNS)


def decode_with_corrupt_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings plus ``corrupt``: the raw text of each malformed payload."""
    return (decode(messages(spark, data_dir), corrupt_column="corrupt")
            .select("partition", "offset", *FLAT_READING_COLUMNS, "corrupt"))


def stamp_reading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival day as ``yyyyMMdd`` (UTC) beside the payload's own day text."""
    return decode(messages(spark, data_dir)).select(
        "partition", "offset", utc_day_text("arrival").alias("dt"), F.col("timestamp").alias("payload_day"))


# ---------------------------------------------------------------- quality

def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload day is a valid date before their UTC arrival day."""
    d = decode(messages(spark, data_dir)).select(
        "partition", "offset", "device_id", parse_day("timestamp").alias("reading_day"),
        utc_day("arrival").alias("arrival_day"))
    return (d.where(F.col("reading_day") < F.col("arrival_day"))
            .withColumn("days_late", F.datediff("arrival_day", "reading_day")))


def topic_partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets, time range, empty payloads."""
    m = messages(spark, data_dir, decoding=False)
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return (m.groupBy("topic", "partition")
            .agg(F.count("*").alias("messages"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"), F.count_if(empty).alias("empty_values"))
            .withColumn("missing_offsets",
                        F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
            .select("topic", "partition", "messages", "min_offset", "max_offset", "missing_offsets",
                    "first_ts", "last_ts", "empty_values"))


def payload_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: empty, undecodable, partly and fully decoded payloads."""
    d = decode(messages(spark, data_dir), keep_value=True)
    nulls = sum((F.col(c).isNull().cast("int") for c in FLAT_READING_COLUMNS), F.lit(0))
    empty = F.col("value").isNull() | (F.length("value") == 0)
    return (d.withColumn("day", utc_day("arrival")).withColumn("_nulls", nulls)
            .groupBy("day")
            .agg(F.count("*").alias("messages"),
                 F.count_if(empty).alias("empty_payloads"),
                 F.count_if(~empty & (F.col("_nulls") == 6)).alias("undecodable"),
                 F.count_if(~empty & (F.col("_nulls") > 0) & (F.col("_nulls") < 6)).alias("partial"),
                 F.count_if(~empty & (F.col("_nulls") == 0)).alias("complete")))


def validate_reading_ranges(spark: SparkSession, data_dir: str, temperature=(20.0, 30.0),
                            humidity=(50.0, 80.0)) -> DataFrame:
    """Readings with a value outside the sensors' ranges or an invalid day."""
    r = readings(spark, data_dir)

    def out_of(c: str, lo: float, hi: float) -> Column:
        return F.coalesce(F.isnan(F.col(c)) | (F.col(c) < lo) | (F.col(c) > hi), F.lit(False))

    lat_out = F.coalesce(F.isnan("lat") | (F.col("lat") < -90) | (F.col("lat") > 90), F.lit(False))
    lon_out = F.coalesce(F.isnan("lon") | (F.col("lon") < -180) | (F.col("lon") > 180), F.lit(False))
    flagged = r.select(
        "partition", "offset", "device_id",
        out_of("temperature", *temperature).alias("temperature_out"),
        out_of("humidity", *humidity).alias("humidity_out"),
        (lat_out | lon_out).alias("location_out"),
        parse_day("timestamp").isNull().alias("day_invalid"))
    return flagged.where("temperature_out OR humidity_out OR location_out OR day_invalid")


def message_reasons(msgs: DataFrame) -> DataFrame:
    """Decoded messages with ``reason``: 'empty', 'malformed', 'no_device' or null (good)."""
    d = decode(msgs, corrupt_column="_corrupt", keep_value=True)
    empty = F.col("value").isNull() | (F.length("value") == 0)
    reason = first_failure([("empty", empty), ("malformed", F.col("_corrupt").isNotNull()),
                            ("no_device", F.col("device_id").isNull())])
    return d.withColumn("reason", reason)


def quarantine_bad_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land good readings and quarantine bad messages with a reason; return the quarantine.

    Both outputs come from one decode; the decoded messages are written once
    (partitioned by outcome) so the input is read and parsed a single time.
    """
    root = root or work_dir(spark, "quarantine_bad_messages")
    tagged = message_reasons(messages(spark, data_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "readings").otherwise("quarantine"))
    # Raw text is kept only where it is needed: on quarantined messages.
    out = tagged.select("outcome", "partition", "offset", "arrival", *FLAT_READING_COLUMNS,
                        F.when(F.col("reason").isNotNull(), text_of("value")).alias("value_text"), "reason")
    out.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/landed")
    back = spark.read.schema(out.schema).parquet(f"{root}/landed")
    return (back.where(F.col("outcome") == "quarantine")
            .select("partition", "offset", "value_text", "reason"))


def dedup_repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop producer retries: of byte-identical values in one partition keep the lowest offset.

    One partially aggregated group-by over (topic, partition, value); messages
    with a null value are always kept.
    """
    m = messages(spark, data_dir, decoding=False)
    firsts = (m.where(F.col("value").isNotNull()).groupBy("topic", "partition", "value")
              .agg(F.min("offset").alias("offset")))
    nulls = m.where(F.col("value").isNull()).select("topic", "partition", "value", "offset")
    return firsts.unionByName(nulls).select("partition", "offset", text_of("value").alias("value_text"))


def topic_partition_balance_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day and topic partition: messages and their share of the day, to watch balance."""
    m = messages(spark, data_dir, decoding=False)
    per = m.groupBy(utc_day("timestamp").alias("day"), "topic", "partition").agg(F.count("*").alias("messages"))
    totals = per.groupBy("day").agg(F.sum("messages").alias("_day_total"))
    # One row per day on the right: a small table, broadcast when adaptive execution finds it small.
    return (per.join(totals, "day")
            .select("day", "topic", "partition", "messages",
                    (F.col("messages") / F.col("_day_total")).alias("share")))


def retry_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: messages, producer retries (repeats of an earlier message's bytes in the
    same partition, as in :func:`dedup_repeated_messages`) and their share.

    Payloads are replaced by their hash before anything is shuffled.  Messages
    are counted per offset first and then per (partition, hash, day), so a
    value repeated very often is spread over many tasks, and only its days
    are compared to find where it came first.
    """
    m = messages(spark, data_dir, decoding=False)
    value = ["topic", "partition", "_hash"]
    per_offset = (m.select("topic", "partition", "offset", F.sha2("value", 256).alias("_hash"),
                           utc_day("timestamp").alias("day"))
                  .groupBy(*value, "day", "offset").agg(F.count("*").alias("_n")))
    per_day = per_offset.groupBy(*value, "day").agg(
        F.sum("_n").alias("_n"), F.min("offset").alias("_offset"), F.min_by("_n", "offset").alias("_at_offset"))
    first = F.min("_offset").over(Window.partitionBy(*value))
    originals = F.when(F.col("_offset") == F.col("_first"), F.col("_at_offset")).otherwise(0)
    retries = F.when(F.col("_hash").isNull(), 0).otherwise(F.col("_n") - originals)
    return (per_day.withColumn("_first", first).groupBy("day")
            .agg(F.sum("_n").alias("messages"), F.sum(retries).alias("retries"))
            .withColumn("retry_share", F.col("retries") / F.col("messages")))


def backfill_offset_window(spark: SparkSession, data_dir: str, ranges: dict | None = None) -> DataFrame:
    """Decode exactly the messages with ``start <= offset < end`` in the named partitions."""
    return decode(messages(spark, data_dir, ranges or {})).select(
        "partition", "offset", *FLAT_READING_COLUMNS)


# ---------------------------------------------------------------- per device

def device_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and payload day: readings and temperature/humidity summaries."""
    r = readings(spark, data_dir).withColumn("day", parse_day("timestamp")).where(F.col("day").isNotNull())
    return (r.groupBy("device_id", "day")
            .agg(F.count("*").alias("readings"), F.avg(clean("temperature")).alias("avg_temperature"),
                 F.min(clean("temperature")).alias("min_temperature"),
                 F.max(clean("temperature")).alias("max_temperature"),
                 F.avg(clean("humidity")).alias("avg_humidity")))


def device_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC hour of arrival: readings and mean temperature."""
    return hourly_counts(readings(spark, data_dir))


def hourly_counts(r: DataFrame) -> DataFrame:
    return (r.groupBy("device_id", F.window("arrival", "1 hour").alias("w"))
            .agg(F.count("*").alias("readings"), F.avg(clean("temperature")).alias("avg_temperature"))
            .select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temperature"))


def device_sliding_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, one-hour windows sliding every 15 minutes: readings and means."""
    r = readings(spark, data_dir)
    s = sliding_sums(r, "device_id", "arrival", 3600, 900, {
        "readings": F.lit(1).cast("long"),
        "t_sum": clean("temperature"), "t_n": clean("temperature").isNotNull().cast("long"),
        "h_sum": clean("humidity"), "h_n": clean("humidity").isNotNull().cast("long")})
    return s.select("device_id", "window_start", "window_end", "readings",
                    (F.col("t_sum") / F.when(F.col("t_n") > 0, F.col("t_n"))).alias("avg_temperature"),
                    (F.col("h_sum") / F.when(F.col("h_n") > 0, F.col("h_n"))).alias("avg_humidity"))


def device_session_windows(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Activity sessions per device, split by 30 minutes or more of silence."""
    return sessions(readings(spark, data_dir), "device_id", "arrival", gap_s).withColumnRenamed(
        "events", "readings")


def device_silence_gaps(spark: SparkSession, data_dir: str, min_gap_s: int = 6 * 3600) -> DataFrame:
    """Silences longer than six hours between consecutive readings of a device."""
    return silence_gaps(readings(spark, data_dir), "device_id", "arrival", min_gap_s)


LATEST_COLUMNS = ["device_id", "last_seen", "partition", "offset", "temperature", "humidity",
                  "timestamp", "lat", "lon"]


def latest_per_device(r: DataFrame) -> DataFrame:
    """Each device's reading with the greatest (arrival, partition, offset), fields as they are."""
    latest = F.max(F.struct(F.col("arrival").alias("last_seen"), "partition", "offset", "temperature",
                            "humidity", "timestamp", "lat", "lon")).alias("r")
    return r.groupBy("device_id").agg(latest).select("device_id", "r.*")


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table: the latest reading of every device."""
    return latest_per_device(readings(spark, data_dir))


def temperature_spike_readings(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their device's mean."""
    r = readings(spark, data_dir).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    stats = (r.groupBy("device_id")
             .agg(F.count("*").alias("_n"), F.avg("temperature").alias("device_mean"),
                  F.stddev_pop("temperature").alias("device_stddev"))
             .where((F.col("_n") >= 2) & (F.col("device_stddev") > 0)).drop("_n"))
    j = r.join(stats, "device_id")
    dev = F.col("temperature") - F.col("device_mean")
    return (j.where(F.abs(dev) > k * F.col("device_stddev"))
            .select("partition", "offset", "device_id", "temperature", "device_mean", "device_stddev",
                    (dev / F.col("device_stddev")).alias("z")))


def device_temp_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of temperature and humidity per device."""
    r = readings(spark, data_dir)
    pair = clean("temperature").isNotNull() & clean("humidity").isNotNull()
    t = F.when(pair, F.col("temperature"))
    h = F.when(pair, F.col("humidity"))
    agg = r.groupBy("device_id").agg(F.count_if(pair).alias("pairs"), F.corr(t, h).alias("_c"),
                                     F.var_pop(t).alias("_vt"), F.var_pop(h).alias("_vh"))
    ok = (F.col("pairs") >= 2) & (F.col("_vt") > 0) & (F.col("_vh") > 0)
    return agg.select("device_id", "pairs", F.when(ok, F.col("_c")).alias("correlation"))


def device_temperature_trend(spark: SparkSession, data_dir: str,
                             origin: str = "2026-03-01 00:00:00") -> DataFrame:
    """Least-squares temperature trend per device, in degrees per day since ``origin`` (UTC)."""
    r = readings(spark, data_dir).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    origin_us = F.unix_micros(F.to_timestamp(F.lit(origin + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    t = (F.unix_micros("arrival") - origin_us) / 86_400_000_000
    agg = r.withColumn("_t", t).groupBy("device_id").agg(
        F.count("*").alias("points"), F.regr_slope("temperature", "_t").alias("_s"),
        F.regr_intercept("temperature", "_t").alias("_i"), F.var_pop("_t").alias("_v"))
    ok = (F.col("points") >= 2) & (F.col("_v") > 0)
    return agg.select("device_id", "points", F.when(ok, F.col("_s")).alias("slope_per_day"),
                      F.when(ok, F.col("_i")).alias("intercept"))


# ---------------------------------------------------------------- per day / place

def device_offline_alerts(spark: SparkSession, data_dir: str, threshold_hours: float = 6.0) -> DataFrame:
    """Per UTC arrival day, devices whose last reading is over ``threshold_hours`` old at the day's end.

    Each device is followed from the day of its first reading to the last
    day of the topic.  Readings are first reduced to the last arrival per
    (device, day); each such row then stands for its own day and the silent
    days up to the device's next one (their number is the retention, not the
    data size).  Returns ``day, device_id, last_seen, silent_hours``.
    """
    per_day = readings(spark, data_dir).groupBy("device_id", utc_day("arrival").alias("_seen")).agg(
        F.max("arrival").alias("last_seen"))
    last_day = per_day.select(F.max("_seen")).scalar()
    following = F.lead("_seen").over(Window.partitionBy("device_id").orderBy("_seen"))
    until = F.coalesce(F.date_sub(following, 1), last_day)
    end_of_day = (F.unix_date("day").cast("long") + 1) * 86_400_000_000
    return (per_day.withColumn("_until", until)
            .select("device_id", "last_seen", F.explode(F.sequence("_seen", "_until")).alias("day"))
            .withColumn("silent_hours", (end_of_day - F.unix_micros("last_seen")) / 3_600_000_000)
            .where(F.col("silent_hours") > threshold_hours)
            .select("day", "device_id", "last_seen", "silent_hours"))


def device_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC arrival day: hours with at least one reading, and that share of the day.

    Readings are first reduced to (device, hour) with partial aggregation, so
    the day-level count runs over at most 24 rows per device and day.
    """
    r = readings(spark, data_dir)
    hours = r.groupBy("device_id", utc_day("arrival").alias("day"),
                      F.floor(F.unix_micros("arrival") / 3_600_000_000).alias("_h")).agg(F.count("*").alias("_n"))
    return (hours.groupBy("device_id", "day")
            .agg(F.count("*").alias("active_hours"), F.sum("_n").alias("readings"))
            .withColumn("uptime", F.col("active_hours") / 24.0))


def per_day_device_counts(r: DataFrame) -> DataFrame:
    return r.groupBy(utc_day("arrival").alias("day"), "device_id").agg(F.count("*").alias("readings"))


def top_devices_per_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per UTC arrival day, the ``n`` devices with most readings (ties by smaller id).

    A two-stage top-k (:func:`landfall.operators.ranking.top_k_per_group`)
    keeps a day with very many devices from being ranked in one task.
    """
    counts = per_day_device_counts(readings(spark, data_dir)).where(F.col("device_id").isNotNull())
    top = top_k_per_group(counts, "day", [F.desc("readings"), F.asc("device_id")], n, key="device_id")
    return top.select("day", "rank", "device_id", "readings")


def hot_device_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day, the busiest device and its share of all messages."""
    d = decode(messages(spark, data_dir))
    counts = per_day_device_counts(d)
    top = F.max(F.when(F.col("device_id").isNotNull(),
                       F.struct("readings", (-F.col("device_id").cast("long")).alias("neg_id"))))
    per_day = counts.groupBy("day").agg(F.sum("readings").alias("messages"), top.alias("t"))
    return per_day.select("day", "messages", (-F.col("t.neg_id")).cast("int").alias("top_device_id"),
                          F.col("t.readings").alias("top_device_messages"),
                          (F.col("t.readings") / F.col("messages")).alias("top_share"))


def reading_geo_grid_counts(spark: SparkSession, data_dir: str, cell: int = 10) -> DataFrame:
    """Readings and distinct devices per ``cell``-degree latitude/longitude cell."""
    r = readings(spark, data_dir).where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
        & ~F.isnan("lat") & ~F.isnan("lon"))
    cell_lat = F.least(F.floor(F.col("lat") / cell) * cell, F.lit(90 - cell)).cast("int")
    cell_lon = F.least(F.floor(F.col("lon") / cell) * cell, F.lit(180 - cell)).cast("int")
    return (r.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
            .agg(F.count("*").alias("readings"), F.countDistinct("device_id").alias("devices")))


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_devices_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Messages and a HyperLogLog++ estimate of distinct devices per UTC arrival day."""
    d = decode(messages(spark, data_dir))
    return (d.groupBy(utc_day("arrival").alias("day"))
            .agg(F.count("*").alias("messages"),
                 F.approx_count_distinct("device_id", rsd).alias("approx_devices")))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile temperature per device (rank error 1/accuracy)."""
    r = readings(spark, data_dir).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    q = r.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("device_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_heavy_hitter_devices(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all readings, with their counts.

    Counts come from a partially aggregated group-by, so they are exact;
    the total is a scalar subquery over the same per-device counts.
    """
    r = readings(spark, data_dir)
    counts = r.groupBy("device_id").agg(F.count("*").alias("est_readings"))
    total = counts.select(F.sum("est_readings")).scalar()
    return counts.where(F.col("est_readings") >= total * F.lit(share)).select("device_id", "est_readings")


def sample_readings_per_device(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` random readings of each device with ``n`` readings."""
    r = readings(spark, data_dir).select("topic", "partition", "offset", "device_id")
    return stratified_sample(r, "device_id", fraction, seed, ["topic", "partition", "offset"]).select(
        "partition", "offset", "device_id")


# ---------------------------------------------------------------- landing

def land_readings_by_day(spark: SparkSession, data_dir: str, root: str | None = None,
                         day: str | None = None) -> DataFrame:
    """Land decoded readings under ``root/readings/dt=<yyyyMMdd>/`` by UTC arrival day.

    With ``day`` only that day is written (its directory replaced even when
    empty); without, every day present is written in one pass, days between
    them that no longer have messages are emptied, and all others stay.  Returns the dataset read back with ``dt`` as text.
    """
    root = root or work_dir(spark, "land_readings_by_day")
    d = decode(messages(spark, data_dir)).withColumn("dt", utc_day_text("arrival"))
    cols = ["dt", "partition", "offset", *FLAT_READING_COLUMNS]
    if day:
        write_day(d.where(F.col("dt") == day).select(*cols), root, "readings", day)
    else:
        arrivals = messages(spark, data_dir, decoding=False).select(utc_day_text("timestamp").alias("dt"))
        days = [r["dt"] for r in arrivals.where(F.col("dt").isNotNull()).distinct().collect()]  # one row a day
        write_days(d.select(*cols), root, "readings", days=days)
    schema = ("partition int, offset bigint, device_id int, temperature double, humidity double, "
              "timestamp string, lat double, lon double, dt string")
    return spark.read.schema(schema).parquet(f"{root}/readings").select(*cols)


def _array_rows(spark: SparkSession, path: str) -> DataFrame:
    return flatten_location(read_json_array(spark, path, READING))


def backfill_topic(spark: SparkSession, source: TopicSource, root: str, day: str,
                   shards: int | str | None = None, min_partitions: int | None = None) -> str:
    """Decode every retained message of ``source`` and land the readings as JSON arrays.

    ``shards=None`` writes the single document ``root/iot_data/<day>.json``,
    replacing it; a shard count (or ``"auto"``, one per input split) spreads
    the readings over that many arrays in ``root/iot_data/<day>/``.  Each run covers the whole topic, so days
    are cumulative.  Returns the written path.
    """
    d = decode(read_topic(spark, source, min_partitions=min_partitions)).select(
        "partition", "offset", *[c for c in READING.fieldNames() if c != "location"],
        F.when(F.col("lat").isNotNull() | F.col("lon").isNotNull(), F.struct("lat", "lon")).alias("location"))
    write_json_array(d, root, "iot_data", day, shards=shards, order_by=("partition", "offset"))
    return f"{root}/iot_data/{day}.json" if shards is None else f"{root}/iot_data/{day}"


def backfill_topic_json_array(spark: SparkSession, data_dir: str, root: str | None = None,
                              day: str = "20260330", shards: int | None = None) -> DataFrame:
    """Backfill the archived topic as one JSON array document; return its elements, location flattened."""
    root = root or work_dir(spark, "backfill_topic_json_array")
    path = backfill_topic(spark, topic_table(data_dir), root, day, shards, spark.sparkContext.defaultParallelism)
    return _array_rows(spark, path).select(*FLAT_READING_COLUMNS)


def json_array_shards(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """All readings as ``shards`` JSON array files, none holding the whole topic."""
    return backfill_topic_json_array(spark, data_dir, shards=shards)


def publish_readings_to_topic(spark: SparkSession, data_dir: str, servers: str | None = None,
                              spool: str | None = None) -> DataFrame:
    """Publish decoded readings (with a device id) as keyless JSON records to ``iot_data``.

    Without Kafka ``servers`` the records go to a file spool; the records
    written are returned.
    """
    r = readings(spark, data_dir).select(
        *[c for c in READING.fieldNames() if c != "location"],
        F.when(F.col("lat").isNotNull() | F.col("lon").isNotNull(), F.struct("lat", "lon")).alias("location"))
    spool = spool or (None if servers else work_dir(spark, "publish_readings_to_topic"))
    records = write_topic(r, TOPIC, servers=servers, path=spool)
    if servers:
        return records
    return spark.read.parquet(spool).select("key", "value", "topic")


# ---------------------------------------------------------------- results as SQL (DuckDB)
# Results over the ``iot_messages`` table that need no JSON decoding.

PARTITION_BALANCE_SQL = """
SELECT day, topic, "partition", messages, messages / sum(messages) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, topic, "partition", count(*) AS messages
      FROM iot_messages GROUP BY ALL)
"""

RETRY_RATE_SQL = """
WITH firsts AS (SELECT topic, "partition", value, min("offset") AS first_offset
                FROM iot_messages WHERE value IS NOT NULL GROUP BY ALL)
SELECT CAST(timezone('UTC', m."timestamp") AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE m."offset" > f.first_offset) AS retries,
       count(*) FILTER (WHERE m."offset" > f.first_offset) / count(*) AS retry_share
FROM iot_messages m LEFT JOIN firsts f
  ON m.topic = f.topic AND m."partition" = f."partition" AND m.value = f.value
GROUP BY 1
"""

PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty_values
FROM iot_messages GROUP BY 1, 2
"""

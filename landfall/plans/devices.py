"""Devices compared with one another, and their series over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from landfall.operators.neighbours import nearest
from landfall.plans.readings import clean, readings
from landfall.session import shared_root


def device_neighbour_temperatures(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each device's mean temperature beside that of its ``k`` nearest devices, to find badly calibrated sensors.

    A device stands where its latest reading with a valid location was taken.  Devices without such a
    reading or without a temperature are left out, also as neighbours.
    """
    shared_root(spark)
    r = readings(spark, data_dir)
    located = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    latest = F.max(F.when(located, F.struct("arrival", "partition", "offset", "lat", "lon"))).alias("latest")
    devices = (r.groupBy("device_id").agg(F.avg(clean("temperature")).alias("avg_temperature"), latest)
               .where("latest IS NOT NULL AND avg_temperature IS NOT NULL")
               .select("device_id", "avg_temperature", "latest.lat", "latest.lon").checkpoint())
    near = nearest(devices, "device_id", k, "avg_temperature")
    total = F.aggregate("nearest", F.lit(0.0), lambda so_far, other: so_far + other["avg_temperature"])
    return devices.join(near, "device_id").select(
        "device_id", "avg_temperature", F.col("nearest.device_id").alias("neighbours"),
        (total / F.nullif(F.size("nearest"), F.lit(0))).alias("neighbour_temperature"))


def device_hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean temperature per device and UTC hour, from its first hour with readings to its last.

    Hours without readings lie on the straight line between the nearest hours that have some.
    """
    return fill_hours(readings(spark, data_dir))


def fill_hours(r: DataFrame) -> DataFrame:
    """The regular hourly series of decoded readings (see :func:`device_hourly_series_filled`).

    Readings are averaged per hour first.  Every hour with readings then stands for itself and for the
    empty hours up to the next one, so no device's series is held by a task at once.
    """
    known = r.where(clean("temperature").isNotNull())
    means = known.groupBy("device_id", F.floor(F.unix_micros("arrival") / 3_600_000_000).alias("at")).agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("mean"))
    in_order = Window.partitionBy("device_id").orderBy("at")
    step = means.withColumns({"next_at": F.lead("at").over(in_order), "next_mean": F.lead("mean").over(in_order)})
    hours = step.select("*", F.explode(F.sequence("at", F.coalesce(F.col("next_at") - 1, "at"))).alias("hour"))
    has_readings = F.col("hour") == F.col("at")
    between = F.col("mean") + (F.col("next_mean") - F.col("mean")) * (F.col("hour") - F.col("at")) / (
        F.col("next_at") - F.col("at"))
    return hours.select("device_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
                        F.when(has_readings, F.col("readings")).otherwise(0).alias("readings"),
                        F.when(has_readings, F.col("mean")).otherwise(between).alias("temperature"))

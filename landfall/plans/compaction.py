"""Landing readings with their place in the topic, and keeping that landing in few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.streams import decoded_stream
from landfall.schemas import ENVELOPE, LOCATION, READING
from landfall.sinks.compaction import CompactedLanding
from landfall.sources.topic import TopicSource
from landfall.streaming.sinks import stream_to_json

#: A reading with its place in the topic and its day.
LANDED = T.StructType([ENVELOPE["partition"], ENVELOPE["offset"], *READING.fields[:-1], *LOCATION.fields,
                       T.StructField("dt", T.StringType())])


def land_placed_readings(spark: SparkSession, source: TopicSource, root: str, trigger: str | None = None,
                         max_per_trigger: int | None = None, min_partitions: int | None = None) -> StreamingQuery:
    """Append every message's reading with its partition and offset to ``root/landed`` as JSON Lines by arrival day.

    ``min_partitions`` tasks at least decode a batch; each leaves a file for every day it holds.
    """
    readings = decoded_stream(spark, source, "earliest", max_per_trigger, min_partitions=min_partitions).select(*LANDED.names)
    return stream_to_json(readings, f"{root}/landed", f"{root}/checkpoint", ("dt",), trigger)


def compact_landed_readings(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    """Compact the finished days of ``root/landed``; return all readings, with ``compacted`` for those days."""
    landing = CompactedLanding(spark, f"{root}/landed", f"{root}/compacted", LANDED)
    landing.compact(files)
    return landing.read().select("dt", *[c for c in LANDED.names if c != "dt"], "compacted")

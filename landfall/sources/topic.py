"""Message topics, in batch and as streams.

A :class:`TopicSource` is either a Kafka topic or a folder of files holding
the Kafka envelope (``key, value, topic, partition, offset, timestamp,
timestampType``), as written by a topic archiver.  Both give the same
DataFrame, so every downstream operator works on either.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.schemas import ENVELOPE

EARLIEST, LATEST = "earliest", "latest"


@dataclass(frozen=True)
class TopicSource:
    """``servers``/``topic`` for Kafka, or ``path`` (+ ``glob``) for archived envelopes.

    ``partitions`` lists the Kafka topic's partitions; only reads of offset ranges need it.
    """

    topic: str
    servers: str | None = None
    path: str | None = None
    glob: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    partitions: tuple[int, ...] = ()

    @property
    def is_kafka(self) -> bool:
        return self.path is None

    def validate(self) -> TopicSource:
        if self.is_kafka and not self.servers:
            raise ValueError("missing connection settings: servers")
        return self


def offset_window(ranges: dict[int, tuple]) -> Column | None:
    """Predicate keeping ``start <= offset < end`` in each named partition.

    ``ranges`` maps a partition to ``(start, end)``; ``"earliest"`` and
    ``"latest"`` leave that side open.  Partitions not named pass whole.
    """
    if not ranges:
        return None
    named = list(ranges)
    conds = [~F.col("partition").isin(named)]
    for part, (start, end) in ranges.items():
        c = F.col("partition") == part
        if start not in (None, EARLIEST):
            c = c & (F.col("offset") >= int(start))
        if end not in (None, LATEST):
            c = c & (F.col("offset") < int(end))
        conds.append(c)
    return reduce(lambda a, b: a | b, conds)


def _kafka_offsets(source: TopicSource, ranges: dict[int, tuple] | None, index: int, default: str) -> str:
    """Offsets of every partition, as Spark demands; those without a range are read whole."""
    if not ranges:
        return default
    if not set(ranges) <= set(source.partitions):
        raise ValueError("offset ranges need all partitions of the topic listed in TopicSource.partitions")
    code = {EARLIEST: -2, LATEST: -1, None: -2 if index == 0 else -1}
    side = lambda p: ranges.get(p, (None, None))[index]
    return json.dumps({source.topic: {str(p): code.get(side(p), side(p)) for p in source.partitions}})


def kafka_batch_options(source: TopicSource, ranges: dict[int, tuple] | None = None,
                        min_partitions: int | None = None) -> dict[str, str]:
    """Options of a bounded Kafka read: earliest to latest, or the given offset ranges."""
    opts = {"kafka.bootstrap.servers": source.servers, "subscribe": source.topic,
            "startingOffsets": _kafka_offsets(source, ranges, 0, EARLIEST),
            "endingOffsets": _kafka_offsets(source, ranges, 1, LATEST),
            "failOnDataLoss": "false"}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return {**opts, **source.options}


def kafka_stream_options(source: TopicSource, starting: str = LATEST, fail_on_data_loss: bool = False,
                         max_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options of a Kafka stream: where to start without a checkpoint, loss tolerance, batch size.

    ``min_partitions`` splits a large backlog of one Kafka partition over
    several tasks per micro-batch.
    """
    opts = {"kafka.bootstrap.servers": source.servers, "subscribe": source.topic,
            "startingOffsets": starting, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return {**opts, **source.options}


def _file_reader(spark: SparkSession, source: TopicSource, stream: bool):
    reader = (spark.readStream if stream else spark.read).format(source.format).schema(ENVELOPE)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.options(**source.options)


def read_topic(spark: SparkSession, source: TopicSource,
               ranges: dict[int, tuple] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Read a bounded range of a topic: every retained message by default.

    ``ranges`` selects ``[start, end)`` offsets per partition (see
    :func:`offset_window`); over Kafka they become ``startingOffsets`` and
    ``endingOffsets``, on files a pushed-down filter.  Offsets past the
    retained ones simply yield nothing.  ``min_partitions`` sets the least
    number of tasks that read a Kafka topic.  On files it deals the messages round-robin
    over so many tasks, or one for each input split if those are more, before they are
    decoded, for an archive of few large row groups.
    """
    source.validate()
    if source.is_kafka:
        opts = kafka_batch_options(source, ranges, min_partitions or spark.sparkContext.defaultParallelism)
        return spark.read.format("kafka").options(**opts).load()
    df = _file_reader(spark, source, stream=False).load(source.path)
    df = df.where(F.col("topic") == source.topic)
    window = offset_window(ranges or {})
    df = df.where(window) if window is not None else df
    return df.repartition(max(min_partitions, df.rdd.getNumPartitions())) if min_partitions else df


def read_topic_stream(spark: SparkSession, source: TopicSource, starting: str = LATEST,
                      fail_on_data_loss: bool = False, max_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """Follow a topic as a stream.

    Over Kafka ``starting`` applies only when the query has no checkpoint
    yet, and offsets that expired before being read are skipped when
    ``fail_on_data_loss`` is false.  ``min_partitions`` (off by default, so
    a quiet topic does not write many tiny files per batch) splits a large
    backlog over more tasks.  On files, every file that arrives in the
    folder is a delivery; ``max_per_trigger`` caps files per micro-batch, and
    ``min_partitions`` deals a batch's messages round-robin over so many tasks,
    for deliveries of few large row groups.
    """
    source.validate()
    if source.is_kafka:
        opts = kafka_stream_options(source, starting, fail_on_data_loss, max_per_trigger, min_partitions)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = _file_reader(spark, source, stream=True)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.load(source.path).where(F.col("topic") == source.topic)
    return df.repartition(min_partitions) if min_partitions else df

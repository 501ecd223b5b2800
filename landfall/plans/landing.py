"""The five landing pipelines, over any source and storage root.

* :func:`snapshot_table`     - a relational table as a dated JSON or Parquet snapshot
* :func:`merge_collections`  - document collections tagged, merged by name, landed dated
* :func:`backfill_topic`     - every retained topic message decoded into JSON arrays
* :func:`land_topic_stream`  - the topic followed as a stream into JSON or Parquet
* :func:`preview_csv`        - a peek at a CSV export, every column as text

Sources are :class:`~landfall.sources.TableSource`,
:class:`~landfall.sources.CollectionSource` and
:class:`~landfall.sources.TopicSource`; roots are any Hadoop URI
(``s3a://bucket``, ``hdfs://...``, ``file:///...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.layout import preview
from landfall.plans.brokers import snapshot_table
from landfall.plans.collections import merge_collections
from landfall.plans.readings import backfill_topic
from landfall.plans.streams import land_topic_stream
from landfall.sources.files import read_csv


def preview_csv(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """Up to ``n`` lines of a CSV file with a header, all columns text, in no set order."""
    return preview(read_csv(spark, path), n)


__all__ = ["backfill_topic", "land_topic_stream", "merge_collections", "preview_csv", "snapshot_table"]

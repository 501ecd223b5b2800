"""Dated snapshots and day partitions.

A snapshot of ``dataset`` for run day ``D`` lives at ``root/dataset/D.json``
(or ``.parquet``), a directory of part files.  Writing it replaces that day's
directory only; other days are untouched, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, functions as F

from landfall.functions.days import check_day
from landfall.functions.encode import json_write_options
from landfall.paths import list_names

_EXT = {"json": "json", "parquet": "parquet"}


def snapshot_path(root: str, dataset: str, day: str, fmt: str = "json") -> str:
    return f"{root.rstrip('/')}/{dataset}/{check_day(day)}.{_EXT[fmt]}"


def write_json_snapshot(df: DataFrame, root: str, dataset: str, day: str,
                        partition_by: tuple[str, ...] = ()) -> str:
    """Write JSON Lines to ``root/dataset/day.json``, replacing that day only.

    Null fields are left out of each object; timestamps keep microseconds.
    """
    path = snapshot_path(root, dataset, day, "json")
    writer = df.write.mode("overwrite").options(**json_write_options())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_parquet_snapshot(df: DataFrame, root: str, dataset: str, day: str,
                           partition_by: tuple[str, ...] = ()) -> str:
    """Write Parquet to ``root/dataset/day.parquet``, replacing that day only.

    An empty input still leaves a readable snapshot with the full schema.
    """
    path = snapshot_path(root, dataset, day, "parquet")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_day(df: DataFrame, root: str, dataset: str, day: str, fmt: str = "parquet",
              column: str = "dt") -> str:
    """Write one day's rows to ``root/dataset/dt=day/``, replacing that directory.

    The directory is replaced even when ``df`` is empty, so a rerun of a day
    that lost its data leaves an empty day rather than the old rows.
    """
    path = f"{root.rstrip('/')}/{dataset}/{column}={check_day(day)}"
    writer = df.drop(column).write.mode("overwrite")
    if fmt == "json":
        writer = writer.options(**json_write_options())
    writer.format(fmt).save(path)
    return path


def write_days(df: DataFrame, root: str, dataset: str, fmt: str = "parquet",
               column: str = "dt", days: Collection[str] = ()) -> str:
    """Write many days in one pass, replacing exactly the days present in ``df``.

    Uses dynamic partition overwrite: one scan and one shuffle-free write for
    a whole backfill instead of one job per day.  ``days`` names the days
    that ``df`` holds: a stored day between the first and the last of them
    that is not named has lost its rows since, and is left empty.  Days
    outside that range stay as they are.
    """
    path = f"{root.rstrip('/')}/{dataset}"
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(column))
    if fmt == "json":
        writer = writer.options(**json_write_options())
    writer.format(fmt).save(path)
    if days:
        stored = {name.removeprefix(f"{column}=") for name in list_names(df.sparkSession, path)
                  if name.startswith(f"{column}=")}
        for day in sorted(stored - set(days)):
            if min(days) < day < max(days):
                write_day(df.where(F.lit(False)), root, dataset, day, fmt, column)
    return path

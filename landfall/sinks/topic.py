"""Publishing rows to a topic as keyless UTF-8 JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.encode import row_json


def topic_records(df: DataFrame, topic: str, key: str | None = None) -> DataFrame:
    """Kafka records ``key, value, topic``: value is the row as a JSON object.

    Null fields are omitted from the object; ``key`` is null unless a key
    column is named.
    """
    payload = [c for c in df.columns if c != key] if key else df.columns
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), row_json(payload).alias("value"),
                     F.lit(topic).alias("topic"))


def write_topic(df: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                key: str | None = None) -> DataFrame:
    """Send rows to ``topic``: to Kafka when ``servers`` is given, else append to ``path``.

    The file form keeps the records as Parquet, a spool a topic archiver or
    a test can read back.  Returns the records that were written.
    """
    records = topic_records(df, topic, key)
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif path:
        records.write.mode("append").parquet(path)
    else:
        raise ValueError("give servers for Kafka or a path for the file spool")
    return records


def stream_to_topic(df: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                    path: str | None = None, key: str | None = None) -> StreamingQuery:
    """Keep sending a stream's rows to ``topic``, to Kafka or to a file spool as :func:`write_topic` does.

    ``checkpoint`` remembers what was sent.  After a failure Kafka may receive
    the last batch again; the file spool holds every record once.
    """
    writer = topic_records(df, topic, key).writeStream.option("checkpointLocation", checkpoint)
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).start()
    if path:
        return writer.format("parquet").start(path)
    raise ValueError("give servers for Kafka or a path for the file spool")

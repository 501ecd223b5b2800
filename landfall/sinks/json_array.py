"""JSON array documents written by executors, never through the driver.

A document is ``[``, newline, the rows as JSON objects joined by comma and
newline, newline, ``]``.  With shards, rows are hashed to documents, sorted, and
streamed by the task that owns the shard straight into its file, so memory
stays constant however large a shard is and no row passes through the
driver.  A single document is written by many tasks: each turns a range of the
rows into a piece of text, and once the sizes of all pieces are known, each piece
is copied to its place in the file.  Files are written under a hidden temporary
name and renamed into place, so a retried or speculative task leaves one complete
file, and a task that dies mid-write leaves nothing that readers pick up.

As every row has a line of its own, readers split a document among tasks too.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from landfall.functions.days import check_day
from landfall.functions.encode import row_json

OPEN, SEP, CLOSE = "[\n", ",\n", "\n]"
#: Bytes of a piece that are copied at a time.
CHUNK = 1 << 22


def _arrow_fs(uri: str, s3: dict[str, str]):
    """A pyarrow file system and path for ``uri`` (local, file://, s3a:// or s3://)."""
    from pyarrow import fs
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("s3a://") or uri.startswith("s3://"):
        bucket_path = uri.split("://", 1)[1]
        endpoint = s3.get("endpoint") or None
        scheme = "https"
        if endpoint and "://" in endpoint:
            scheme, endpoint = endpoint.split("://", 1)
        if s3.get("ssl") == "false":
            scheme = "http"
        return fs.S3FileSystem(access_key=s3.get("access"), secret_key=s3.get("secret"),
                               endpoint_override=endpoint, scheme=scheme), bucket_path
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri)


def _s3_settings(spark: SparkSession) -> dict[str, str]:
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return {"endpoint": conf.get("fs.s3a.endpoint") or "",
            "access": conf.get("fs.s3a.access.key") or "",
            "secret": conf.get("fs.s3a.secret.key") or "",
            "ssl": conf.get("fs.s3a.connection.ssl.enabled") or "true"}


def _joined(texts):
    """The JSON texts of an Arrow array as one buffer."""
    import pyarrow as pa
    import pyarrow.compute as pc
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), SEP)[0].as_buffer()


def _shard_writer(target: str, s3: dict[str, str]):
    """Task function: stream sorted (shard, json) batches into one framed file per shard."""
    import pyarrow as pa

    sep = SEP.encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _arrow_fs(target, s3)
        state = {"out": None, "shard": None, "rows": 0, "tmp": None, "final": None}
        done = []

        def close():
            state["out"].write(CLOSE.encode())
            state["out"].close()
            filesystem.move(state["tmp"], state["final"])
            done.append((state["shard"], state["rows"], state["final"]))

        for batch in batches:
            shards_col = batch.column("_shard").to_numpy(zero_copy_only=False)
            texts = batch.column("_json")
            # Rows arrive sorted by shard: each run of one shard is joined in Arrow and written at once.
            cuts = [0, *(np.flatnonzero(np.diff(shards_col)) + 1).tolist(), len(shards_col)]
            for a, b in zip(cuts, cuts[1:]):
                shard = int(shards_col[a])
                if shard != state["shard"]:
                    if state["out"] is not None:
                        close()
                    final = f"{base.rstrip('/')}/part-{shard:05d}.json"
                    parent, name = final.rsplit("/", 1)
                    # A leading dot hides a half-written file from readers if the task dies.
                    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                    filesystem.create_dir(parent, recursive=True)
                    state.update(out=filesystem.open_output_stream(tmp), shard=shard, rows=0, tmp=tmp,
                                 final=final)
                    state["out"].write(OPEN.encode())
                if state["rows"]:
                    state["out"].write(sep)
                state["out"].write(_joined(texts.slice(a, b - a)))
                state["rows"] += b - a
        if state["out"] is not None:
            close()
        yield pa.RecordBatch.from_pydict({"shard": [d[0] for d in done], "rows": [d[1] for d in done],
                                          "path": [d[2] for d in done]},
                                         schema=pa.schema([("shard", pa.int32()), ("rows", pa.int64()),
                                                           ("path", pa.string())]))
    return write


def _piece_writer(folder: str, s3: dict[str, str]):
    """Task function: write the JSON texts of a partition, joined, to a compressed file; return its place and size."""
    import pyarrow as pa

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _arrow_fs(folder, s3)
        filesystem.create_dir(base, recursive=True)
        path, size = f"{base}/{uuid.uuid4().hex}", 0
        with filesystem.open_output_stream(path, compression="zstd") as out:
            for batch in batches:
                if batch.num_rows:
                    for part in ([SEP.encode()] if size else []) + [_joined(batch.column("_json"))]:
                        out.write(part)
                        size += len(part)
        if size:
            yield pa.RecordBatch.from_pylist([{"piece": TaskContext.get().partitionId(), "size": size, "path": path}])
    return write


def _piece_copier(target: str, s3: dict[str, str]):
    """Task function: copy pieces to their places in the document ``target``."""
    import pyarrow as pa
    from pyarrow import fs

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _arrow_fs(target, s3)
        local = isinstance(filesystem, fs.LocalFileSystem)
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        # Other tasks write to the same file, so it is opened without emptying it.
        with (open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") if local
              else filesystem.open_output_stream(path)) as out:
            for piece in pieces:
                if local:
                    out.seek(piece["start"])
                out.write(piece["before"].encode())
                with filesystem.open_input_stream(piece["path"], compression="zstd") as text:
                    while chunk := text.read(CHUNK):
                        out.write(chunk)
                out.write(piece["after"].encode())
        yield pa.RecordBatch.from_pydict({"done": [True]})
    return copy


def _write_document(rows: DataFrame, order: list[str], target: str) -> bool:
    """Write the texts ``_json`` as the one document ``target``; False if there are none.

    Object stores take an object from one writer only, so there a single task joins the pieces.
    """
    from pyarrow import fs
    spark, s3 = rows.sparkSession, _s3_settings(rows.sparkSession)
    parent, name = target.rsplit("/", 1)
    folder = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    filesystem, made = _arrow_fs(folder, s3)
    filesystem.create_dir(made, recursive=True)
    try:
        # Equal places in the order are told apart by the text, so that they can be dealt to several tasks.
        laid_out = rows.repartitionByRange(*order, "_json") if order else rows
        pieces = (laid_out.sortWithinPartitions(*order, "_json").select("_json")
                  .mapInArrow(_piece_writer(folder, s3), "piece long, size long, path string").collect())
        if not pieces:
            return False
        places, start = [], 0
        for i, piece in enumerate(sorted(pieces, key=lambda p: p["piece"])):
            before, after = SEP if i else OPEN, CLOSE if i == len(pieces) - 1 else ""
            places.append((i, start, piece["path"], before, after))
            start += len(before) + piece["size"] + len(after)
        tasks = len(places) if isinstance(filesystem, fs.LocalFileSystem) else 1
        (spark.createDataFrame(places, "piece int, start long, path string, before string, after string")
         .repartitionById(tasks, F.col("piece") % tasks).sortWithinPartitions("piece")
         .mapInArrow(_piece_copier(f"{folder}/document", s3), "done boolean").collect())
        filesystem.move(f"{made}/document", _arrow_fs(target, s3)[1])
        return True
    finally:
        filesystem.delete_dir(made)


def _write_shards(rows: DataFrame, order: list[str], target: str, n: int) -> list:
    """Write the texts ``_json`` as up to ``n`` documents in the folder ``target``; return shards, row counts and paths."""
    spark = rows.sparkSession
    key = [F.col(c) for c in order] or [F.col("_json")]
    rows = rows.withColumn("_shard", F.pmod(F.xxhash64(*key), F.lit(n)).cast("int"))
    # Replace the day's folder the way any Spark overwrite does.  The empty
    # write is partitioned, so it leaves no (empty, non-array) data file.
    (spark.createDataFrame([], "value string, _part string").write.mode("overwrite")
     .partitionBy("_part").text(target))
    laid_out = (rows.repartitionById(n, F.col("_shard"))
                .sortWithinPartitions("_shard", *(order or ["_json"]))
                .select("_shard", "_json"))
    return laid_out.mapInArrow(_shard_writer(target, _s3_settings(spark)), "shard int, rows long, path string").collect()


def write_json_array(df: DataFrame, root: str, dataset: str, day: str,
                     shards: int | str | None = None, order_by: tuple[str, ...] = ()) -> list[str]:
    """Write ``df`` as JSON array documents; return the written paths.

    ``shards=None`` writes the single object ``root/dataset/day.json``.  With
    ``shards=S`` rows are spread over ``S`` files under ``root/dataset/day/``,
    each a valid array (an empty one where no row falls).  ``shards="auto"`` takes one
    shard per input split (about ``spark.sql.files.maxPartitionBytes`` of
    input each), so shard files stay the same size however large the topic
    grows.  ``order_by`` columns
    fix the order of rows inside a document and are not written.  An input with
    no rows yields one file holding an empty array.
    """
    spark = df.sparkSession
    check_day(day)
    single = shards is None
    if shards == "auto":
        shards = df.rdd.getNumPartitions()
    n = 1 if single else max(1, int(shards))
    base = f"{root.rstrip('/')}/{dataset}"
    target = f"{base}/{day}.json" if single else f"{base}/{day}"
    order = list(order_by)
    payload = [c for c in df.columns if c not in order]
    rows = df.select(row_json(payload).alias("_json"), *order)
    if single and _write_document(rows, order, target):
        return [_arrow_fs(target, _s3_settings(spark))[1]]
    written = [] if single else _write_shards(rows, order, target, n)
    paths = [r["path"] for r in written]
    filled = {r["shard"] for r in written}
    # Without any row there is one empty document, else one for each shard left empty.
    empty = [i for i in range(n) if i not in filled] if filled else [0]
    for shard in empty:
        filesystem, path = _arrow_fs(target if single else f"{target}/part-{shard:05d}.json", _s3_settings(spark))
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with filesystem.open_output_stream(path) as out:
            out.write((OPEN + CLOSE).encode())
        paths.append(path)
    return sorted(paths)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the JSON array document ``path``, or of all documents in that folder.

    Documents with one object a line, as :func:`write_json_array` writes them, are split among tasks.
    Any others are read whole, each by one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    frame = F.col("value").isin(OPEN.strip(), "", CLOSE.strip())
    # What follows a complete object, here the comma, is ignored.
    broken = ~frame & F.json_object_keys("value").isNull()
    if lines.agg(F.bool_or(broken)).first()[0]:
        return spark.read.schema(schema).option("multiLine", "true").json(path)
    # The one-element explode keeps the parse from being repeated for every field.
    parsed = F.explode(F.array(F.from_json("value", schema))).alias("_row")
    return lines.where(~frame).select(parsed).select("_row.*")

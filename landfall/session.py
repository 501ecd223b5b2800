"""Session helpers: recommended settings, a shared work folder and S3A options."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every landfall job expects.  UTC keeps day boundaries stable; AQE
# re-plans joins and shuffles from runtime sizes (size-checked broadcasts,
# skew splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "landfall", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    ``conf`` entries override the defaults (for example shuffle partitions
    sized for the cluster, or ``spark.checkpoint.dir`` on shared storage).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that must persist intermediate tables (to cut lineage, or to write a
    result that is read back) put them here, because a machine-local folder is
    not visible to other executors.  When the setting is absent and Spark runs
    in local mode, a fresh local folder is created and registered; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def s3a_options(endpoint: str, access_key: str, secret_key: str, *,
                path_style: bool = True, ssl: bool = True,
                multipart_bytes: int = 104857600, **extra: str | int) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible object store.

    ``extra`` adds further S3A settings by name, with ``_`` for each dot:
    ``connection_timeout=200000`` sets ``fs.s3a.connection.timeout``, and
    ``attempts_maximum`` and ``aws_credentials_provider`` work alike.

    Pass the result as ``conf`` to :func:`build_session`.  TLS stays on unless
    asked otherwise; the returned dict holds secrets, so never log it.
    """
    prefix = "spark.hadoop.fs.s3a."
    return {
        prefix + "endpoint": endpoint,
        prefix + "access.key": access_key,
        prefix + "secret.key": secret_key,
        prefix + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(ssl).lower(),
        prefix + "fast.upload": "true",
        prefix + "fast.upload.buffer": "bytebuffer",
        prefix + "multipart.size": str(multipart_bytes),
        prefix + "multipart.threshold": str(multipart_bytes),
        **{prefix + name.replace("_", "."): str(value) for name, value in extra.items()},
    }

"""Session settings and the shared work folder.

Jobs receive a session from their caller.  They only adjust runtime SQL
settings that the results depend on (UTC session time zone) or that keep
plans healthy at scale (adaptive execution and skew-join splitting).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    # Buckets, day boundaries and ISO times in the feed are all UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins with runtime sizes: small sides become broadcasts only
    # after their real size is measured, hot keys are split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task lists many of a rollup's day folders, not one.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # JSON objects of the feed may repeat a key.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and tables written by jobs.

    It is ``spark.checkpoint.dir`` as the session names it.  Only a local
    session without that setting gets a fresh temporary folder, since there
    the local disk is the shared disk; a cluster session must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="mintscope-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where every session keeps ``name`` for the tables at ``source``."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored_copy(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Unlike a checkpoint, the copy has the size that its files have, not one estimated from the
    steps before it; over many rounds of joins such estimates grow out of bounds.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "steps")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"folder"`` or None: what Spark finds at ``path``, on whatever storage it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not storage.exists(target):
        return None
    return "file" if storage.getFileStatus(target).isFile() else "folder"

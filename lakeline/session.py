"""Session-level helpers: where jobs keep their own files, and scoped SQL settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings a production session should carry for these jobs.  AQE re-plans joins with runtime
# sizes, splits skewed join partitions and coalesces small shuffle partitions; UTC keeps every
# date derived from an instant independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """A session builder carrying :data:`RECOMMENDED_CONF` (explicit settings still win if set
    on the builder afterwards)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local session without one gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="lakeline-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/lakeline/{name}-{uuid.uuid4().hex[:12]}"


def fresh_schema(spark: SparkSession, prefix: str, catalog: str = "spark_catalog") -> str:
    """Create a new, empty schema whose tables live under the checkpoint root.

    Jobs that are run for inspection write into such a schema, so repeated runs never collide
    with tables or folders left by earlier ones.  Returns ``catalog.schema``.
    """
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    location = work_dir(spark, f"{name}.db")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {catalog}.{name} LOCATION '{location}'")
    return f"{catalog}.{name}"


@contextlib.contextmanager
def sql_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily set SQL settings (dots written as ``__``), restoring the old values after."""
    keys = {k.replace("__", "."): str(v) for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

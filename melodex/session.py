"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every melodex job relies on: UTC wall clock for the time columns,
# adaptive execution for runtime re-planning, skew-join splitting (also where the
# next join uses the same key and so needs one more shuffle) and partition coalescing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "melodex", **conf: str) -> SparkSession:
    """A session with the job settings; extra settings override them.

    A local session also gets a driver heap large enough for its executor
    threads, since in local mode they all share the driver's JVM.
    """
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    local = {"spark.driver.memory": "8g"} if master.startswith("local") else {}
    for k, v in {**local, **JOB_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh temporary folder, which
    then also becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="melodex-")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def write_through(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as parquet under the shared work folder and reads it back.

    This cuts the lineage (a lost executor recomputes from the written
    files, not from the sources) and computes the plan exactly once, where
    ``DataFrame.checkpoint`` would run it a second time to write.  The read
    is columnar and gives adaptive execution true sizes for its join choices.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/_materialized/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)

"""Where jobs keep the tables and files they write.

Job outputs and lineage-cutting tables go under one shared root: the
`spark.salesflow.outputDir` setting when present, else the cluster's
`spark.checkpoint.dir`.  Only a local-mode session with neither set falls
back to a fresh folder on the local disk, which it then records in
`spark.salesflow.outputDir` (and uses as its checkpoint folder) so every
later job of the session finds the same root.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.salesflow.outputDir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local folder only in local mode with none set."""
    sc = spark.sparkContext
    root = _configured_checkpoint_dir(spark)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="salesflow-checkpoints-")
    sc.setCheckpointDir(root)
    if not spark.conf.get(OUTPUT_DIR_KEY, None):
        spark.conf.set(OUTPUT_DIR_KEY, f"{root}/salesflow-output")
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/") + "/salesflow-output"
    checkpoint_root(spark)
    return spark.conf.get(OUTPUT_DIR_KEY)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run used, for one job run's outputs."""
    return f"{output_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The fixed output folder of a job; each run replaces what the previous run wrote there."""
    return f"{output_root(spark).rstrip('/')}/{job}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df.checkpoint()` into the session's shared checkpoint folder (set up first if needed).

    Used for small intermediate results that several actions read, so each
    action starts from the checkpoint instead of re-running the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

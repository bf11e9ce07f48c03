"""Output folders for written tables, quarantines and streaming checkpoints.

Jobs that must persist a table (a clean postings table, an inverted index, a
coefficient table ...) write it below the shared checkpoint folder that the
cluster names in ``spark.checkpoint.dir``. Each run gets a fresh sub-folder, so
a job never overwrites or deletes anything it did not make in the same run.
Reading the written table back also cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for written tables.

    ``spark.checkpoint.dir`` wins; otherwise the directory set through
    ``SparkContext.setCheckpointDir``. A local-mode session without either gets a
    fresh folder under the system temporary directory; a cluster session without
    either is an error, since a machine-local folder is invisible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="fathom-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``; tables are written below it."""
    root = output_root(spark)
    return f"{root}/fathom/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the checkpoint folder, which is set first where the session has none."""
    output_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    The folder must not exist yet (``errorifexists``): nothing is ever overwritten.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_with_quarantine(df: DataFrame, path: str, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows in one job and return both tables read back.

    Rows with a NULL ``reason`` land in ``<path>/status=clean`` and the others in
    ``<path>/status=quarantine``: one scan of the input and one write, instead of one
    pass per output. The clean table is returned without the reason column.
    """
    from pyspark.sql import functions as F

    status = F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged = df.withColumn("status", status)
    tagged.write.mode("errorifexists").partitionBy("status").parquet(path)
    table = df.sparkSession.read.schema(tagged.schema).parquet(path)
    clean = table.where(F.col("status") == "clean").drop("status", reason)
    quarantine = table.where(F.col("status") == "quarantine").drop("status")
    return clean, quarantine

"""Reading the landed tables and writing result tables.

Every dataset lives under a root folder as ``<root>/<name>.parquet``.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever the caller selects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one dataset under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one dataset: a file or a folder of Parquet files.

    The schema is taken from the batch reader once, as streaming sources need
    it up front.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # The file source watches folders: watch the root, admitting only this dataset's file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder of part files."""
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    Spark's commit protocol makes the new files visible only when the job
    commits, so a failed write never leaves a half-written table behind a
    successful one.
    """
    df.write.mode("overwrite").parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    every executor can reach it, unlike a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/heatledger/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder with the SparkContext so ``checkpoint()`` works."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/heatledger/rdd")

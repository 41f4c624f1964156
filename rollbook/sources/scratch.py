"""Materialize intermediate results in a shared scratch directory to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rollbook.session import temporary_setting
from rollbook.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPACT_FORMAT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="rollbook-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, *, compact: bool = False
) -> tuple[DataFrame, int]:
    """Write `df` to a Parquet table that is deleted on exit; return the table and its row count.

    Unlike a checkpoint, Parquet supports column pruning and reports an accurate size. Iterative
    jobs need this: a checkpoint inherits its plan's size estimate, which blows up over repeated
    joins. Upstream shuffle files are cleaned up immediately, since they are never read again.
    `compact` trades slower writes for smaller files, especially for sorted numeric columns.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spool")
    observation = Observation()
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        writer = df.observe(observation, count("*").alias("rows")).write
        writer.options(**(_COMPACT_FORMAT if compact else {})).parquet(path)
    HadoopFileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["rows"]

"""Helpers for materializing intermediate results in shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardledger.folders import Folder, Scratch

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temporary_folder(sc.master))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def _create_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="wardledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_folder(
    spark: SparkSession, output: str | None, prefix: str
) -> Folder:
    """Return the `output` folder if given, otherwise a unique path under the shared folder."""
    return (
        Folder(spark, output)
        if output
        else get_shared_folder(spark) / f"{prefix}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> Scratch:
    """Return a context manager for a new shared folder that is deleted on exit."""
    return Scratch(get_shared_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage and freezing its partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_checkpoints() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `checkpoint` function whose files are deleted when the context exits.

    By default Spark retains every checkpoint, so a long-running stream would use unbounded storage.
    """
    checkpointed_dfs = []

    def checkpoint_and_track(df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(df)
        checkpointed_dfs.append(checkpointed_df)
        return checkpointed_df

    try:
        yield checkpoint_and_track
    finally:
        for df in checkpointed_dfs:
            checkpoint_dir = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            fs, path = Folder(df.sparkSession, checkpoint_dir)._hadoop
            fs.delete(path, True)


@contextmanager
def stage(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` once for reuse within the context, and delete the copy on exit.

    Unlike a checkpoint, the copy is stored as Parquet, so reads benefit from column pruning.
    """
    with create_scratch_folder(df.sparkSession, "staged") as folder:
        df.write.parquet(folder.path, mode="append")
        yield df.sparkSession.read.schema(df.schema).parquet(folder.path)

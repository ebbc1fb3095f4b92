"""Working directories and intermediate tables on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sectorlink.filesystem import SharedPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_TEMP_TABLE_PATHS: ContextVar[list[SharedPath]] = ContextVar("temporary_tables")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Where it is unset, a single-machine session gets a temporary folder. On a cluster that would
    scatter files over the executors' own disks, so it is an error instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sectorlink-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_working_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared directory that is deleted when the application exits."""
    path = make_unique_path(spark, prefix)
    SharedPath(spark, path).create_folder()
    SharedPath(spark, path).remove_on_exit()
    return path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new shared directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics. The directory created by this call is deleted when the application exits.
    """
    spark = df.sparkSession
    path = make_unique_path(spark, "intermediate")
    df.write.partitionBy(*partition_by).parquet(path)
    SharedPath(spark, path).remove_on_exit()
    _TEMP_TABLE_PATHS.get([]).append(SharedPath(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that the current thread materialized inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    temp_paths = []
    token = _TEMP_TABLE_PATHS.set(temp_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _TEMP_TABLE_PATHS.reset(token)
        for path in temp_paths:
            path.remove()


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Read a landing zone of Parquet files as a stream and process it incrementally."""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.filesystem import SharedPath
from sectorlink.operators.columns import union_by_name
from sectorlink.sources.files import read_file_versions
from sectorlink.sources.store import StoredTable
from sectorlink.sources.tables import SCHEMAS, get_table_path

MAX_FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3

# By default, Spark skips files that are more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"

# There is no watermark, so state is never evicted and has to be stored on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LandingZone(NamedTuple):
    """A directory that receives the files of one input ``table``, and its micro-batch size.

    If ``resent`` is set, the files in that directory are read as well.
    """

    folder: str
    table: str
    files_per_batch: int = MAX_FILES_PER_BATCH
    resent: str | None = None

    @classmethod
    def replaying(
        cls,
        spark: SparkSession,
        data_dir: str,
        table: str,
        arrival_col: str,
        staging_dir: str,
    ) -> Self:
        """Create a landing zone that replays an input table's new data in several micro-batches.

        Files in a directory are read in place. A stream would miss a file that is overwritten at
        the same path, so only those files are copied to ``staging_dir``. A single-file table can
        only change by being overwritten; it is staged in partitions that keep rows with the same
        ``arrival_col`` value together. Redelivered rows are duplicates, which all monitors ignore.
        """
        path = get_table_path(data_dir, table)
        is_directory = SharedPath(spark, path).is_folder()
        staging_table = StoredTable(
            spark, f"{staging_dir}/rows", partition_by=["delivery"]
        )
        file_log = StoredTable(spark, f"{staging_dir}/files")
        current_files = read_file_versions(spark, path)
        seen_files = file_log.read() if file_log.exists() else current_files.limit(0)
        new_files = current_files.join(seen_files, current_files.columns, "anti")
        files_to_stage = (
            new_files.join(seen_files, "path", "semi") if is_directory else new_files
        )
        SharedPath(spark, staging_table.path).create_folder()
        if paths := [
            file_path for (file_path,) in files_to_stage.select("path").collect()
        ]:
            df = spark.read.schema(SCHEMAS[table]).parquet(*paths)
            staging_table.append(
                df.withColumn("delivery", F.pmod(F.hash(arrival_col), REPLAY_BATCHES))
            )
        file_log.append(new_files)
        if is_directory:
            return cls(
                path,
                table,
                _compute_batch_size(new_files.count()),
                resent=staging_table.path,
            )
        n_files, _ = SharedPath(spark, staging_table.current_folders()[0]).size()
        return cls(staging_table.path, table, _compute_batch_size(n_files))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files as a stream, oldest first, using the table's declared schema."""
        reader = spark.readStream.schema(SCHEMAS[self.table]).options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        )
        return union_by_name(
            reader.parquet(str(path)) for path in (self.folder, self.resent) if path
        )


def _compute_batch_size(n_files: int) -> int:
    return min(max(n_files // REPLAY_BATCHES, 1), MAX_FILES_PER_BATCH)


def catch_up(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with ``write_batch``, then stop.

    The checkpoint is stored under ``job_dir``. After a failure, the last micro-batch is retried
    with the same batch ID, so ``write_batch`` must be idempotent. If no data has ever arrived, it
    is called with one empty batch so that its output table is created.
    """
    spark = stream_df.sparkSession
    conf = spark.conf
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if not conf.get(key, None)
    }
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    for key, value in defaults.items():
        conf.set(key, value)
    try:
        # The query copies the config on start, so the caller's session can be restored afterwards.
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{job_dir}/progress"
        )
    finally:
        for key in defaults:
            conf.unset(key)
    query.awaitTermination()
    if not SharedPath(spark, f"{job_dir}/progress/commits").names():
        write_batch(spark.createDataFrame([], stream_df.schema), -1)

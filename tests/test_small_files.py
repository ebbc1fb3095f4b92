"""Tests for reading directories that contain many small files."""

import pytest

from sectorlink.sources.files import read_files, read_flat_folder
from tests.support import assert_same_rows


@pytest.mark.parametrize("read", [read_files, read_flat_folder])
def test_small_files_are_coalesced_into_fewer_partitions(
    spark, tmp_path, configure, read
):
    # With a split size this small, Spark would otherwise launch one task per file.
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    n_files = 20 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        (tmp_path / f"{i}.txt").write_text(str(i))
    files_df = read(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() < n_files / 3
    contents_df = files_df.selectExpr(
        "substring_index(path, '/', -1)", "string(payload)"
    )
    assert_same_rows(contents_df, [(f"{i}.txt", str(i)) for i in range(n_files)])

"""Test chunked CSV reading against Python's CSV parser. All files are synthetic."""

import csv
import random
import zlib

import pytest
from pyspark.sql import functions as F

from sectorlink.jobs import files as file_jobs
from sectorlink.sources.csv_blocks import split_csv_blocks
from sectorlink.sources.delimited import parse_csv_rows, parse_csv_table
from sectorlink.sources.files import read_file_versions, read_files
from tests.file_model import parse_csv_grid
from tests.support import assert_same_rows, collect_tuples, create_workbook

parametrize_file_readers = pytest.mark.parametrize(
    "listing", [read_files, read_file_versions]
)
HEADER = b"co_ncm;no_ncm_por;co_isic_classe\n"

# Covers stray, escaped and unclosed quotes, and both LF and CRLF line endings.
CSV_FRAGMENTS = [
    "a",
    "ç",
    " ",
    ";",
    ";",
    "\n",
    "\n",
    "\r\n",
    '"',
    '""',
    ';"x\n\ny";',
    '"q;\r\n"',
    '5" d',
]


def extract_file_number():
    return F.regexp_extract("path", r"(\d+)\.csv$", 1).cast("int")


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    rng = random.Random(3)
    csv_dir = tmp_path_factory.mktemp("csv") / "a+b 100%"
    texts = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(150)
    ]
    texts += [
        "\n\r\n\n",
        '"',
        "\n\n\n\n\n\n\n\nlate;header\n1",
        'a\n"' + "long;\n" * 60 + '"\nb',
    ]
    csv_dir.mkdir()
    for file_no, text in enumerate(texts):
        (csv_dir / f"{file_no}.csv").write_bytes(text.encode("latin-1"))
    return str(csv_dir), [parse_csv_grid(text.encode("latin-1")) for text in texts]


@parametrize_file_readers
@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_records_are_independent_of_chunk_boundaries(
    spark, tangled, listing, chunk_bytes
):
    csv_dir, grids = tangled
    expected = []
    for file_no, grid in enumerate(grids):
        last_row_no = None if grid is None else len(grid)
        file_rows = [
            (row_no, row_no - 1, list(row.items()))
            for row_no, row in (grid or {}).items()
        ]
        expected += [
            (file_no, last_row_no, *row) for row in file_rows or [(None, None, None)]
        ]
    actual_df = parse_csv_rows(listing(spark, csv_dir), chunk_bytes=chunk_bytes)
    columns = extract_file_number(), "last_row_no", "row_no", "previous_row_no", "cells"
    assert_same_rows(actual_df.select(*columns), expected)


@parametrize_file_readers
def test_handles_chunk_boundary_inside_multibyte_character(spark, tmp_path, listing):
    (tmp_path / "1.csv").write_text(
        'Nº;texto\n1;"maçã\n漢字"\n2;😀\n', encoding="utf-8"
    )
    actual_df = parse_csv_table(
        listing(spark, str(tmp_path)), ["texto", "nº"], "UTF-8", chunk_bytes=2
    )
    assert_same_rows(
        actual_df["record_no", "texto", "nº"], [(1, "maçã\n漢字", "1"), (2, "😀", "2")]
    )


@pytest.fixture(scope="module")
def large_delivery(tmp_path_factory):
    """Write a delivery with a multi-chunk product CSV whose newlines are mostly in quoted fields."""
    delivery_dir = tmp_path_factory.mktemp("delivery")
    rng = random.Random(4)
    (delivery_dir / "7").mkdir()
    with open(
        delivery_dir / "7" / "products.csv", "w", encoding="latin-1", newline=""
    ) as file:
        writer = csv.writer(file, delimiter=";")
        writer.writerow(["NO_NCM_POR", "co_ncm", "co_isic_classe"])
        for product_no in range(40_000):
            embedded_rows = '0101;"maçã";1010\n' * rng.randrange(40)
            writer.writerow(
                [f"{embedded_rows}fim {product_no}", f"{product_no:08}", "1010"]
            )
    (delivery_dir / "7" / "classes.xlsx").write_bytes(
        create_workbook([["isic", "ocde_class"]])
    )
    (delivery_dir / "8").mkdir()
    (delivery_dir / "8" / "products.csv").write_bytes(
        HEADER + b'1;"cut off\n' + b"2;b;3\n" * 300_000
    )
    (delivery_dir / "8" / "long.xlsx").write_bytes(bytes(2 << 20))
    return delivery_dir


def test_reads_csv_exceeding_binary_file_limit_from_directory(
    spark, large_delivery, configure
):
    # With this limit, only classes.xlsx is small enough to load as a single binary value.
    configure({"spark.sql.sources.binaryFile.maxLength": 1 << 20})
    with open(
        large_delivery / "7" / "products.csv", encoding="latin-1", newline=""
    ) as file:
        _, *records = csv.reader(file, delimiter=";")
    expected = [
        (n, record[1], zlib.crc32(record[0].encode()))
        for n, record in enumerate(records, 1)
    ]
    actual_df = file_jobs.scan_regional_csv(spark, large_delivery)
    assert_same_rows(
        actual_df.select("record_no", "ncm", F.crc32("ncm_descr")), expected
    )
    assert_same_rows(
        file_jobs.validate_uploads(spark, large_delivery)[
            "file_kind", "status", "n_rows"
        ],
        [
            ("products", "ok", 40_000),
            ("classes", "ok", 0),
            ("products", "unreadable", None),
            ("long", "unreadable", None),
        ],
    )


def test_splits_single_file_into_bounded_blocks_across_partitions(
    spark, large_delivery
):
    file_df = read_file_versions(spark, str(large_delivery / "7" / "products.csv"))
    blocks_df = split_csv_blocks(file_df, 1 << 19).select(
        F.spark_partition_id(), F.length("_bytes")
    )
    partition_ids, block_sizes = zip(*collect_tuples(blocks_df))
    assert (
        sum(block_sizes) == file_df.first().length
        and max(block_sizes) < (1 << 19) + 2_000
    )
    assert len(set(partition_ids)) >= min(spark.sparkContext.defaultParallelism, 4)

"""Test cell suppression with matrix rank checks on each table's sums. The small tables are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorlink.jobs.employment import publish_protected_employment
from sectorlink.plans.disclosure import JOB_TABLE_SPEC, mask_suppressed_cells
from sectorlink.sources.store import StoredTable
from tests.support import assert_same_rows, create_df, collect_tuples, run_sql

RECORD_SCHEMA = "edition_id bigint, ref_year int, state_code string, ocde_class string, n bigint, jobs bigint"


def get_contributing_cells(state, ocde_class):
    totals = (
        ("state_total", state, None),
        ("class_total", None, ocde_class),
        ("total", None, None),
    )
    return ("inner", state, ocde_class), *totals


def exposes_sensitive_cell(cells, suppressed, sensitive):
    """Return whether any sensitive cell is a linear combination of the published cells."""
    inner_rollups = [
        get_contributing_cells(*cell[1:]) for cell in cells if cell[0] == "inner"
    ]

    def compute_rank(known_cells):
        coefficients = [
            [cell in rollup for rollup in inner_rollups] for cell in known_cells
        ]
        return (
            np.linalg.matrix_rank(np.array(coefficients, float)) if known_cells else 0
        )

    published = cells - suppressed
    return any(
        compute_rank(published | {cell}) == compute_rank(published)
        for cell in sensitive
    )


def assert_safe_and_minimal(result):
    tables = defaultdict(list)
    for edition, year, *cell in collect_tuples(result):
        tables[edition, year].append((tuple(cell[:3]), *cell[3:]))
    for table in tables.values():
        cells = {cell for cell, *_ in table}
        sensitive, suppressed = (
            {row[0] for row in table if row[flag_index]} for flag_index in (1, 2)
        )
        assert suppressed == {
            cell for cell, *_, employees in table if employees is None
        }
        assert not exposes_sensitive_cell(cells, suppressed, sensitive)
        inner_cells = {cell for cell in cells if cell[0] == "inner"}
        for cell in suppressed - sensitive:
            other_suppressed = (
                suppressed - {cell}
                if cell in inner_cells
                else (suppressed | inner_cells) - {cell}
            )
            assert exposes_sensitive_cell(cells, other_suppressed, sensitive)


def tabulate_records(spark, records):
    aggregations = (F.sum("n") < 3).alias("sensitive"), F.sum("jobs").alias("employees")
    return JOB_TABLE_SPEC.tabulate(
        create_df(spark, RECORD_SCHEMA, records), *aggregations
    )


def test_secondary_suppression_selects_rectangle_of_smallest_cells(spark):
    employees_by_state = {"A": [4, 20, 900], "B": [30, 40, 800], "C": [700, 600, 500]}
    records = [
        (1, 2020, state, ocde_class, 1 if employees == 4 else 9, employees)
        for state, employee_counts in employees_by_state.items()
        for ocde_class, employees in zip("xyz", employee_counts)
    ]
    suppressed_df = JOB_TABLE_SPEC.suppress(tabulate_records(spark, records)).filter(
        "suppressed"
    )
    assert_same_rows(
        suppressed_df.select("state_code", "ocde_class"), ["Ax", "Ay", "Bx", "By"]
    )


def test_sparse_and_dense_tables_with_null_categories(spark):
    rng = random.Random(2)
    records = [
        (
            edition or None,
            2020,
            state,
            ocde_class,
            rng.choice([1, 2, 3, 8, 8]),
            rng.randrange(4),
        )
        for edition in range(150)
        for state in [None, *"ABCDE"][: 1 + edition % 6]
        for ocde_class in [None, *"xyz"][: 1 + edition % 5]
        if rng.random() < 0.3 + edition / 200
    ]
    masked_df = mask_suppressed_cells(
        JOB_TABLE_SPEC.suppress(tabulate_records(spark, records))
    )
    assert_safe_and_minimal(masked_df)
    reordered_df = JOB_TABLE_SPEC.suppress(tabulate_records(spark, records[::-1]))
    assert_same_rows(mask_suppressed_cells(reordered_df), masked_df)


@pytest.mark.parametrize("withheld", ["false", "sensitive", "state_code <=> 'A'"])
def test_rejects_unsafe_suppression_pattern(spark, withheld):
    records = [
        (1, 2020, s, c, 1 if s + c == "Ax" else 5, 10) for s in "AB" for c in "xy"
    ]
    with pytest.raises(ValueError, match="could be worked out"):
        mask_suppressed_cells(
            tabulate_records(spark, records).withColumn("suppressed", F.expr(withheld))
        )


@pytest.mark.parametrize("min_filings", [3, 6])
def test_job_publishes_all_cells_without_disclosing_sensitive_values(
    spark, data_dir, tmp_path, min_filings
):
    class_by_filing = dict(
        collect_tuples(
            run_sql("classify_filings", data_dir).select(["filing_id", "ocde_class"])
        )
    )
    filing_counts = Counter()
    employee_counts = Counter()
    for filing in run_sql("current_filings", data_dir).to_pylist():
        for cell in get_contributing_cells(
            filing["state_code"], class_by_filing[filing["filing_id"]]
        ):
            filing_counts[filing["edition_id"], filing["ref_year"], *cell] += 1
            employee_counts[filing["edition_id"], filing["ref_year"], *cell] += (
                filing["employees"] or 0
            )
    result_df = publish_protected_employment(spark, data_dir, tmp_path, min_filings)
    actual = collect_tuples(result_df)
    expected_flags = [(*cell, n < min_filings) for cell, n in filing_counts.items()]
    assert_same_rows([row[:6] for row in actual], expected_flags)
    assert all(row[7] == employee_counts[row[:5]] for row in actual if not row[6])
    assert_safe_and_minimal(actual)
    published_df = StoredTable(spark, tmp_path / "protected_employment").read()
    assert_same_rows(published_df, result_df.drop("sensitive"))

"""Cell suppression for publishing employment tables without disclosing any establishment's data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.codes import ancestor
from sectorlink.functions.logic import case_when
from sectorlink.operators.suppression import TwoWayTableSpec
from sectorlink.plans.employment import aggregate_register
from sectorlink.plans.register import classify_records
from sectorlink.plans.rule_data import GROUP_WIDTH

# With two filings in a cell, each filer could subtract their own value to derive the other's.
MIN_FILINGS = 3

JOB_TABLE_SPEC = TwoWayTableSpec(
    ["edition_id", "ref_year"], "state_code", "ocde_class", "employees"
)


def flag_suppressed_cells(
    register: DataFrame, classifications: DataFrame, min_filings: int
) -> DataFrame:
    """Tabulate jobs by state and class for each edition and year, and flag the cells to suppress.

    A cell is sensitive if it has fewer than ``min_filings`` filings. Values are not masked yet.
    """
    group_code = ancestor("cnae", GROUP_WIDTH).alias("cnae")
    group_totals = aggregate_register(
        register, *JOB_TABLE_SPEC.keys, "state_code", group_code
    )
    cells = JOB_TABLE_SPEC.tabulate(
        classify_records(group_totals, classifications),
        (F.sum("n_establishments") < min_filings).alias("sensitive"),
        F.sum("employees").alias("employees"),
    )
    return JOB_TABLE_SPEC.suppress(cells)


def mask_suppressed_cells(cells: DataFrame) -> DataFrame:
    """Set suppressed values to null, raising ``ValueError`` if any sensitive value can be derived."""
    if exposed_cell := JOB_TABLE_SPEC.exposed(cells).drop("employees").first():
        raise ValueError(
            f"A sensitive figure could be worked out: {exposed_cell.asDict()}"
        )
    all_states = F.col("all_rows")
    all_classes = F.col("all_columns")
    cell_kind_cases = [
        (all_states & all_classes, "total"),
        (all_classes, "state_total"),
        (all_states, "class_total"),
    ]
    return cells.select(
        *JOB_TABLE_SPEC.keys,
        case_when(cell_kind_cases, "inner").alias("cell_kind"),
        "state_code",
        "ocde_class",
        "sensitive",
        "suppressed",
        F.when(~F.col("suppressed"), F.col("employees")).alias("employees"),
    )

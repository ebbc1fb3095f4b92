"""Data quality checks for errors in the source sheets and silent data loss in the crosswalk."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import sorted_set
from sectorlink.functions.codes import ancestor
from sectorlink.functions.logic import all_of, case_when
from sectorlink.functions.text import words
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.graphs import find_connected_components
from sectorlink.operators.hierarchy import inherit_from_nearest_ancestor
from sectorlink.operators.joins import equi_join, left_join, disable_broadcast
from sectorlink.operators.similarity import find_best_matches
from sectorlink.plans.employment import aggregate_register
from sectorlink.plans.intensity import DECISION_RULE_LABELS, EDITION_GROUP_KEYS
from sectorlink.plans.rule_data import (
    CLASS_WIDTH,
    DIVISION_WIDTH,
    GROUP,
    GROUP_WIDTH,
    INTERNATIONAL_LEVELS,
    LISTED_LEVELS,
)
from sectorlink.plans.sheets import (
    CODE_KEYS,
    EDGE_KEYS,
    EDITION_KEYS,
    distinct_edges,
    listed_codes,
)

MIN_SIMILARITY = 0.5
SUCCESSORS_PER_CODE = 3


def find_orphans(
    taxonomy: DataFrame, accounts: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return mapping codes missing from the taxonomy, with the reason and the nearest valid code."""
    valid_codes = listed_codes(taxonomy).select(*CODE_KEYS, F.lit(True).alias("listed"))
    sheets = {"accounts": accounts, "bridge": bridge}
    referenced_codes = (
        union_by_name(
            df.select(*CODE_KEYS, F.lit(name).alias("sheet"))
            for name, df in sheets.items()
        )
        .filter(F.col("cnae") != "")
        .groupBy(*CODE_KEYS, "sheet")
        .agg(F.count("*").alias("n_rows"))
    )
    orphans = equi_join(
        referenced_codes, valid_codes, CODE_KEYS, "anti", nulls_match=False
    )
    check_digit_lookup = (
        valid_codes.filter(F.length("cnae") == CLASS_WIDTH)
        .groupBy(*EDITION_KEYS, ancestor("cnae", CLASS_WIDTH - 1).alias("cnae"))
        .agg(F.min("cnae").alias("completed"))
    )
    with_ancestor = inherit_from_nearest_ancestor(
        orphans, valid_codes, "cnae", EDITION_KEYS, {"listed": "ancestor"}
    )
    return left_join(with_ancestor, check_digit_lookup, CODE_KEYS).select(
        *EDITION_KEYS,
        "sheet",
        "cnae",
        "n_rows",
        F.when(F.isnull("completed"), "absent")
        .otherwise("check_digit")
        .alias("reason"),
        F.coalesce("completed", "ancestor").alias("nearest_cnae"),
    )


def propose_successors(
    taxonomy: DataFrame,
    bridge: DataFrame,
    threshold: float = MIN_SIMILARITY,
    limit: int = SUCCESSORS_PER_CODE,
) -> DataFrame:
    """Match outdated bridge codes to taxonomy codes of the same length by description similarity."""
    valid_codes = listed_codes(taxonomy)
    outdated_codes = equi_join(
        listed_codes(bridge), valid_codes.select(*CODE_KEYS), CODE_KEYS, "anti"
    )
    columns = [
        *EDITION_KEYS,
        F.length("cnae").alias("code_length"),
        F.col("cnae").alias("id"),
        words("cnae_descr").alias("words"),
    ]
    blocking_keys = [*EDITION_KEYS, "code_length"]
    matches = find_best_matches(
        outdated_codes.select(*columns),
        valid_codes.select(*columns),
        blocking_keys,
        threshold,
        limit,
    )
    return matches.drop("code_length").withColumnsRenamed(
        {"id": "cnae", "candidate_id": "candidate_cnae"}
    )


def validate_taxonomy(taxonomy: DataFrame, wide_taxonomy: DataFrame) -> DataFrame:
    """Return codes that are duplicated, lack a parent, or differ between the long and wide formats."""
    *upper_levels, (subclass, subclass_width) = LISTED_LEVELS.items()
    is_valid_path = all_of(
        F.equal_null(level, F.substring(subclass, 1, width))
        for level, width in upper_levels
    )
    long_rows = taxonomy.filter(F.col("cnae") != "").select(
        *CODE_KEYS, F.lit(True).alias("in_long")
    )
    wide_rows = wide_taxonomy.filter(F.isnotnull(subclass)).select(
        *EDITION_KEYS, F.col(subclass).alias("cnae"), is_valid_path.alias("path_holds")
    )
    code_stats = (
        union_by_name([long_rows, wide_rows])
        .groupBy(*CODE_KEYS)
        .agg(
            F.count("in_long").alias("n_long"),
            F.count("path_holds").alias("n_wide"),
            F.bool_and("path_holds").alias("path_holds"),
        )
    )
    code_length = F.length("cnae")
    parent = case_when(
        (code_length == child_width, F.substring("cnae", 1, parent_width))
        for parent_width, child_width in pairwise(LISTED_LEVELS.values())
    )
    parents = long_rows.distinct().toDF(*EDITION_KEYS, "parent", "has_parent")
    n_long, n_wide = F.col("n_long"), F.col("n_wide")
    issue_conditions = {
        "repeated_long": n_long > 1,
        "repeated_wide": n_wide > 1,
        "missing_parent": (n_long > 0) & F.isnotnull("parent") & F.isnull("has_parent"),
        "only_long": (n_wide == 0) & (code_length == subclass_width),
        "only_wide": n_long == 0,
        "broken_path": ~F.col("path_holds"),
    }
    issues = F.array(
        *(F.when(condition, name) for name, condition in issue_conditions.items())
    )
    return (
        left_join(code_stats.withColumn("parent", parent), parents)
        .select(*CODE_KEYS, F.explode(issues).alias("issue"))
        .filter(F.isnotnull("issue"))
    )


def compare_bridge_levels(bridge: DataFrame) -> DataFrame:
    """Compare the bridge's explicit division and group edges with those rolled up from class edges."""
    isic_length = F.length("isic")
    cnae_length = F.length("cnae")
    level_width = F.col("code_length")
    is_implied = (isic_length == INTERNATIONAL_LEVELS["isic_classe"]) & (
        cnae_length == CLASS_WIDTH
    )
    is_explicit = (isic_length == level_width) & (cnae_length == level_width)
    finding = case_when(
        [(F.bool_and("implied"), "implied_only"), (F.bool_or("implied"), "both")],
        "stated_only",
    )
    rolled_up_codes = [
        F.left(code, level_width).alias(code) for code in ("isic", "cnae")
    ]
    return (
        distinct_edges(bridge)
        .withColumn("code_length", F.explode(F.lit([DIVISION_WIDTH, GROUP_WIDTH])))
        .filter(is_implied | is_explicit)
        .select(
            *EDITION_KEYS, level_width, *rolled_up_codes, is_implied.alias("implied")
        )
        .groupBy(*EDITION_KEYS, "code_length", "isic", "cnae")
        .agg(F.count_if("implied").alias("n_class_edges"), finding.alias("finding"))
    )


def find_bridge_components(bridge: DataFrame) -> DataFrame:
    """Group the bridge edges into connected components of the bipartite ISIC-CNAE graph."""
    components = find_connected_components(
        distinct_edges(bridge).select(*EDGE_KEYS), "isic", "cnae", EDITION_KEYS
    )
    return components.toDF(*EDGE_KEYS, "block_cnae", "n_cnae", "n_isic")


def find_rule_conflicts(evidence: DataFrame, register: DataFrame) -> DataFrame:
    """Return groups whose rules yield conflicting classes, with affected filing and employee counts."""
    conflicts = (
        evidence.filter(F.isnotnull(GROUP))
        .withColumn("candidate", F.explode(F.array(*DECISION_RULE_LABELS)))
        .groupBy(*EDITION_GROUP_KEYS)
        .agg(
            sorted_set("candidate").alias("candidates"),
            sorted_set("ocde_class").alias("winners"),
        )
        .filter(F.size("candidates") > 1)
    )
    group_totals = aggregate_register(
        register, *EDITION_KEYS, ancestor("cnae", GROUP_WIDTH).alias(GROUP)
    ).select(
        *EDITION_GROUP_KEYS, F.col("n_establishments").alias("n_filings"), "employees"
    )
    conflicts_with_totals = conflicts.join(
        disable_broadcast(group_totals), EDITION_GROUP_KEYS, "left"
    )
    return conflicts_with_totals.fillna(0, ["n_filings", "employees"])

"""Employment and payroll reports from the register.

Filings are pre-aggregated by code before being joined to a mapping, so a hot edition or code does
not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import total
from sectorlink.functions.codes import ancestor, digits_only, split_code_list
from sectorlink.functions.logic import case_when, in_set
from sectorlink.operators.groups import with_group_totals
from sectorlink.operators.hierarchy import (
    explode_prefixes,
    inherit_from_nearest_ancestor,
)
from sectorlink.operators.joins import equi_join, left_join, disable_broadcast
from sectorlink.plans.crosswalk import get_mission_codes
from sectorlink.plans.register import (
    ESTABLISHMENT_YEAR_KEYS,
    classify_records,
    label_records,
)
from sectorlink.plans.rule_data import (
    GROUP_WIDTH,
    LISTED_LEVELS,
    MAIN_ALIAS_RULES,
    OWNERSHIP_TYPES,
    OWNERSHIP_SPLIT_DIVISIONS,
)
from sectorlink.plans.sheets import (
    CODE_KEYS,
    EDGE_KEYS,
    EDITION_KEYS,
    ISIC_CODE_KEYS,
    distinct_edges,
    listed_codes,
)
from sectorlink.workspace import materialize

MEASURES = ["n_establishments", "employees", "payroll_cents"]

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PAY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_STATE_YEAR_KEYS = ["ref_year", "state_code"]


def aggregate_register(register: DataFrame, *keys: Column | str) -> DataFrame:
    """Count establishments and sum jobs and payroll per key, treating null amounts as 0."""
    return register.groupBy(*keys).agg(
        F.count("*").alias("n_establishments"),
        total("employees").alias("employees"),
        total("payroll_cents").alias("payroll_cents"),
    )


def _reaggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))


def aggregate_by_intensity(
    register: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Aggregate the register by year, state and class, with each class's share of the state's jobs."""
    group_code = ancestor("cnae", GROUP_WIDTH).alias("cnae")
    groups = aggregate_register(register, *_STATE_YEAR_KEYS, *EDITION_KEYS, group_code)
    classes = _reaggregate_totals(
        classify_records(groups, classifications), *_STATE_YEAR_KEYS, "ocde_class"
    )
    state_jobs = F.sum("employees").over(Window.partitionBy(*_STATE_YEAR_KEYS))
    return classes.withColumn("employee_share", F.try_divide("employees", state_jobs))


def roll_up_by_taxonomy(register: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Roll up the register to each level of its codes, with the grand total under the code ``""``."""
    levels = [ancestor("cnae", width) for width in LISTED_LEVELS.values()]
    rollup_code = F.explode(F.array(F.lit(""), *levels))
    exploded = aggregate_register(register, *CODE_KEYS, "ref_year").withColumn(
        "cnae", rollup_code
    )
    totals = _reaggregate_totals(
        exploded.filter(F.isnotnull("cnae")), *CODE_KEYS, "ref_year"
    )
    return left_join(totals, listed_codes(taxonomy), CODE_KEYS).select(
        "edition_id", "ref_year", "cnae", "cnae_descr", *MEASURES
    )


def allocate_by_international_code(register: DataFrame, bridge: DataFrame) -> DataFrame:
    """Allocate each filing equally across the international codes of its nearest mapped ancestor."""
    edges = distinct_edges(bridge).select(*EDGE_KEYS).filter(F.isnotnull("edition_id"))
    isic_counts = edges.groupBy(*CODE_KEYS).agg(F.count("*").alias("n_isic"))
    totals = aggregate_register(register, *CODE_KEYS, "ref_year").drop("payroll_cents")
    mapped = inherit_from_nearest_ancestor(
        totals, isic_counts, "cnae", EDITION_KEYS, {"n_isic": "isic_from"}
    )
    n_targets = F.coalesce("n_isic", F.lit(1))
    return (
        left_join(
            mapped,
            disable_broadcast(edges),
            {"edition_id": "edition_id", "isic_from": "cnae"},
        )
        .groupBy("ref_year", "isic")
        .agg(
            F.sum(F.col("n_establishments") / n_targets).alias("establishments"),
            F.sum(F.col("employees") / n_targets).alias("employees"),
            total(F.when(n_targets > 1, F.col("n_establishments"))).alias("n_split"),
        )
    )


def allocate_by_accounts_activity(
    register: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Allocate each filing equally across the accounts activities of its nearest mapped ancestor.

    For divisions that the accounts split by ownership, allocation is restricted to activities whose
    description ends with the filing's ownership type, if there are any.
    """
    is_split = in_set(F.col("cnae"), OWNERSHIP_SPLIT_DIVISIONS)
    ownership_flags = [
        F.max(is_split & F.col("scnt_ativ_descr").endswith(kind))
        for kind in OWNERSHIP_TYPES
    ]
    activities = (
        accounts.filter((F.col("cnae") != "") & F.isnotnull("scnt_ativ"))
        .groupBy(*CODE_KEYS, "scnt_ativ")
        .agg(F.array(*ownership_flags).alias("suits"))
    )
    match_counts = [
        F.count_if(F.col("suits")[index]) for index in range(len(OWNERSHIP_TYPES))
    ]
    counts_struct = F.struct(
        F.count("*").alias("n_all"), F.array(*match_counts).alias("n_suiting")
    )
    counts = activities.groupBy(*CODE_KEYS).agg(counts_struct.alias("choice"))

    ownership_idx = case_when(
        (F.col("ownership") == kind, index)
        for index, kind in enumerate(OWNERSHIP_TYPES)
    )
    totals = aggregate_register(
        register, *CODE_KEYS, "ref_year", ownership_idx.alias("owner")
    )
    mapped = inherit_from_nearest_ancestor(
        totals, counts, "cnae", EDITION_KEYS, {"choice": "scnt_from"}
    )
    n_matching = F.nullif(F.get("choice.n_suiting", "owner"), F.lit(0))
    n_targets = F.coalesce(n_matching, F.col("choice.n_all"), F.lit(1))
    join_keys = {"edition_id": "edition_id", "scnt_from": "cnae"}
    return (
        left_join(mapped, activities, join_keys, nulls_match=False)
        .filter(n_matching.isNull() | F.get("suits", "owner"))
        .groupBy("ref_year", "scnt_ativ")
        .agg(
            *(
                F.sum(F.col(name) / n_targets).alias(name)
                for name in ["employees", "payroll_cents"]
            )
        )
    )


def explode_activity_codes(register: DataFrame) -> DataFrame:
    """Explode each filing into one row per activity code. ``place`` is 0 for the main code."""
    code_list = F.concat_ws("+", F.coalesce("cnae", F.lit("")), "cnae_secundaria")
    pos_and_code = F.posexplode(split_code_list(code_list)).alias("place", "cnae")
    codes = register.select(
        *ESTABLISHMENT_YEAR_KEYS, "employees", *EDITION_KEYS, pos_and_code
    )
    return codes.withColumn("cnae", digits_only("cnae"))


def build_mission_prefixes(codes: DataFrame, mission_codes: DataFrame) -> DataFrame:
    """Generate a ``prefix`` of each distinct code for every mission code length in its edition."""
    lengths = mission_codes.groupBy(*EDITION_KEYS).agg(
        F.collect_set(F.length("cnae")).alias("lengths")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("cnae"))
    prefixes = F.transform(valid_lengths, lambda length: F.left("cnae", length))
    with_lengths = equi_join(
        codes.select(*CODE_KEYS).distinct(), lengths, EDITION_KEYS, nulls_match=False
    )
    return with_lengths.select(*CODE_KEYS, F.explode(prefixes).alias("prefix"))


def aggregate_employment_by_mission(codes: DataFrame, missions: DataFrame) -> DataFrame:
    """Count filings and jobs per mission, split into main-code and secondary-only matches.

    ``codes`` comes from ``explode_activity_codes`` and is scanned twice, because the distinct codes
    are resolved to missions first.
    """
    mission_codes = get_mission_codes(missions)
    filing_cols = [*ESTABLISHMENT_YEAR_KEYS, "employees"]
    join_keys = {"edition_id": "edition_id", "prefix": "cnae"}
    resolved = equi_join(
        build_mission_prefixes(codes, mission_codes), mission_codes, join_keys
    )
    filing_missions = (
        equi_join(codes, resolved.select(*CODE_KEYS, "missao"), CODE_KEYS)
        .groupBy(*filing_cols, "missao")
        .agg((F.min("place") == 0).alias("by_main"))
    )
    is_main_match = F.col("by_main")
    jobs = F.col("employees")
    return filing_missions.groupBy("ref_year", "missao").agg(
        F.count_if(is_main_match).alias("n_main"),
        F.count_if(~is_main_match).alias("n_secondary"),
        total(F.when(is_main_match, jobs)).alias("employees_main"),
        total(F.when(~is_main_match, jobs)).alias("employees_secondary"),
    )


def compute_location_quotients(register: DataFrame) -> DataFrame:
    """Divide each labeled sector's share of a state's jobs by its share of all states' jobs."""
    employers = register.filter(F.isnotnull("state_code") & (F.col("employees") > 0))
    group_code = F.substring("cnae", 1, GROUP_WIDTH).alias("cnae")
    # A filter on the label would be pushed down, cleaning each filing's code once per rule.
    labeled_jobs = F.sum(F.when(F.isnotnull("alias_1"), F.col("employees")))
    sectors = (
        label_records(
            aggregate_register(employers, *_STATE_YEAR_KEYS, group_code),
            MAIN_ALIAS_RULES,
        )
        .groupBy(*_STATE_YEAR_KEYS, "alias_1")
        .agg(labeled_jobs.alias("employees"))
        .filter(F.isnotnull("employees"))
    )

    # Each window partition has at most one row per state and sector.
    def sum_jobs(*keys: str) -> Column:
        return F.sum("employees").over(Window.partitionBy("ref_year", *keys))

    quotient = (F.col("employees") / sum_jobs("state_code")) / (
        sum_jobs("alias_1") / sum_jobs()
    )
    rank_window = Window.partitionBy(*_STATE_YEAR_KEYS).orderBy(
        F.desc("employees"), "alias_1"
    )
    return sectors.repartition("ref_year").withColumns(
        {"location_quotient": quotient, "sector_rank": F.row_number().over(rank_window)}
    )


def count_class_transitions(
    register: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Count class transitions between consecutive years, by whether the code or edition changed."""
    # The register has one row per establishment and year, so each partition has one row per year.
    year_window = Window.partitionBy("establishment_id").orderBy("ref_year")
    previous = F.lag(F.struct("ref_year", *CODE_KEYS, "ocde_class")).over(year_window)
    return (
        classify_records(register, classifications)
        .withColumn("before", previous)
        .filter(F.col("before.ref_year") + 1 == F.col("ref_year"))
        .groupBy(
            "ref_year",
            F.col("before.ocde_class").alias("from_class"),
            F.col("ocde_class").alias("to_class"),
            (~F.equal_null("cnae", "before.cnae")).alias("code_changed"),
            (~F.equal_null("edition_id", "before.edition_id")).alias("edition_changed"),
        )
        .agg(
            F.count("*").alias("n_establishments"),
            total("employees").alias("employees"),
        )
    )


def estimate_pay_quantiles(
    register: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Estimate quantiles of pay per employee by year and class, using mergeable sketches."""
    with_payroll = register.filter(
        (F.col("employees") > 0) & F.isnotnull("payroll_cents")
    )
    pay_per_employee = F.col("payroll_cents") / F.col("employees")
    quantiles = F.percentile_approx(
        pay_per_employee, list(PAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        classify_records(with_payroll, classifications)
        .groupBy("ref_year", "ocde_class")
        .agg(
            F.count("*").alias("n_establishments"),
            *(quantiles[index].alias(name) for index, name in enumerate(PAY_QUANTILES)),
        )
    )


def compute_bridge_weights(bridge: DataFrame, register: DataFrame) -> DataFrame:
    """Weight the edges of each international code by the jobs under their national codes.

    The weights of each international code sum to 1. If it has no jobs, its edges are weighted equally.
    """
    jobs = (
        explode_prefixes(aggregate_register(register, *CODE_KEYS), "cnae")
        .groupBy(*EDITION_KEYS, F.col("prefix").alias("cnae"))
        .agg(F.sum("employees").alias("employees"))
    )
    edges = left_join(
        distinct_edges(bridge).select(*EDGE_KEYS), jobs, CODE_KEYS
    ).fillna({"employees": 0})
    totals = with_group_totals(
        materialize(edges),
        ISIC_CODE_KEYS,
        jobs=F.sum("employees"),
        n_edges=F.count("*"),
    )
    weight = F.coalesce(F.try_divide("employees", "jobs"), 1 / F.col("n_edges"))
    return totals.select(*EDGE_KEYS, "employees", weight.alias("weight"))

"""Trade statistics by R&D intensity, industry, mission and exporter.

``product_classes`` and ``industries`` are unique per edition and product, so joins to them do not
fan out. Lines are aggregated before they are joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import total
from sectorlink.functions.codes import ancestor
from sectorlink.functions.logic import case_when
from sectorlink.operators.cardinality import with_cardinality
from sectorlink.operators.fitting import Margin, fit_margins
from sectorlink.operators.groups import top_per_key
from sectorlink.operators.hierarchy import prefix_join
from sectorlink.operators.joins import equi_join, join_lookup, disable_broadcast
from sectorlink.plans.employment import aggregate_register
from sectorlink.plans.register import (
    ESTABLISHMENT_YEAR_KEYS,
    classify_records,
    label_records,
)
from sectorlink.plans.rule_data import CLASS_WIDTH, DIVISION_WIDTH, MAIN_ALIAS_RULES
from sectorlink.plans.sheets import (
    CODE_KEYS,
    EDGE_KEYS,
    EDITION_KEYS,
    ISIC_CODE_KEYS,
    PRODUCT_KEYS,
    distinct_edges,
)
from sectorlink.plans.trade import (
    FLOWS,
    deduplicate_valid_lines,
    aggregate_exports,
    aggregate_lines,
    filter_valid_lines,
)
from sectorlink.workspace import materialize

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
HLL_PRECISION = 14
IPF_ITERATIONS = 10
TOP_PRODUCTS = 10

_TRADER_YEAR_JOIN_KEYS = {
    "establishment_id": "establishment_id",
    "trade_year": "ref_year",
}


def _totals_by_flow() -> list[Column]:
    flow_totals = [
        total(F.when(F.col("flow") == flow, F.col("value_cents"))).alias(
            f"{flow}_cents"
        )
        for flow in FLOWS
    ]
    return [F.sum("n_lines").alias("n_lines"), *flow_totals]


def with_division(records: DataFrame, industries: DataFrame) -> DataFrame:
    """Add the ISIC division of each record's product as ``isic_divisao``."""
    division = F.substring("isic", 1, DIVISION_WIDTH).alias("isic_divisao")
    return join_lookup(
        records, industries.select(*PRODUCT_KEYS, division), PRODUCT_KEYS
    )


def compute_monthly_balance(lines: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Sum exports and imports per month and class, with monthly and rolling 12-month balances."""
    month_index = F.year("trade_month") * 12 + F.month("trade_month")
    rolling_12m_window = (
        Window.partitionBy("ocde_class").orderBy(month_index).rangeBetween(-11, 0)
    )
    return (
        join_lookup(
            aggregate_lines(lines, *PRODUCT_KEYS, "trade_month", "flow"),
            product_classes,
            PRODUCT_KEYS,
        )
        .groupBy("trade_month", "ocde_class")
        .agg(*_totals_by_flow())
        .withColumn("balance_cents", F.col("export_cents") - F.col("import_cents"))
        .withColumn(
            "balance_12m_cents", F.sum("balance_cents").over(rolling_12m_window)
        )
    )


def allocate_by_national_industry(
    lines: DataFrame, industries: DataFrame, weights: DataFrame
) -> DataFrame:
    """Allocate trade to CNAE codes by bridge weight. Trade with no positive weight gets a null code."""
    group_keys = [*EDITION_KEYS, "trade_year", "flow"]
    product_totals = join_lookup(
        aggregate_lines(lines, *group_keys, "ncm"), industries, PRODUCT_KEYS
    )
    isic_totals = product_totals.groupBy(*group_keys, "isic").agg(
        F.sum("value_cents").alias("value_cents")
    )
    share = F.coalesce("weight", F.lit(1.0))
    return (
        join_lookup(isic_totals, weights.filter("weight > 0"), ISIC_CODE_KEYS)
        .groupBy(*group_keys, "cnae")
        .agg(F.sum(F.col("value_cents") * share).alias("value_cents"))
    )


def aggregate_trade_by_mission(lines: DataFrame, missions: DataFrame) -> DataFrame:
    """Sum trade per year and mission. A line is counted once for each mission it matches."""
    mission_prefixes = (
        missions.select(*EDITION_KEYS, F.col("hs").alias("ncm"), "missao")
        .dropna()
        .distinct()
    )
    product_totals = aggregate_lines(lines, *PRODUCT_KEYS, "trade_year", "flow")
    return (
        prefix_join(
            product_totals, mission_prefixes, "ncm", EDITION_KEYS, keep_all=True
        )
        .groupBy(*product_totals.columns)
        .agg(F.collect_set("missao").alias("missions"))
        .withColumn("missao", F.explode_outer("missions"))
        .groupBy("trade_year", "missao")
        .agg(*_totals_by_flow())
    )


def aggregate_exports_by_sector(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Sum exports per year and exporter sector, with the Herfindahl index and year-over-year growth."""
    sectors = label_records(register, MAIN_ALIAS_RULES).select(
        *ESTABLISHMENT_YEAR_KEYS, "alias_1"
    )
    exporter_totals = aggregate_exports(
        lines.filter(F.isnotnull("establishment_id")), *_TRADER_YEAR_JOIN_KEYS
    )
    concentration = F.try_divide(
        F.sum(F.pow("value_cents", 2)), F.pow(F.sum("value_cents"), 2)
    )
    prior_year_window = (
        Window.partitionBy("alias_1").orderBy("trade_year").rangeBetween(-1, -1)
    )
    growth = F.try_divide("export_cents", F.sum("export_cents").over(prior_year_window))
    return (
        join_lookup(exporter_totals, sectors, _TRADER_YEAR_JOIN_KEYS)
        .groupBy("trade_year", "alias_1")
        .agg(
            F.count("*").alias("n_exporters"),
            F.sum("value_cents").alias("export_cents"),
            concentration.alias("concentration"),
        )
        .withColumn("growth_factor", growth)
    )


def crosstab_product_exporter_classes(
    lines: DataFrame,
    product_classes: DataFrame,
    register: DataFrame,
    classifications: DataFrame,
) -> DataFrame:
    """Cross-tabulate exports by product class and the exporter's class in the same year."""
    products = product_classes.select(
        *PRODUCT_KEYS, F.col("ocde_class").alias("product_class")
    )
    exporters = classify_records(register, classifications).select(
        *ESTABLISHMENT_YEAR_KEYS, F.col("ocde_class").alias("exporter_class")
    )
    group_keys = ["trade_year", "product_class"]
    exporter_totals = (
        join_lookup(
            aggregate_exports(lines, *_TRADER_YEAR_JOIN_KEYS, *PRODUCT_KEYS),
            products,
            PRODUCT_KEYS,
        )
        .groupBy("establishment_id", *group_keys)
        .agg(
            F.sum("n_lines").alias("n_lines"), F.sum("value_cents").alias("value_cents")
        )
    )
    return (
        join_lookup(exporter_totals, exporters, _TRADER_YEAR_JOIN_KEYS)
        .groupBy(*group_keys, "exporter_class")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("establishment_id").alias("n_exporters"),
            F.sum("value_cents").alias("export_cents"),
        )
    )


def rank_top_products(
    lines: DataFrame, product_classes: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank the top products by value per year, flow and class, with their share of the group total."""
    group_keys = ["trade_year", "flow", "ocde_class"]
    country_totals = aggregate_lines(
        lines, *PRODUCT_KEYS, "trade_year", "flow", "country_code"
    )
    classified_products = product_classes.filter(F.isnotnull("ocde_class"))
    product_totals = materialize(
        equi_join(country_totals, classified_products, PRODUCT_KEYS, nulls_match=False)
        .groupBy(*group_keys, "ncm")
        .agg(
            F.sum("value_cents").alias("value_cents"),
            F.count_distinct("country_code").alias("n_countries"),
        )
    )
    top_products = top_per_key(
        product_totals,
        group_keys,
        [F.desc("value_cents"), "ncm"],
        limit,
        "product_rank",
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("value_cents").alias("cell_cents")
    )
    share = F.try_divide("value_cents", "cell_cents").alias("value_share")
    return top_products.join(group_totals, group_keys).select(
        *group_keys, "product_rank", "ncm", "value_cents", "n_countries", share
    )


def find_unmapped_products(lines: DataFrame, product_classes: DataFrame) -> DataFrame:
    """Return traded products with no R&D-intensity class, with the reason and their trade metrics."""
    measures = {
        "n_lines": F.count("*"),
        "value_cents": F.sum("value_cents"),
        "first_traded": F.min("trade_date"),
        "last_traded": F.max("trade_date"),
    }
    traded_products = (
        deduplicate_valid_lines(lines, *PRODUCT_KEYS, "trade_date")
        .groupBy(*PRODUCT_KEYS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    reason = case_when(
        [
            (F.isnull("edition_id"), "no_edition"),
            (F.isnull("ncm"), "no_code"),
            (F.isnull("n_isic"), "unlisted"),
            (F.col("n_isic") == 0, "no_isic"),
            (F.col("n_isic") > 1, "several_isic"),
            (F.isnull("rated_isic"), "unrated"),
        ],
        "several_classes",
    )
    unmapped = join_lookup(traded_products, product_classes, PRODUCT_KEYS).filter(
        F.isnull("ocde_class")
    )
    return unmapped.select(*PRODUCT_KEYS, reason.alias("reason"), *measures)


def find_observed_edges(
    lines: DataFrame, industries: DataFrame, register: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Derive edges from exported products' ISIC classes to their exporters' declared CNAE classes."""
    declared_classes = register.select(
        *ESTABLISHMENT_YEAR_KEYS,
        *EDITION_KEYS,
        ancestor("cnae", CLASS_WIDTH).alias("cnae"),
    )
    exports = aggregate_exports(lines, *_TRADER_YEAR_JOIN_KEYS, *PRODUCT_KEYS)
    exports_with_isic = equi_join(
        exports, industries.filter(F.isnotnull("isic")), PRODUCT_KEYS, nulls_match=False
    )
    join_keys = {**_TRADER_YEAR_JOIN_KEYS, "edition_id": "edition_id"}
    edges = materialize(
        equi_join(
            exports_with_isic,
            declared_classes.filter(F.isnotnull("cnae")),
            join_keys,
            nulls_match=False,
        )
        .groupBy(*EDGE_KEYS)
        .agg(
            F.count_distinct("establishment_id").alias("n_exporters"),
            F.sum("value_cents").alias("value_cents"),
        )
    )
    edges_with_cardinality = with_cardinality(edges, "isic", "cnae", EDITION_KEYS)
    return edges_with_cardinality.join(
        distinct_edges(bridge), EDGE_KEYS, "left"
    ).select(
        *edges.columns,
        F.col("cardinality").alias("cardinalidade"),
        F.isnotnull("n_rows").alias("in_bridge"),
    )


def allocate_exports(
    lines: DataFrame,
    industries: DataFrame,
    register: DataFrame,
    bridge: DataFrame,
    iterations: int = IPF_ITERATIONS,
) -> DataFrame:
    """Allocate exports to class-level edges using iterative proportional fitting (IPF).

    The margins are payroll per CNAE class and exports per ISIC class.
    """
    exports = (
        equi_join(
            aggregate_exports(lines, *PRODUCT_KEYS),
            disable_broadcast(industries),
            PRODUCT_KEYS,
            nulls_match=False,
        )
        .groupBy(*ISIC_CODE_KEYS)
        .agg(F.sum("value_cents").alias("exports"))
        .filter("exports > 0")
    )
    payroll = (
        aggregate_register(
            register, *EDITION_KEYS, ancestor("cnae", CLASS_WIDTH).alias("cnae")
        )
        .filter("payroll_cents > 0")
        .select(*CODE_KEYS, "payroll_cents")
    )
    edges = distinct_edges(bridge).select(*EDGE_KEYS)
    cells = equi_join(
        equi_join(edges, disable_broadcast(payroll), CODE_KEYS),
        disable_broadcast(exports),
        ISIC_CODE_KEYS,
    )
    margins = Margin("cnae", "payroll_cents"), Margin("isic", "exports")
    fitted = fit_margins(cells, EDITION_KEYS, margins, iterations, "export_cents")
    return fitted.select(*EDGE_KEYS, "export_cents")


def build_trader_sketches(lines: DataFrame, industries: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the traders in each division, flow and year."""
    traders = (
        filter_valid_lines(lines)
        .select(*PRODUCT_KEYS, "flow", *_TRADER_YEAR_JOIN_KEYS)
        .distinct()
    )
    return (
        with_division(traders, industries)
        .dropna(subset=["isic_divisao", "establishment_id"])
        .groupBy("isic_divisao", "flow", "trade_year")
        .agg(F.hll_sketch_agg("establishment_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_distinct_traders(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads into approximate distinct trader counts.

    Each division and flow gets one row per year, plus an all-years rollup with a null year.
    """
    rollup_year = F.explode(F.array("trade_year", F.lit(None)))
    return (
        sketches.withColumn("trade_year", rollup_year)
        .groupBy("isic_divisao", "flow", "trade_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_traders"))
    )

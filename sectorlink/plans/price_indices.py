"""Chained annual indices that decompose trade growth into price and volume.

A product's price is its annual value per kilogram. Lines are aggregated per product before any
join or window, which avoids skew by reducing a dominant product to one row per year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import total
from sectorlink.plans.sheets import PRODUCT_KEYS
from sectorlink.plans.trade import deduplicate_valid_lines, classify_lines

SERIES_KEYS = ["flow", "ocde_class"]

_INDEX_BASE = 100.0
_AMOUNT_COLUMNS = "value_cents", "net_kg"


def compute_price_volume_index(
    lines: DataFrame, product_classes: DataFrame
) -> DataFrame:
    """Compute the chained price index and deflated volume index for each flow and class.

    Both indices start at 100. A year without a price link carries the price index forward.
    """
    cumulative_window = Window.partitionBy(*SERIES_KEYS).orderBy("trade_year")
    price_level = F.product(F.coalesce("price_link", F.lit(1.0))).over(
        cumulative_window
    )
    growth = F.col("value_cents") / F.first("value_cents").over(cumulative_window)
    indices = {
        "price_index": _INDEX_BASE * price_level,
        "volume_index": _INDEX_BASE * growth / price_level,
    }
    return compute_fisher_links(
        aggregate_products_by_year(lines, product_classes)
    ).withColumns(indices)


def aggregate_products_by_year(
    lines: DataFrame, product_classes: DataFrame
) -> DataFrame:
    """Sum value and weight by series, product and year, using lines where both are positive."""
    sum_exprs = [F.sum(name).alias(name) for name in _AMOUNT_COLUMNS]
    group_keys = [*PRODUCT_KEYS, "flow", "trade_year"]
    priced_lines = deduplicate_valid_lines(
        lines.filter("value_cents > 0 and net_kg > 0"), *group_keys, "net_kg"
    )
    edition_totals = (
        priced_lines.filter(F.isnotnull("ncm")).groupBy(*group_keys).agg(*sum_exprs)
    )
    classified = classify_lines(edition_totals, product_classes)
    return classified.groupBy(*SERIES_KEYS, "ncm", "trade_year").agg(*sum_exprs)


def compute_fisher_links(products: DataFrame) -> DataFrame:
    """Compute each year's Fisher price link against the previous year in which its series traded.

    The link is the geometric mean of the Laspeyres and Paasche indices, both restricted to
    products traded in both years. It is null if there are no such products.
    """
    product_window = Window.partitionBy(*SERIES_KEYS, "ncm").orderBy("trade_year")
    lagged = products.withColumn(
        "old", F.lag(F.struct("trade_year", *_AMOUNT_COLUMNS)).over(product_window)
    )
    value = F.col("value_cents")
    previous_value = F.col("old.value_cents")
    weight_ratio = F.col("net_kg") / F.col("old.net_kg")
    terms = {
        "n_matched": F.lit(1),
        "old_basket_then": previous_value,
        "old_basket_now": value / weight_ratio,
        "new_basket_then": previous_value * weight_ratio,
        "new_basket_now": value,
    }
    # Aggregate to one row per year pair, so each series fits in a single window partition.
    by_year_pair = lagged.groupBy(
        *SERIES_KEYS, "trade_year", F.col("old.trade_year").alias("old_year")
    )
    pair_totals = by_year_pair.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("trade_year")
    previous_year = F.max("trade_year").over(
        series_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    matched_sums = {
        name: total(F.when(F.col("is_matched"), F.col(name))) for name in terms
    }
    laspeyres = F.try_divide(
        matched_sums["old_basket_now"], matched_sums["old_basket_then"]
    )
    paasche = F.try_divide(
        matched_sums["new_basket_now"], matched_sums["new_basket_then"]
    )
    return (
        pair_totals.withColumn("is_matched", F.col("old_year") == previous_year)
        .groupBy(*SERIES_KEYS, "trade_year")
        .agg(
            F.sum("new_basket_now").alias("value_cents"),
            matched_sums["n_matched"].alias("n_matched"),
            F.sqrt(laspeyres * paasche).alias("price_link"),
        )
    )

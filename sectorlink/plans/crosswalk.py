"""Build the crosswalk and its derived views, such as reverse lookups and higher-level mappings."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import sorted_set
from sectorlink.functions.codes import clean_code, is_section
from sectorlink.functions.logic import any_of
from sectorlink.functions.text import empty_to_null, trim_whitespace
from sectorlink.operators.asof import as_of_join
from sectorlink.operators.cardinality import with_cardinality
from sectorlink.operators.columns import columns_with_prefix, union_by_name
from sectorlink.operators.groups import with_group_totals
from sectorlink.operators.hierarchy import (
    expand_code_ancestors,
    inherit_from_nearest_ancestor,
    prefix_join,
)
from sectorlink.operators.joins import (
    assemble_crosswalk,
    equi_join,
    left_join,
    join_lookup,
    disable_broadcast,
)
from sectorlink.plans.rule_data import (
    DIVISION_WIDTH,
    GROUP,
    LISTED_LEVELS,
    SUBCLASS_WIDTH,
)
from sectorlink.plans.sheets import (
    CODE_KEYS,
    EDGE_KEYS,
    EDITION_KEYS,
    ISIC_CODE_KEYS,
    PRODUCT_KEYS,
    SHEET_ROW_KEYS,
    clean_taxonomy,
    distinct_edges,
    listed_codes,
)
from sectorlink.workspace import materialize

LIST_SEPARATOR = " + "

_SECTION_SLICE_ROWS = 4096


class Target(NamedTuple):
    """A classification that national codes map to, with its short name and scalar and array columns."""

    name: str
    value: str
    values: str

    @property
    def origin(self) -> str:
        """Name of the column holding the ancestor code that this mapping is inherited from."""
        return f"{self.name}_from"


ACTIVITY_TARGET = Target("scnt", "scnt_ativ", "scnt_codes")
ISIC_TARGET = Target("isic", "isic", "isic_codes")
INTENSITY_TARGET = Target("ocde", "ocde_class", "ocde_classes")

# One mapping table per target. Each has the join keys edition_id and cnae.
Mappings = dict[Target, DataFrame]


def build_crosswalk_mappings(
    accounts: DataFrame, bridge: DataFrame, evidence: DataFrame | None = None
) -> Mappings:
    """Build mapping tables keyed by national code from the cleaned sheets and optional rule evidence."""
    mappings = {
        target: sheet.select(*CODE_KEYS, *columns_with_prefix(sheet, target.name))
        for target, sheet in ((ACTIVITY_TARGET, accounts), (ISIC_TARGET, bridge))
    }
    if evidence is not None:
        mappings[INTENSITY_TARGET] = evidence.select(
            *EDITION_KEYS, F.col(GROUP).alias("cnae"), "ocde_class"
        )
    return mappings


def link_codes(
    taxonomy: DataFrame, mappings: Mappings, split_hot_keys: bool = True
) -> DataFrame:
    """Build the long crosswalk, with one row per taxonomy row and combination of exact matches.

    Mappings are not inherited from parent codes, and the joins are null-safe. All three joins are
    partitioned by edition and code, so even null codes are distributed across editions.
    """
    if split_hot_keys:
        return assemble_crosswalk(taxonomy, list(mappings.values()), CODE_KEYS)
    return reduce(partial(left_join, on=CODE_KEYS), mappings.values(), taxonomy)


def _union_mappings(mappings: Mappings) -> DataFrame:
    """Union the mappings as (edition_id, cnae, target_column, target_value), keeping duplicates.

    Crosswalk summaries use this to avoid the row fan-out of joining the mappings.
    """
    return union_by_name(
        table.select(
            *CODE_KEYS,
            F.lit(target.value).alias("target_column"),
            F.col(target.value).alias("target_value"),
        )
        for target, table in mappings.items()
    )


def _value_for_target(target: Target) -> Column:
    return F.when(F.col("target_column") == target.value, F.col("target_value"))


def get_distinct_links(taxonomy: DataFrame, mappings: Mappings) -> DataFrame:
    """Return the distinct links of the long crosswalk for non-empty codes."""
    links = _union_mappings(mappings).filter(F.isnotnull("target_value")).distinct()
    return equi_join(links, listed_codes(taxonomy), CODE_KEYS, "semi")


def _collect_target_values(mappings: Mappings) -> DataFrame:
    """Return one row per mapped code, with a sorted array per target, or null if it has no links."""
    arrays = {
        target.values: sorted_set(_value_for_target(target)) for target in mappings
    }
    agg_exprs = [
        F.when(F.size(values) > 0, values).alias(name)
        for name, values in arrays.items()
    ]
    return _union_mappings(mappings).groupBy(*CODE_KEYS).agg(*agg_exprs)


def _inherited_columns(mappings: Mappings) -> list[Column]:
    empty_array = F.array().cast("array<string>")
    columns = []
    for target in mappings:
        columns += [
            F.col(target.origin),
            F.coalesce(target.values, empty_array).alias(target.values),
        ]
    return columns


def inherit_mappings(codes: DataFrame, mappings: Mappings) -> DataFrame:
    """Resolve each distinct code's values per target, falling back to its nearest mapped ancestor."""
    origins = {target.values: target.origin for target in mappings}
    keys_df = codes.select(*CODE_KEYS).distinct()
    lookup = _collect_target_values(mappings)
    inherited = inherit_from_nearest_ancestor(
        keys_df, lookup, "cnae", EDITION_KEYS, origins, by_branch=True
    )
    return inherited.select(*CODE_KEYS, *_inherited_columns(mappings))


def harmonize(records: DataFrame, codes: DataFrame, mappings: Mappings) -> DataFrame:
    """Join the inherited mappings to coded records without dropping or duplicating rows.

    ``codes`` must contain every code in ``records`` and should be cheap to scan.
    """
    return left_join(records, inherit_mappings(codes, mappings), CODE_KEYS)


def build_reverse_links(taxonomy: DataFrame, mappings: Mappings) -> DataFrame:
    """List the national codes, activities and classes linked to each international code."""

    def concat_distinct(array_col: str) -> Column:
        values = F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))
        return empty_to_null(F.array_join(values, LIST_SEPARATOR))

    return (
        _collect_target_values(mappings)
        .join(disable_broadcast(listed_codes(taxonomy)), CODE_KEYS)
        .withColumn("isic", F.explode(ISIC_TARGET.values))
        .groupBy(*ISIC_CODE_KEYS)
        .agg(
            F.count("*").alias("n_cnae"),
            F.array_join(sorted_set("cnae"), LIST_SEPARATOR).alias("cnae_list"),
            concat_distinct(ACTIVITY_TARGET.values).alias("scnt_list"),
            concat_distinct(INTENSITY_TARGET.values).alias("ocde_list"),
        )
    )


def measure_coverage(taxonomy: DataFrame, mappings: Mappings) -> DataFrame:
    """Compute the long crosswalk's mapping coverage and row counts per edition and code length.

    A code's row count is the product of its match counts, so the joins never need to run.
    """
    n_rows = F.count_if(F.isnull("target_column"))
    for target in mappings:
        n_rows *= F.greatest(
            F.count_if(F.col("target_column") == target.value), F.lit(1)
        )
    flags = {
        f"n_with_{target.name}": F.count(_value_for_target(target)) > 0
        for target in mappings
    }
    code_stats = (
        union_by_name([taxonomy.select(*CODE_KEYS), _union_mappings(mappings)])
        .filter(F.isnotnull("cnae"))
        .groupBy(*CODE_KEYS)
        .agg(
            n_rows.alias("code_rows"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .filter("code_rows > 0")
    )
    return code_stats.groupBy(*EDITION_KEYS, F.length("cnae").alias("code_length")).agg(
        F.sum("code_rows").alias("n_rows"),
        F.count("*").alias("n_codes"),
        *(F.count_if(name).alias(name) for name in flags),
        F.count_if(~any_of(map(F.col, flags))).alias("n_unmapped"),
        F.max("code_rows").alias("max_rows_per_code"),
    )


def link_activities_to_divisions(taxonomy: DataFrame, mappings: Mappings) -> DataFrame:
    """Link accounts activities to international divisions through the subclasses they share."""
    subclasses = taxonomy.filter(F.length("cnae") == SUBCLASS_WIDTH)
    divisions = F.transform(
        ISIC_TARGET.values, lambda isic: F.substring(isic, 1, DIVISION_WIDTH)
    )
    links = (
        inherit_mappings(subclasses, mappings)
        .withColumn("scnt_ativ", F.explode(ACTIVITY_TARGET.values))
        .withColumn("isic_divisao", F.explode(F.array_distinct(divisions)))
        .groupBy(*EDITION_KEYS, "scnt_ativ", "isic_divisao")
        .agg(F.count("*").alias("n_subclasses"))
    )
    profiled = with_cardinality(
        materialize(links), "scnt_ativ", "isic_divisao", EDITION_KEYS
    )
    return profiled.select(*links.columns, F.col("cardinality").alias("cardinalidade"))


def get_mission_codes(missions: DataFrame) -> DataFrame:
    """Return the distinct national codes of each mission, with punctuation removed."""
    return (
        missions.select(*EDITION_KEYS, clean_code("cnae").alias("cnae"), "missao")
        .dropna()
        .distinct()
    )


def link_products(
    products: DataFrame, bridge: DataFrame, missions: DataFrame
) -> DataFrame:
    """Join products to national codes through the bridge, then to missions by code prefix."""
    edges = materialize(distinct_edges(bridge).select(*EDGE_KEYS))
    code_missions = prefix_join(
        edges.select(*CODE_KEYS), get_mission_codes(missions), "cnae", EDITION_KEYS
    )
    product_codes = (
        products.filter(F.isnotnull("ncm")).select(*PRODUCT_KEYS, "isic").distinct()
    )
    linked = left_join(product_codes, edges, ISIC_CODE_KEYS)
    with_counts = with_group_totals(
        linked, PRODUCT_KEYS, n_cnae=F.count_distinct("cnae")
    )
    return join_lookup(
        with_counts, code_missions.select(*CODE_KEYS, "missao").distinct(), CODE_KEYS
    ).select(*PRODUCT_KEYS, "isic", "cnae", "missao", "n_cnae")


def flatten_taxonomy(raw_long: DataFrame) -> DataFrame:
    """Return one row per subclass, with the code and description of each of its ancestors.

    Section codes have no digits, so a subclass is assigned to the nearest preceding section row.
    """
    first_row_aggs = F.min("row_no").alias("row_no"), F.min_by(
        "cnae_descr", "row_no"
    ).alias("descr")
    codes = materialize(
        clean_taxonomy(raw_long).groupBy(*CODE_KEYS).agg(*first_row_aggs)
    )

    section_code = trim_whitespace("cnae")
    sections = raw_long.filter(is_section(section_code)).select(
        *SHEET_ROW_KEYS,
        F.struct("row_no", section_code.alias("cnae_secao")).alias("section"),
    )
    subclasses = codes.filter(F.length("cnae") == SUBCLASS_WIDTH)
    flattened = (
        as_of_join(
            subclasses, sections, EDITION_KEYS, "row_no", "section", _SECTION_SLICE_ROWS
        )
        .transform(expand_code_ancestors, "cnae", LISTED_LEVELS)
        .withColumnRenamed("descr", "cnae_subclasse_descr")
    )
    for level, width in LISTED_LEVELS.items():
        if width < SUBCLASS_WIDTH:
            ancestors = codes.filter(F.length("cnae") == width).select(
                *CODE_KEYS, "descr"
            )
            flattened = left_join(
                flattened, ancestors.toDF(*EDITION_KEYS, level, f"{level}_descr")
            )
    level_cols = [name for level in LISTED_LEVELS for name in (level, f"{level}_descr")]
    return flattened.select(*EDITION_KEYS, "section.cnae_secao", *level_cols)

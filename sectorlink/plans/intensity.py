"""Map R&D intensity classes from ISIC codes to CNAE groups and to products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import single_distinct_value
from sectorlink.functions.logic import case_when
from sectorlink.operators.cardinality import (
    flag_unambiguous,
    filter_one_to_one_edges,
    with_cardinality,
)
from sectorlink.operators.hierarchy import inherit_from_nearest_ancestor
from sectorlink.operators.joins import (
    left_join,
    left_join_to_many,
    join_lookup,
    disable_broadcast,
)
from sectorlink.operators.ordering import add_row_numbers
from sectorlink.operators.rules import (
    Lookup,
    Rule,
    RuleLists,
    classify_with_fallback,
    label_by_rules,
)
from sectorlink.plans.rule_data import (
    ALIAS_RULES,
    DIVISION,
    DIVISION_WIDTH,
    EXCEPTION_RULES,
    GROUP,
    MANUFACTURING_SECTION,
    NOT_TYPICAL,
    TYPICAL,
)
from sectorlink.plans.sheets import (
    EDGE_KEYS,
    EDITION_KEYS,
    ISIC_CODE_KEYS,
    PRODUCT_KEYS,
    SHEET_ROW_KEYS,
)

EDITION_GROUP_KEYS = ["edition_id", GROUP]

# Evidence columns in priority order, mapped to their ``decided_by`` labels.
DECISION_RULE_LABELS = {
    "regra_tipica_grupo": "group",
    "regra_tipica_divisao": "division",
    "regra_atipica": "exception",
}


def get_manufacturing_groups(wide_taxonomy: DataFrame) -> DataFrame:
    """Return each edition's manufacturing groups, with one row per distinct description."""
    manufacturing = wide_taxonomy.filter(F.col("cnae_secao") == MANUFACTURING_SECTION)
    return manufacturing.select(
        *EDITION_KEYS, DIVISION, GROUP, "cnae_grupo_descr"
    ).distinct()


def add_sector_aliases(
    wide_taxonomy: DataFrame, aliases: RuleLists = ALIAS_RULES
) -> DataFrame:
    """Return the manufacturing groups labeled with their sector aliases."""
    return label_by_rules(get_manufacturing_groups(wide_taxonomy), aliases)


def rated_edges(ratings: DataFrame, bridge: DataFrame) -> DataFrame:
    """Left join intensity ratings to the bridge by ISIC code. Unmatched rows get a null ``cnae``."""
    edges = bridge.select(*EDGE_KEYS, F.col("row_no").alias("bridge_row_no"))
    return left_join_to_many(
        ratings.select(*SHEET_ROW_KEYS, "isic", "ocde_class"), edges, ISIC_CODE_KEYS
    )


def profile_edges(edges: DataFrame) -> DataFrame:
    """Add each edge's source and target counts, cardinality and typical (one-to-one) status."""
    profiled = with_cardinality(edges, "isic", "cnae", EDITION_KEYS).withColumnsRenamed(
        {
            "n_targets": "n_cnae_por_isic",
            "n_sources": "n_isic_por_cnae",
            "cardinality": "cardinalidade",
        }
    )
    status = flag_unambiguous(F.col("cardinalidade"), TYPICAL, NOT_TYPICAL)
    return profiled.withColumn("status", status)


def list_rated_edges(edges: DataFrame) -> DataFrame:
    """Profile the rated edges, counting duplicates, and number them in lexicographic ISIC order."""
    sort_order = [F.asc_nulls_last("isic"), "row_no", "bridge_row_no"]
    profiled = profile_edges(edges)
    return add_row_numbers(profiled, sort_order, "sort_pos", EDITION_KEYS).select(
        *EDITION_KEYS,
        "sort_pos",
        "isic",
        "ocde_class",
        "cnae",
        "n_isic_por_cnae",
        "n_cnae_por_isic",
        "cardinalidade",
        "status",
    )


def _apply_fallback_rules(
    groups: DataFrame,
    group_edges: DataFrame,
    division_edges: DataFrame,
    exceptions: Sequence[Rule],
) -> DataFrame:
    steps = (
        Lookup(
            disable_broadcast(group_edges),
            {"edition_id": "edition_id", GROUP: "cnae"},
            "ocde_class",
        ),
        Lookup(
            disable_broadcast(division_edges),
            {"edition_id": "edition_id", DIVISION: "cnae"},
            "ocde_class",
        ),
        exceptions,
    )
    return classify_with_fallback(
        groups, dict(zip(DECISION_RULE_LABELS, steps, strict=True)), "ocde_class"
    )


def classify_groups(
    wide_taxonomy: DataFrame,
    ratings: DataFrame,
    bridge: DataFrame,
    exceptions: Sequence[Rule] = EXCEPTION_RULES,
    aliases: RuleLists = ALIAS_RULES,
) -> DataFrame:
    """Classify manufacturing groups by the published method, keeping each rule's evidence.

    A group takes the class of any rated edge that matches it, falling back to a one-to-one edge
    to its division and then to the exception rules. Multiple matching edges produce multiple rows.
    """
    edges = rated_edges(ratings, bridge).select(*EDGE_KEYS, "ocde_class")
    return classify_by_edges(
        get_manufacturing_groups(wide_taxonomy), edges, exceptions, aliases
    )


def classify_by_edges(
    groups: DataFrame,
    edges: DataFrame,
    exceptions: Sequence[Rule] = EXCEPTION_RULES,
    aliases: RuleLists = ALIAS_RULES,
) -> DataFrame:
    """Apply the ``classify_groups`` rules to groups and rated edges materialized by the caller."""
    one_to_one_edges = filter_one_to_one_edges(edges, "isic", "cnae", EDITION_KEYS)
    evidence = _apply_fallback_rules(groups, edges, one_to_one_edges, exceptions)
    if not aliases:
        return evidence
    group_aliases = label_by_rules(groups, aliases).select(
        *EDITION_GROUP_KEYS, *aliases
    )
    return left_join(evidence, disable_broadcast(group_aliases))


def classify_groups_strictly(
    wide_taxonomy: DataFrame,
    edges: DataFrame,
    exceptions: Sequence[Rule] = EXCEPTION_RULES,
) -> DataFrame:
    """Return exactly one classified row per manufacturing group, using only one-to-one edges.

    Unlike in the published method, duplicate rows do not make an edge ambiguous.
    """
    edges = edges.select(*EDGE_KEYS, "ocde_class").dropna().distinct()
    one_to_one_edges = filter_one_to_one_edges(edges, "isic", "cnae", EDITION_KEYS)
    groups = (
        get_manufacturing_groups(wide_taxonomy)
        .filter(F.isnotnull(GROUP))
        .select(
            *EDITION_GROUP_KEYS, F.substring(GROUP, 1, DIVISION_WIDTH).alias(DIVISION)
        )
        .distinct()
    )
    decision_cases = (
        (F.isnotnull(rule), label) for rule, label in DECISION_RULE_LABELS.items()
    )
    return _apply_fallback_rules(
        groups, one_to_one_edges, one_to_one_edges, exceptions
    ).select(
        *EDITION_GROUP_KEYS,
        "ocde_class",
        case_when(decision_cases, "unclassified").alias("decided_by"),
    )


def resolve_group_classes(evidence: DataFrame) -> DataFrame:
    """Aggregate the evidence to one row per group, so joining it to records cannot fan out.

    ``ocde_class`` is null unless the group has exactly one distinct class. ``decided_by`` holds
    the deciding rule or the reason for the null.
    """
    min_class = F.min("ocde_class")
    max_class = F.max("ocde_class")
    decision_cases = [
        (min_class.isNull(), "unclassified"),
        (min_class != max_class, "ambiguous"),
    ]
    decision_cases += [
        (F.count(rule) > 0, label) for rule, label in DECISION_RULE_LABELS.items()
    ]
    return (
        evidence.filter(F.isnotnull(GROUP))
        .groupBy(*EDITION_GROUP_KEYS)
        .agg(
            single_distinct_value("ocde_class").alias("ocde_class"),
            case_when(decision_cases).alias("decided_by"),
            F.count_distinct("ocde_class").alias("n_classes"),
        )
    )


def classify_subclasses(
    wide_taxonomy: DataFrame, group_classes: DataFrame, aliases: RuleLists = ALIAS_RULES
) -> DataFrame:
    """Add the intensity class and sector aliases to the manufacturing rows of the wide crosswalk."""
    is_manufacturing = (F.col("cnae_secao") == MANUFACTURING_SECTION) & F.isnotnull(
        GROUP
    )
    return label_by_rules(
        join_lookup(wide_taxonomy, group_classes, EDITION_GROUP_KEYS), aliases
    ).select(
        *SHEET_ROW_KEYS,
        GROUP,
        "cnae_subclasse",
        F.when(is_manufacturing, F.col("n_classes")).otherwise(0).alias("n_classes"),
        *(
            F.when(is_manufacturing, F.col(name)).alias(name)
            for name in ["ocde_class", *aliases]
        ),
    )


def get_product_industries(products: DataFrame) -> DataFrame:
    """Return one row per product, with its ISIC code if it has exactly one."""
    isic_codes = F.collect_set("isic")
    return (
        products.filter(F.isnotnull("ncm"))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.size(isic_codes).cast("long").alias("n_isic"),
            F.when(F.size(isic_codes) == 1, isic_codes[0]).alias("isic"),
        )
    )


def classify_products(industries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign each product the intensity class of the nearest rated ancestor of its ISIC code.

    A code with conflicting ratings yields null, with no fallback to a shorter prefix. Each
    distinct ISIC code is resolved once, so product rows are never exploded by prefix.
    """
    ratings_by_code = (
        ratings.dropna(subset=["isic", "ocde_class"])
        .groupBy(*ISIC_CODE_KEYS)
        .agg(
            F.struct(single_distinct_value("ocde_class").alias("ocde_class")).alias(
                "rating"
            )
        )
    )
    codes = industries.select(*ISIC_CODE_KEYS).distinct()
    inherited = inherit_from_nearest_ancestor(
        codes, ratings_by_code, "isic", EDITION_KEYS, {"rating": "rated_isic"}
    )
    class_lookup = inherited.select(*ISIC_CODE_KEYS, "rated_isic", "rating.ocde_class")
    return join_lookup(industries, disable_broadcast(class_lookup), ISIC_CODE_KEYS)

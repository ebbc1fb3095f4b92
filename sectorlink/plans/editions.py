"""Change detection and code lineage across editions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.functions.aggregates import single_distinct_value
from sectorlink.functions.logic import case_when
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.graphs import find_roots
from sectorlink.operators.hierarchy import inherit_from_nearest_ancestor
from sectorlink.operators.joins import (
    equi_join,
    left_join,
    salted_join,
    disable_broadcast,
)
from sectorlink.plans.sheets import CODE_KEYS, EDITION_KEYS, listed_codes
from sectorlink.workspace import materialize

_PREDECESSOR_JOIN_KEYS = {"predecessor_id": "edition_id"}


def compare_with_predecessors(
    items: DataFrame,
    editions: DataFrame,
    keys: Sequence[str],
    wording: str | None = None,
) -> DataFrame:
    """Return the items added, removed or reworded in each edition relative to its predecessor.

    ``items`` has one row per edition and ``keys``. If given, the ``wording`` column is returned as
    ``old_<wording>`` and ``new_<wording>``. Editions are compared only if both have items.
    """
    items = materialize(items)
    nonempty_ids = items.select(*EDITION_KEYS).distinct()
    revisions = equi_join(
        editions.select(*EDITION_KEYS, "predecessor_id"),
        nonempty_ids,
        EDITION_KEYS,
        "semi",
    )
    revisions = equi_join(revisions, nonempty_ids, _PREDECESSOR_JOIN_KEYS, "semi")

    content = F.struct(F.col(wording) if wording else F.lit(True))
    new = items.select(*EDITION_KEYS, *keys, content.alias("new"))
    old = items.select(
        F.col("edition_id").alias("predecessor_id"), *keys, content.alias("old")
    )
    # Salt the join to avoid skew: a predecessor's items fan out to the many editions that revise it.
    baseline = salted_join(old, revisions, ["predecessor_id"], keys).drop(
        "predecessor_id"
    )
    changes = new.join(baseline, [*EDITION_KEYS, *keys], "full").filter(
        ~F.equal_null("old", "new")
    )

    change_kind = case_when(
        [(F.isnull("old"), "added"), (F.isnull("new"), "removed")], "reworded"
    )
    sides = ("old", "new") if wording else ()
    return equi_join(changes, revisions, EDITION_KEYS).select(
        *revisions.columns,
        *keys,
        change_kind.alias("change_kind"),
        *(F.col(side)[wording].alias(f"{side}_{wording}") for side in sides),
    )


def find_changed_codes(taxonomy: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the codes added, removed or reworded in each edition."""
    codes = listed_codes(taxonomy).withColumnRenamed("cnae_descr", "descr")
    return compare_with_predecessors(codes, editions, ["cnae"], wording="descr")


def find_changed_links(links: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the crosswalk links added or removed in each edition."""
    return compare_with_predecessors(
        links, editions, ["cnae", "target_column", "target_value"]
    )


def trace_code_lineage(taxonomy: DataFrame, editions: DataFrame) -> DataFrame:
    """Trace each code back through consecutive predecessor editions that contain it.

    Only predecessors with a strictly earlier release date are followed, which also prevents cycles.
    """
    release_dates = editions.select(
        *EDITION_KEYS, F.col("released_on").alias("since_date")
    )
    is_earlier = F.col("since_date") < F.col("released_on")
    edges = equi_join(
        editions, release_dates, _PREDECESSOR_JOIN_KEYS, "semi", condition=is_earlier
    )
    codes = left_join(
        listed_codes(taxonomy).select(*CODE_KEYS),
        edges.select(*EDITION_KEYS, "predecessor_id"),
        EDITION_KEYS,
    )
    roots = find_roots(codes, "edition_id", "predecessor_id", scope=["cnae"])
    return left_join(roots, release_dates, {"root": "edition_id"}).select(
        *CODE_KEYS, F.col("root").alias("since_edition_id"), "since_date", "n_steps"
    )


def find_successor_editions(editions: DataFrame) -> DataFrame:
    """Return the highest ``successor_id`` among each edition's later revisions by the same publisher."""
    revisions = editions.select(
        F.col("edition_id").alias("successor_id"),
        F.col("released_on").alias("revised_on"),
        "predecessor_id",
        "publisher",
    )
    keys = {"edition_id": "predecessor_id", "publisher": "publisher"}
    is_later = F.expr("revised_on > released_on")
    later_revisions = equi_join(
        editions, disable_broadcast(revisions), keys, condition=is_later
    )
    return later_revisions.groupBy(*EDITION_KEYS).agg(
        F.max("successor_id").alias("successor_id")
    )


def map_to_next_edition(
    codes: DataFrame, listed: DataFrame, successors: DataFrame
) -> DataFrame:
    """Map distinct codes to their next edition (``successor_id``) and its code (``next_cnae``).

    A code is unchanged if the successor contains it. Otherwise it maps to the only added code with
    the same length and description, falling back to its longest prefix in the successor, then null.
    """
    source_codes = equi_join(codes, successors, EDITION_KEYS)
    candidates = listed.select(
        F.col("edition_id").alias("successor_id"), "cnae", "cnae_descr"
    )
    successor_codes = equi_join(candidates, successors, ["successor_id"])
    added = equi_join(
        successor_codes, disable_broadcast(listed.select(*CODE_KEYS)), CODE_KEYS, "anti"
    )
    match_keys = [*EDITION_KEYS, "cnae_descr", F.length("cnae").alias("width")]
    renumbered = (
        added.dropna()
        .groupBy(*match_keys)
        .agg(single_distinct_value("cnae").alias("new_number"))
    )
    lookup = candidates.withColumn("is_listed", F.lit(True))
    nearest = inherit_from_nearest_ancestor(
        source_codes, lookup, "cnae", ["successor_id"], {"is_listed": "prefix"}
    )
    with_descr = left_join(nearest, disable_broadcast(listed), CODE_KEYS).withColumn(
        "width", F.length("cnae")
    )
    exact_match = F.when(F.col("prefix") == F.col("cnae"), F.col("cnae"))
    next_cnae = F.coalesce(exact_match, "new_number", "prefix").alias("next_cnae")
    return left_join(with_descr, disable_broadcast(renumbered)).select(
        *CODE_KEYS, "successor_id", next_cnae
    )


def _find_recodings(
    codes: DataFrame, listed: DataFrame, successors: DataFrame
) -> DataFrame:
    """Return the ``next`` edition and code for input or listed codes missing from the successor."""
    source_codes = equi_join(
        union_by_name([codes, listed.select(*CODE_KEYS)]).dropna(),
        successors,
        EDITION_KEYS,
    )
    successor_keys = {"successor_id": "edition_id", "cnae": "cnae"}
    removed = equi_join(
        source_codes,
        disable_broadcast(listed.select(*CODE_KEYS)),
        successor_keys,
        "anti",
    )
    recodings = map_to_next_edition(
        removed.select(*CODE_KEYS).distinct(), listed, successors
    )
    next_code = F.struct(
        F.col("successor_id").alias("edition_id"), F.col("next_cnae").alias("cnae")
    )
    return recodings.select(*CODE_KEYS, next_code.alias("next"))


def map_to_latest_edition(
    codes: DataFrame, taxonomy: DataFrame, editions: DataFrame
) -> DataFrame:
    """Map ``codes`` to their ``latest_edition_id`` and ``latest_cnae``, ``n_steps`` editions later.

    An edition has at most one predecessor and one successor, so editions form chains, which are
    traversed once for all their codes. A code only changes when a successor omits it, so the
    traversal skips from one recoding to the next and resolves all codes in O(log n) passes.
    """
    successors = materialize(find_successor_editions(editions))
    edition_ids = union_by_name(
        [
            successors.select(*EDITION_KEYS),
            successors.select("successor_id").toDF(*EDITION_KEYS),
        ]
    )
    chains = find_roots(
        left_join(edition_ids.distinct(), successors), "edition_id", "successor_id"
    )
    chains = materialize(chains.withColumnRenamed("root", "latest_edition_id"))
    listed = materialize(
        listed_codes(equi_join(taxonomy, edition_ids, EDITION_KEYS, "semi"))
    )
    input_codes = materialize(codes.select(*CODE_KEYS).distinct())
    recodings = materialize(_find_recodings(input_codes, listed, successors))

    def with_chain_position(df: DataFrame) -> DataFrame:
        joined = left_join(df, chains, EDITION_KEYS).fillna(0, "n_steps")
        return joined.withColumn(
            "latest_edition_id", F.coalesce("latest_edition_id", "edition_id")
        )

    raw_nodes = union_by_name([input_codes, recodings, recodings.select("next.*")])
    nodes = with_chain_position(
        raw_nodes.groupBy(*CODE_KEYS).agg(F.max("next").alias("next"))
    )
    # Each window partition has at most one row per edition in the chain.
    latest_first = Window.partitionBy("latest_edition_id", "cnae").orderBy("n_steps")
    next_recoding = F.last("next", ignorenulls=True).over(latest_first)
    edges = materialize(
        nodes.select(F.struct(*CODE_KEYS).alias("code"), next_recoding.alias("next"))
    )
    latest_cnae = F.col("root.cnae").alias("latest_cnae")
    resolved = with_chain_position(
        find_roots(edges, "code", "next").select("code.*", latest_cnae)
    )
    return resolved.select(*CODE_KEYS, "latest_edition_id", "latest_cnae", "n_steps")

"""Exact top-k similarity search over word sets, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.operators.groups import top_per_key
from sectorlink.operators.joins import equi_join
from sectorlink.workspace import materialize

# Prevents floating-point error in a product such as 0.1 * 30 from rounding up to the next integer.
_TOLERANCE = 1e-9


def find_best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    blocking_keys: Sequence[str],
    threshold: float,
    limit: int,
) -> DataFrame:
    """Find each query's top ``limit`` candidates within its block by Jaccard similarity.

    Both sides have the ``blocking_keys``, an ``id`` and an array of ``words``. Matches must score
    at least ``threshold``, which must be in (0, 1]. The result has the blocking keys, ``id``,
    ``match_rank``, ``candidate_id`` and ``similarity``; ties go to the lower candidate id.

    Two optimizations reduce the work without losing matches. First, texts are deduplicated into
    token profiles that are compared once: identical queries get the same scores, as do equal-sized
    candidates that differ only in words no query contains. Second, two sets can reach the threshold
    only if they share one of their rarest words (the prefix filter of Chaudhuri et al., 2006), so
    common words generate no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    queries = materialize(queries)
    vocabulary = (
        _explode_words(queries, blocking_keys).groupBy(*blocking_keys, "word").count()
    )
    query_profiles = _build_token_profiles(
        queries, vocabulary, blocking_keys, threshold
    )
    candidate_profiles = _build_token_profiles(
        candidates, vocabulary, blocking_keys, threshold
    )

    profile_keys = [*blocking_keys, "size", "shared"]
    prefix_word = F.explode(F.slice("shared", 1, _prefix_length(threshold))).alias(
        "word"
    )
    left = query_profiles.select(*profile_keys).distinct().select("*", prefix_word)
    # Candidates with the same profile tie for every query, so only the lowest ids can be ranked.
    right = top_per_key(
        candidate_profiles, profile_keys, ["id"], limit, "_place"
    ).select(
        *blocking_keys, prefix_word, F.struct("id", "size", "shared").alias("other")
    )
    overlap = F.array_intersect("shared", "other.shared")
    similarity = F.size(overlap) / (
        F.col("size") + F.col("other.size") - F.size(overlap)
    )
    # A pair appears once per shared prefix word; deduplicate by keeping only the rarest word's row.
    scored = (
        equi_join(left, right, [*blocking_keys, "word"])
        .filter((F.get(overlap, 0) == F.col("word")) & (similarity >= threshold))
        .select(
            *profile_keys,
            F.col("other.id").alias("candidate_id"),
            similarity.alias("similarity")
        )
    )
    top_matches = top_per_key(
        scored,
        profile_keys,
        [F.desc("similarity"), "candidate_id"],
        limit,
        "match_rank",
    )
    return equi_join(query_profiles, top_matches, profile_keys).select(
        *blocking_keys, "id", "match_rank", "candidate_id", "similarity"
    )


def _explode_words(texts: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    word_sets = texts.withColumn("words", F.array_distinct("words")).withColumn(
        "size", F.size("words")
    )
    # explode_outer stops Spark from recomputing the words just to filter out empty arrays.
    return word_sets.select(
        *blocking_keys, "id", "size", F.explode_outer("words").alias("word")
    )


def _build_token_profiles(
    texts: DataFrame,
    vocabulary: DataFrame,
    blocking_keys: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Reduce each text to its ``size`` and the words ``shared`` with any query, rarest first.

    Texts with too few shared words to reach the threshold are dropped.
    """
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))
    return (
        equi_join(
            _explode_words(texts, blocking_keys),
            vocabulary,
            [*blocking_keys, "word"],
            nulls_match=False,
        )
        .groupBy(*blocking_keys, "id", "size")
        .agg(by_frequency["word"].alias("shared"))
        .filter(_prefix_length(threshold) > 0)
    )


def _prefix_length(threshold: float) -> Column:
    min_overlap = F.ceil(F.col("size") * threshold - _TOLERANCE)
    return (F.size("shared") - min_overlap + 1).cast("int")

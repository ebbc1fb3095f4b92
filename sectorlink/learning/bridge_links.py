"""Link prediction for national codes that have no international counterpart in a bridge.

Each candidate link has five features. To learn their weights, the links of some mapped codes are
masked and treated as missing: a logistic regression is trained on half of those codes and evaluated
on the other half. Editions overlap, so a link masked in one edition can leak from another. Some
codes are therefore masked in all editions, and their accuracy is reported separately.
Proposals for the codes that are actually unmapped use all known links.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.codes import digits_only
from sectorlink.functions.logic import if_else
from sectorlink.functions.text import words
from sectorlink.learning.classifier import is_held_out, save_model
from sectorlink.operators.columns import union_by_name
from sectorlink.operators.groups import top_per_key, with_group_totals
from sectorlink.operators.joins import equi_join, left_join, disable_broadcast
from sectorlink.operators.similarity import find_best_matches
from sectorlink.plans.rule_data import CLASS_WIDTH, DIVISION_WIDTH, GROUP_WIDTH
from sectorlink.plans.sheets import CODE_KEYS, EDGE_KEYS, EDITION_KEYS, listed_codes
from sectorlink.sources.store import StoredTable
from sectorlink.workspace import materialize, materialize_concurrently

PROPOSALS_PER_CODE = 3
HOLDOUT_PERCENT = 10
MIN_TITLE_SIMILARITY = 0.3

# All features are in the range [0, 1].
FEATURE_COLUMNS = [
    "same_code",  # fraction of this code's links, across editions, that point to the candidate
    "same_wording",  # the same fraction, over links of codes with this description
    "title_similarity",  # word overlap between the description and the candidate's title
    "same_digits",  # whether the code, without its check digit, equals the candidate
    "parents_linked",  # whether the edition links the parents of the two codes
]

_LINKED_WIDTHS = [DIVISION_WIDTH, GROUP_WIDTH, CLASS_WIDTH]


def propose_links(
    taxonomy: DataFrame, bridge: DataFrame, folder: str, limit: int = PROPOSALS_PER_CODE
) -> DataFrame:
    """Rank candidate ISIC codes for each taxonomy division, group and class missing from its bridge.

    Each proposal includes its ``probability`` and features for manual review. Codes that match on
    no feature get no proposals. The model and its holdout ``accuracy`` are saved under ``folder``.
    """
    links = materialize(
        bridge.filter(F.length("cnae").isin(_LINKED_WIDTHS))
        .groupBy(*EDGE_KEYS)
        .agg(
            *(
                F.min_by(column, "row_no").alias(column)
                for column in ("cnae_descr", "isic_descr")
            )
        )
    )
    is_masked_globally = is_held_out("cnae", percent=HOLDOUT_PERCENT)
    is_masked = is_masked_globally | is_held_out(*CODE_KEYS, percent=HOLDOUT_PERCENT)
    train_test_split = if_else(
        is_held_out(F.lit("scoring"), "cnae", percent=50), "scoring", "fitting"
    )
    role = F.when(F.isnull("covered"), "missing").when(is_masked, train_test_split)
    codes = listed_codes(taxonomy).filter(F.length("cnae").isin(_LINKED_WIDTHS))
    mapped_codes = disable_broadcast(
        links.select(*CODE_KEYS, F.lit(True).alias("covered")).distinct()
    )
    query_codes = materialize(
        left_join(codes, mapped_codes)
        .select(*codes.columns, role.alias("role"))
        .dropna(subset="role")
    )
    ground_truth = links.select(*EDGE_KEYS, F.lit(1.0).alias("label"))
    valid_links = links.filter(digits_only("isic") == F.col("isic"))
    titles = materialize(_get_isic_titles(valid_links))
    is_missing = F.col("role") == "missing"
    inference_features = build_candidate_features(
        query_codes.filter(is_missing), valid_links, titles, limit
    )
    masked_features = build_candidate_features(
        query_codes.filter(~is_missing), valid_links.filter(~is_masked), titles, limit
    )
    features = union_by_name(
        materialize_concurrently(inference_features, masked_features)
    )
    candidates = left_join(features, disable_broadcast(ground_truth)).fillna(
        0.0, "label"
    )

    order_by = [F.desc("probability"), "isic"]
    scored = _score_candidates(materialize(candidates), f"{folder}/model")
    ranked = top_per_key(scored, CODE_KEYS, order_by, limit, "proposal_rank")
    accuracy = (
        left_join(
            query_codes.filter("role = 'scoring'"),
            disable_broadcast(ranked.filter("proposal_rank = 1")),
        )
        .fillna(0.0, "label")
        .groupBy(is_masked_globally.alias("hidden_everywhere"))
        .agg(F.count("*").alias("n_held_out"), F.avg("label").alias("accuracy"))
    )
    StoredTable(taxonomy.sparkSession, f"{folder}/accuracy").replace(accuracy)
    proposals = ranked.filter("role = 'missing'")
    return proposals.select(
        *CODE_KEYS, "proposal_rank", "isic", "probability", *FEATURE_COLUMNS
    )


def _score_candidates(candidates: DataFrame, model_folder: str) -> DataFrame:
    """Fit and save a logistic regression, and add each candidate's predicted ``probability``.

    Training needs both positive and negative examples; otherwise the feature mean is used instead.
    """
    vectorized = candidates.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    training_set = vectorized.filter("role = 'fitting'")
    if training_set.select("label").distinct().count() < 2:
        return candidates.withColumn(
            "probability", sum(map(F.col, FEATURE_COLUMNS)) / len(FEATURE_COLUMNS)
        )
    model = LogisticRegression(regParam=0.01, maxIter=25).fit(training_set)
    save_model(candidates.sparkSession, model, model_folder)
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(vectorized).select(*candidates.columns, probability)


def _get_isic_titles(links: DataFrame) -> DataFrame:
    """Return each ISIC code found in any bridge with its most frequent ``title``."""
    most_frequent_title = F.max(
        F.struct(F.isnotnull("isic_descr"), "count", "isic_descr")
    )["isic_descr"]
    return (
        links.groupBy("isic", "isic_descr")
        .count()
        .groupBy("isic")
        .agg(most_frequent_title.alias("title"))
    )


def build_candidate_features(
    query_codes: DataFrame, known_links: DataFrame, titles: DataFrame, limit: int
) -> DataFrame:
    """Generate candidate ISIC codes for each query code and compute their features.

    Candidates are restricted to codes in ``titles``, since the digits of a renumbered class may not
    be a real ISIC code. Title similarity contributes only the top ``limit`` matches.
    """
    query_codes = query_codes.withColumn(
        "digits", F.substring("cnae", 1, CLASS_WIDTH - 1)
    )
    digits_lookup = titles.select(
        "isic", F.col("isic").alias("digits"), F.lit(1.0).alias("same_digits")
    )
    shares_by_code = _compute_link_shares(known_links, "cnae", "same_code")
    shares_by_description = _compute_link_shares(
        known_links, "cnae_descr", "same_wording"
    )
    candidate_sets = [
        equi_join(disable_broadcast(query_codes), shares_by_code, ["cnae"]),
        equi_join(
            disable_broadcast(query_codes), shares_by_description, ["cnae_descr"]
        ),
        _match_similar_titles(query_codes, titles, limit),
        equi_join(query_codes, digits_lookup, ["digits"]),
        _match_by_linked_parents(query_codes, known_links, titles),
    ]
    max_features = [F.max(feature).alias(feature) for feature in FEATURE_COLUMNS]
    return (
        union_by_name(candidate_sets)
        .groupBy(*EDGE_KEYS, "role")
        .agg(*max_features)
        .fillna(0.0, FEATURE_COLUMNS)
    )


def _compute_link_shares(
    known_links: DataFrame, key: str, feature_name: str
) -> DataFrame:
    link_counts = known_links.filter(F.isnotnull(key)).groupBy(key, "isic").count()
    with_totals = with_group_totals(link_counts, [key], n_links=F.sum("count"))
    return with_totals.select(
        key, "isic", (F.col("count") / F.col("n_links")).alias(feature_name)
    )


def _match_similar_titles(
    query_codes: DataFrame, titles: DataFrame, limit: int
) -> DataFrame:
    query_codes = query_codes.withColumn("level", F.length("digits"))
    description_tokens = (
        query_codes.select("level", "cnae_descr")
        .distinct()
        .select("*", words("cnae_descr"))
    )
    title_tokens = titles.select(F.length("isic"), "isic", words("title"))
    match_inputs = [
        df.toDF("level", "id", "words") for df in (description_tokens, title_tokens)
    ]
    matches = find_best_matches(*match_inputs, ["level"], MIN_TITLE_SIMILARITY, limit)
    candidates = matches.drop("match_rank").toDF(
        "level", "cnae_descr", "isic", "title_similarity"
    )
    return equi_join(
        disable_broadcast(query_codes), candidates, ["level", "cnae_descr"]
    )


def _match_by_linked_parents(
    query_codes: DataFrame, known_links: DataFrame, titles: DataFrame
) -> DataFrame:
    def parent_code(column: str) -> Column:
        return F.left(column, F.length(column) - 1)

    parent_links = known_links.select(*EDGE_KEYS).toDF(
        *EDITION_KEYS, "isic_parent", "parent"
    )
    isic_children = titles.select("isic", parent_code("isic").alias("isic_parent"))
    with_parent = query_codes.withColumn("parent", parent_code("digits"))
    parent_matches = equi_join(
        with_parent, disable_broadcast(parent_links), [*EDITION_KEYS, "parent"]
    )
    return equi_join(parent_matches, isic_children, ["isic_parent"]).withColumn(
        "parents_linked", F.lit(1.0)
    )

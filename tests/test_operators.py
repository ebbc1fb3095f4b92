"""Test the generic operators against brute force, on random data with nulls, ties and a hot key."""

import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sectorlink.operators import joins
from sectorlink.operators.asof import as_of_join
from sectorlink.operators.cardinality import filter_one_to_one_edges, with_cardinality
from sectorlink.operators.fitting import Margin, fit_margins
from sectorlink.operators.graphs import find_connected_components, find_roots
from sectorlink.operators.groups import add_group_counts
from sectorlink.operators.history import build_version_history
from sectorlink.operators.ordering import add_row_numbers
from sectorlink.operators.rules import Rule, count_rule_usage, label_by_rules
from sectorlink.operators.similarity import find_best_matches
from tests.support import assert_same_rows, at, create_df, collect_tuples

KEYS = [None, "", "303", "32", "é", "🔧", "１", *["hot"] * 4]


@pytest.fixture
def pick():
    return random.Random(7).choice


@pytest.mark.parametrize("nulls_match", [True, False])
def test_left_join_keeps_all_left_rows_and_matches(spark, pick, nulls_match):
    left = [(pick([*KEYS, "alone"]), n) for n in range(60)]
    right = [(pick(KEYS), n) for n in range(30)]
    expected = [
        (key, a, b)
        for key, a in left
        for b in [
            b
            for right_key, b in right
            if right_key == key and (nulls_match or key is not None)
        ]
        or [None]
    ]
    dfs = create_df(spark, "k string, a int", left), create_df(
        spark, "k string, b int", right
    )
    assert_same_rows(joins.left_join(*dfs, nulls_match=nulls_match), expected)
    if nulls_match:
        assert_same_rows(joins.left_join_to_many(*dfs, ["k"]), expected)


def test_left_join_rejects_ambiguous_columns_and_missing_join_keys(spark):
    df = create_df(spark, "k string, a int", [("x", 1)])
    with pytest.raises(ValueError, match="not join keys"):
        joins.left_join(df, df, ["k"])
    with pytest.raises(ValueError, match="at least one key"):
        joins.left_join(df, df.toDF("other", "b"))


@pytest.mark.parametrize("hot_keys", [2, 100])
def test_group_counts_are_independent_of_hot_key_selection(spark, pick, hot_keys):
    records = [(pick(KEYS),) for _ in range(200)]
    counts_df = add_group_counts(
        create_df(spark, "k string", records), {"n": ["k"]}, hot_keys
    )
    assert_same_rows(
        counts_df, [(*record, records.count(record)) for record in records]
    )


@pytest.mark.parametrize("within", [[], ["part"]])
def test_row_numbers_follow_code_point_order_across_range_partitions(
    spark, configure, pick, within
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 12,
        }
    )
    records = [
        (pick([None, 1, 1, 1, 2]) if within else 0, pick(KEYS)) for _ in range(400)
    ]
    row_counts, expected = Counter(), []
    for part, key in sorted(
        records, key=lambda record: (record[1] is None, record[1] or "")
    ):
        row_counts[part] += 1
        expected.append((part, key, row_counts[part]))
    df = create_df(spark, "part int, k string", records).repartition(5)
    assert_same_rows(
        add_row_numbers(df, [F.asc_nulls_last("k")], "n", within), expected
    )


def test_swapping_source_and_target_reverses_cardinality(spark, pick):
    records = [(pick([None, *range(40)]), pick([None, *range(40)])) for _ in range(40)]
    edges_df = create_df(spark, "a int, b int", records)
    forward_rows = collect_tuples(
        with_cardinality(edges_df, "a", "b").select("a", "b", "cardinality")
    )
    backward_df = with_cardinality(edges_df, "b", "a").select(
        "a", "b", F.reverse("cardinality")
    )
    assert {label for *_, label in forward_rows} == {"1:1", "1:n", "n:1", "n:n"}
    assert_same_rows(backward_df, forward_rows)
    assert_same_rows(
        filter_one_to_one_edges(edges_df, "a", "b"),
        [r[:2] for r in forward_rows if r[2] == "1:1"],
    )


def test_first_matching_rule_takes_precedence(spark):
    df = create_df(
        spark,
        "division string, code string",
        [("30", "304"), ("05", "051"), (None, None)],
    )
    rules = [Rule("division", ["30"], "broad"), Rule("code", ["304"], "narrow")]
    rule_lists = {"label": [*rules, Rule("division", [5], "never")], "none": []}
    assert_same_rows(
        label_by_rules(df, rule_lists).select(*rule_lists),
        [("broad", None), *[(None, None)] * 2],
    )
    assert_same_rows(
        count_rule_usage(df, rule_lists).drop("rule_list"),
        [(1, "broad", 1, 1), (2, "narrow", 1, 0), (3, "never", 0, 0)],
    )


@pytest.mark.parametrize("slice_width", [1, 7, 1_000])
def test_as_of_join_matches_only_strictly_earlier_rows(spark, pick, slice_width):
    records = [(pick(KEYS), pick(range(-30, 60))) for _ in range(300)]
    facts = [(pick(KEYS), pick(range(-20, 40)), pick(range(1_000))) for _ in range(40)]

    def get_max_prior_value(key, day):
        prior_values = [
            value
            for fact_key, fact_day, value in facts
            if fact_key == key and fact_day < day
        ]
        return max(prior_values) if prior_values and key is not None else None

    left_df = create_df(spark, "k string, day int", records)
    right_df = create_df(spark, "k string, day int, v int", facts)
    joined_df = as_of_join(left_df, right_df, ["k"], "day", "v", slice_width)
    assert_same_rows(
        joined_df, [(*record, get_max_prior_value(*record)) for record in records]
    )


@pytest.mark.parametrize("slice_seconds", [1, 10, 3_600])
def test_version_history_matches_event_replay(spark, pick, slice_seconds):
    times = [at("2024-01-01") + datetime.timedelta(seconds=n) for n in range(60)]
    events = sorted(
        (pick(times), n, pick("aaaabc"), pick([True, True, False])) for n in range(300)
    )
    events = [(None, None, "a", True), *events]
    events = [(*event, pick(["p", "p", "p", None])) for event in events]
    versions = defaultdict(list)
    for time, _, key, present, note in events:
        current = (
            versions[key][-1]
            if versions[key] and versions[key][-1][4] is None
            else None
        )
        if current and present and current[2] == note:
            continue
        if current:
            current[4] = time
        if present:
            versions[key].append([key, len(versions[key]) + 1, note, time, None])
    events_df = create_df(
        spark, "time timestamp, n int, k string, present boolean, note string", events
    )
    history_df = build_version_history(
        events_df, ["k"], ["note"], "present", "time", "n", slice_seconds
    )
    assert_same_rows(
        history_df,
        [version for key_versions in versions.values() for version in key_versions],
    )


def test_find_roots_stops_at_null_or_missing_parent(spark, pick):
    parents = {("chain", n): n - 1 for n in range(70)}
    parents |= {("tree", n): pick([None, *range(n)]) for n in range(60) if n % 9}

    def find_root(scope, node, depth=0):
        parent = parents[scope, node]
        return (
            find_root(scope, parent, depth + 1)
            if (scope, parent) in parents
            else (node, depth)
        )

    nodes_df = create_df(
        spark,
        "scope string, node int, up int",
        [(*k, parent) for k, parent in parents.items()],
    )
    assert_same_rows(
        find_roots(nodes_df, "node", "up", ["scope"]),
        [(*k, *find_root(*k)) for k in parents],
    )


def test_connected_components_handle_long_chains_and_hubs(spark, pick):
    codes = random.Random(3).sample(range(100, 999), 40)
    edges = {(1, str(n), str(code)) for n in range(39) for code in codes[n : n + 2]}
    edges |= {(2, "hub", str(code)) for code in codes} | {
        (2, "100", "7"),
        (2, "7", "100"),
    }
    edges |= {(3, str(pick(codes)), str(pick(codes))) for _ in range(40)}
    components = {edge: edge[2] for edge in edges}
    for _ in edges:
        min_labels = {}
        for (scope, source, target), label in sorted(
            components.items(), key=lambda item: item[1]
        ):
            min_labels.setdefault((scope, "source", source), label)
            min_labels.setdefault((scope, "target", target), label)
        components = {
            (s, a, b): min(min_labels[s, "source", a], min_labels[s, "target", b])
            for s, a, b in edges
        }
    n_sources = Counter(
        (s, label) for s, label, _ in {(e[0], components[e], e[1]) for e in edges}
    )
    n_targets = Counter(
        (s, label) for s, label, _ in {(e[0], components[e], e[2]) for e in edges}
    )
    edges_df = create_df(spark, "scope int, a string, b string", edges)
    assert_same_rows(
        find_connected_components(edges_df, "a", "b", ["scope"]),
        [
            (*e, label, n_targets[e[0], label], n_sources[e[0], label])
            for e, label in components.items()
        ],
    )


def test_fit_margins_matches_iterative_proportional_fitting(spark, pick):
    cells = dict.fromkeys({(pick(range(8)), pick(range(12))) for _ in range(30)}, 1.0)
    targets = [[pick([1, 50, 10**15]) for _ in range(12)] for _ in range(2)]
    for axis in [0, 1] * 7:
        sums = Counter()
        for cell, value in cells.items():
            sums[cell[axis]] += value
        cells = {
            c: value * targets[axis][c[axis]] / sums[c[axis]]
            for c, value in cells.items()
        }
    records = [
        (2, 0, 0, 5, 9),
        *((1, a, b, targets[0][a], targets[1][b]) for a, b in cells),
    ]
    df = create_df(
        spark, "scope int, a int, b int, for_a bigint, for_b bigint", records
    )
    margins = Margin("a", "for_a"), Margin("b", "for_b")
    fitted_df = fit_margins(df, ["scope"], margins, 7, "value").drop("for_a", "for_b")
    assert_same_rows(
        fitted_df, [(2, 0, 0, 9.0), *((1, *c, value) for c, value in cells.items())]
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 1.0])
def test_best_matches_equal_brute_force_jaccard_ranking(spark, pick, threshold):
    def generate_documents(count):
        vocabulary = [*["de"] * 8, *"abcdefghijklmnopqrstuvwxyz"]
        return [
            (n % 3, n, [pick(vocabulary) for _ in range(pick(range(8)))])
            for n in range(count)
        ]

    queries, candidates = generate_documents(30), generate_documents(300)
    duplicates = enumerate(queries[:10] * 5, len(candidates))
    candidates += [(block, n, tokens[::-1]) for n, (block, _, tokens) in duplicates]
    expected = []
    for block, query_id, query_tokens in queries:
        scores = [
            (
                -len({*query_tokens} & {*tokens}) / len({*query_tokens, *tokens}),
                candidate_id,
            )
            for candidate_block, candidate_id, tokens in candidates
            if candidate_block == block and query_tokens
        ]
        top_matches = [score for score in sorted(scores)[:3] if -score[0] >= threshold]
        expected += [
            (block, query_id, rank, match_id, -score)
            for rank, (score, match_id) in enumerate(top_matches, 1)
        ]
    schema = "block int, id int, words array<string>"
    dfs = [
        create_df(spark, schema, [*rows, (0, -1, None)])
        for rows in (queries, candidates)
    ]
    assert expected
    assert_same_rows(find_best_matches(*dfs, ["block"], threshold, 3), expected)

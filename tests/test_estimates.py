"""Test approximate aggregates against exact results and ML models against held-out data."""

from collections import Counter, defaultdict

from sectorlink.jobs import employment, models, trade
from sectorlink.learning.divisions import predict_with_saved_model
from sectorlink.sources.store import StoredTable
from tests.support import (
    to_sheet_rows,
    create_df,
    collect_tuples,
    run_sql,
    write_tables,
)


def test_trader_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql("exact_traders_by_isic", data_dir))
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(trade.approx_traders_by_isic(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())


def test_wage_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    wages_by_group = defaultdict(list)
    for year, ocde_class, wage in collect_tuples(run_sql("pay_per_employee", data_dir)):
        wages_by_group[year, ocde_class].append(wage)
    estimates = collect_tuples(employment.approx_wage_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(wages) for key, wages in wages_by_group.items()
    }
    for year, ocde_class, count, *quantiles in estimates:
        wages = wages_by_group[year, ocde_class]
        for probability, estimate in zip([0.1, 0.5, 0.9], quantiles, strict=True):
            assert estimate in wages
            assert sum(wage < estimate for wage in wages) / count <= probability + 0.01
            assert sum(wage <= estimate for wage in wages) / count >= probability - 0.01


def test_activity_model_classifies_held_out_establishments(spark, data_root, tmp_path):
    predictions = collect_tuples(
        models.predict_activity_division(spark, data_root / "sf0.01", tmp_path)
    )
    unit_splits = {(unit, held_out) for _, unit, _, held_out, _ in predictions}
    assert len(unit_splits) == len(dict(unit_splits))
    assert 0.1 <= sum(dict(unit_splits).values()) / len(unit_splits) <= 0.3
    labeled_rows = [row[2:] for row in predictions if row[2] and row[4]]
    train_labels = Counter(label for label, held_out, _ in labeled_rows if not held_out)
    assert {predicted for *_, predicted in labeled_rows} <= train_labels.keys()
    is_correct = [
        label == predicted for label, held_out, predicted in labeled_rows if held_out
    ]

    metrics = (
        StoredTable(spark, tmp_path / "activity_model" / "accuracy").read().first()
    )
    assert (
        metrics.accuracy
        == sum(is_correct) / len(is_correct)
        >= 0.7
        > metrics.baseline_accuracy
    )

    texts = ["bojações zêlênão", " BOJACOES ZÊLENAO\xa0", "never seen", "\xa0", None]
    inference_df = create_df(spark, "words string", [(text,) for text in texts])
    label_by_text = dict(
        collect_tuples(
            predict_with_saved_model(inference_df, "words", tmp_path / "activity_model")
        )
    )
    assert label_by_text[texts[0]] == label_by_text[texts[1]]
    assert [label_by_text[text] in train_labels for text in texts] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_product_model_classifies_held_out_descriptions(spark, data_root, tmp_path):
    predictions = collect_tuples(
        models.predict_product_industry(spark, data_root / "sf0.01", tmp_path)
    )
    assert len(predictions) == len(run_sql("product_mapping", data_root / "sf0.01"))
    outcomes = {
        (text, (held_out, predicted))
        for _, _, text, _, held_out, predicted in predictions
    }
    outcome_by_text = dict(outcomes)
    assert len(outcome_by_text) == len(outcomes)
    assert outcome_by_text.pop(None, (False, None)) == (False, None)
    assert all(predicted for _, predicted in outcome_by_text.values())
    assert (
        0.1
        <= sum(held_out for held_out, _ in outcome_by_text.values())
        / len(outcome_by_text)
        <= 0.3
    )

    label_counts = defaultdict(Counter)
    for _, _, text, label, held_out, _ in predictions:
        if held_out and label:
            label_counts[text][label] += 1
    is_correct = [
        counts[outcome_by_text[text][1]] == max(counts.values())
        for text, counts in label_counts.items()
    ]
    metrics = StoredTable(spark, tmp_path / "product_model" / "accuracy").read().first()
    assert metrics.accuracy == sum(is_correct) / len(is_correct) >= 0.5


def test_link_model_recovers_held_out_bridge_links(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    proposals = collect_tuples(models.learn_bridge_links(spark, data_dir, tmp_path))
    listed_codes = {
        row[:2]
        for row in collect_tuples(run_sql("listed_codes", data_dir))
        if len(row[1]) in (2, 3, 5)
    }
    edges = collect_tuples(run_sql("distinct_edges", data_dir))
    unmapped_codes = listed_codes - {(edition, cnae) for edition, _, cnae, _ in edges}
    codes_with_proposal = [row[:2] for row in proposals if row[2] == 1]
    assert (
        len(codes_with_proposal)
        == len(unmapped_codes.intersection(codes_with_proposal))
        >= 0.95 * len(unmapped_codes)
    )
    assert {row[3] for row in proposals} <= {isic for _, isic, _, _ in edges}
    assert all(0 <= row[4] <= 1 for row in proposals)
    metrics_df = StoredTable(spark, tmp_path / "link_model" / "accuracy").read()
    one_edition_metrics, all_editions_metrics = metrics_df.orderBy(
        "hidden_everywhere"
    ).collect()
    assert min(one_edition_metrics.n_held_out, all_editions_metrics.n_held_out) > 100
    assert one_edition_metrics.accuracy >= 0.9
    assert all_editions_metrics.accuracy >= 0.6


def test_link_model_proposes_previous_isic_for_renumbered_class(spark, tmp_path):
    bridge = [
        ["header"],
        ["101", "MEAT", "10.1"],
        ["1012", "POULTRY", "10.12-1", None, "AVES"],
    ]
    bridge += [["1011", "CATTLE", "10.11-2", None, "RESES"], ["1019", None, None]]
    taxonomy = [
        ["10.1", "CARNE"],
        ["10.11-2", "RESES"],
        ["10.17-9", "AVES"],
        ["99", None],
        [],
    ]
    data_dir = write_tables(
        tmp_path,
        raw_long=to_sheet_rows(1, taxonomy),
        raw_bridge=to_sheet_rows(1, bridge, 54),
    )
    top_proposals_df = models.learn_bridge_links(spark, data_dir).filter(
        "proposal_rank = 1"
    )
    assert collect_tuples(top_proposals_df.select("cnae", "isic")) == [
        ("10179", "1012")
    ]

"""Test the corpus jobs on the provided tables and the pipeline on a small synthetic corpus."""

import math
from collections import Counter
from contextlib import ExitStack

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sectorlink.filesystem import SharedPath
from sectorlink.llm import expected, jobs
from sectorlink.llm.tasks import checkpoint, freeing_shuffles
from sectorlink.workspace import get_shared_root
from tests.llm.corpus import DOCUMENT_SCHEMA, TextGenerator, collect_dicts
from tests.support import create_arrow_table, assert_same_rows, run_in_threads

write = TextGenerator(16)
PASSAGE = write.prose(10)
# Every tenth text contains a made-up toxic word.
TEXTS = [
    f"{write.prose(30)} {'grobnak ' * 2 * (n % 10 == 0)}".strip() for n in range(200)
]
TEXTS += [
    TEXTS[1],
    f"{TEXTS[2]} More.",
    f"{write.prose(30)} {PASSAGE}",
    f"Own. {PASSAGE}",
]
TEXTS += [None, ""]


def write_corpus(output_dir, texts):
    rows = [
        (n, text, None, f"s{n % 3}", text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(150)]
    pq.write_table(
        create_arrow_table(f"{DOCUMENT_SCHEMA}, n_chars bigint", rows),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def finished(spark, data_root, tmp_path_factory):
    synthetic_dir = write_corpus(tmp_path_factory.mktemp("planted"), TEXTS)
    empty_dir = write_corpus(tmp_path_factory.mktemp("empty"), [])

    def run_case(name):
        if name == "empty":
            return collect_dicts(corpus_pipeline.run(spark, empty_dir))
        if name != "stages":
            return getattr(jobs, name)(spark, str(data_root / "sf0.01")).toArrow()
        docs_df = jobs.read_table(spark, synthetic_dir, "documents")
        outputs = {}
        for stage_name, stage_fn in corpus_pipeline.STAGES:
            docs_df = checkpoint(stage_fn(spark, docs_df, synthetic_dir))
            outputs[stage_name] = collect_dicts(docs_df)
        return outputs

    job_names = ["near_duplicate_documents", "document_quality", "document_toxicity"]
    return run_in_threads(
        run_case, ["stages", "empty", *job_names, "document_languages"]
    )


@pytest.fixture
def database(data_root):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.mark.parametrize(
    "name, statement",
    [
        ("near_duplicate_documents", expected.NEAR_DUPLICATE_DOCUMENTS),
        ("document_quality", expected.DOCUMENT_STATISTICS),
    ],
    ids=["near duplicates", "statistics"],
)
def test_job_matches_reference_sql(finished, database, name, statement):
    expected_table = database.sql(statement).to_arrow_table()
    assert len(expected_table)
    assert_same_rows(
        finished[name].result().select(expected_table.column_names), expected_table
    )


def test_models_are_accurate_on_held_out_documents(finished, database):
    database.register("toxicity", finished["document_toxicity"].result())
    database.register("languages", finished["document_languages"].result())
    f1_sql = (
        "2 * sum(toxic * predicted) / sum(toxic + predicted) FROM toxicity JOIN labels"
    )
    accuracy_sql = "avg((lang = lang_pred)::INT) FROM languages JOIN documents"
    for metric_sql, threshold in ((f1_sql, 0.75), (accuracy_sql, 0.95)):
        [(score,)] = database.sql(
            f"SELECT {metric_sql} USING (doc_id) WHERE held_out"
        ).fetchall()
        assert score > threshold


def test_perplexity_filter_rejects_most_low_quality_and_few_high_quality_docs(
    finished, database
):
    database.register("verdicts", finished["document_quality"].result())
    rate_sql = "avg((NOT kept)::INT) FROM verdicts JOIN labels USING (doc_id) WHERE NOT base_failed"
    rejection_rates = dict(
        database.sql(f"SELECT quality, {rate_sql} GROUP BY ALL").fetchall()
    )
    assert rejection_rates[0] > 0.5 and rejection_rates[1] < 0.05


def test_perplexity_bounds_are_per_language_iqr_fences(finished, database):
    lang_by_doc_id = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    quality_rows = finished["document_quality"].result().to_pylist()
    for lang in set(lang_by_doc_id.values()):
        lang_rows = [
            row for row in quality_rows if lang_by_doc_id[row["doc_id"]] == lang
        ]
        perplexities = sorted(
            {row["perplexity"] for row in lang_rows if not row["base_failed"]}
        )
        quartiles = (
            perplexities[math.ceil(q * len(perplexities)) - 1] for q in (0.25, 0.75)
        )
        log_q1, log_q3 = (round(math.log(perplexity), 3) for perplexity in quartiles)
        margin = max(3 * (log_q3 - log_q1), math.log(1.1))
        low = math.exp(log_q1 - margin)
        high = math.exp(log_q3 + margin)
        for row in lang_rows:
            assert (row["lower_perplexity"], row["upper_perplexity"]) == pytest.approx(
                (low, high)
            )
            assert row["kept"] == (
                not row["base_failed"] and low <= row["perplexity"] <= high
            )


def test_pipeline_deletes_all_checkpoints_except_the_last(spark, tmp_path):
    shared_root = SharedPath(spark, get_shared_root(spark))
    existing_names = set(shared_root.names())
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS))
    assert len(
        set(shared_root.names()) - existing_names
    ) == 1 and pieces_df.count() > len(TEXTS)


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = ExitStack()
    second = ExitStack()
    original_value = spark.conf.get(conf_key)
    first.enter_context(freeing_shuffles(spark))
    second.enter_context(freeing_shuffles(spark))
    first.close()
    assert spark.conf.get(conf_key) == "true"
    second.close()
    assert spark.conf.get(conf_key) == original_value


def test_each_stage_processes_previous_stage_output(finished):
    outputs = finished["stages"].result()
    non_toxic_ids = {n for n in range(len(TEXTS)) if n % 10 or n >= 200}
    assert {row["doc_id"] for row in outputs["toxicity"]} == non_toxic_ids
    assert {row["doc_id"] for row in outputs["near_duplicates"]} == non_toxic_ids - {
        200,
        201,
    }

    deduped_by_id = {row["doc_id"]: row for row in outputs["repeated_passages"]}
    assert {n for n, row in deduped_by_id.items() if row["text"] != TEXTS[n]} == {203}
    assert deduped_by_id[203] == {
        "doc_id": 203,
        "text": "Own.",
        "lang": None,
        "source": "s2",
        "n_chars": 4,
    }

    def count_words(rows):
        return sum(len((row["text"] or "").split()) for row in rows)

    mixed_rows = outputs["source_mix"]
    assert all(row == deduped_by_id[row["doc_id"]] for row in mixed_rows)
    assert count_words(mixed_rows) == pytest.approx(
        1.5 * count_words(deduped_by_id.values()), rel=0.01
    )
    packed_counts = Counter(
        piece["doc_id"] for piece in outputs["packing"] if piece["start"] == 0
    )
    assert (
        packed_counts == Counter(row["doc_id"] for row in mixed_rows)
        and max(packed_counts.values()) == 2
    )


def test_pipeline_handles_empty_corpus(finished):
    assert finished["empty"].result() == []

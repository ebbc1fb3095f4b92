"""Transform a table of documents into packed training sequences.

Run with ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``. The input directory contains
``documents.parquet`` and ``labels.parquet``, which has toxicity labels for a subset of documents.

Every stage processes full texts of any length and returns no rows for empty input. Duplicates are
ordered by id ascending, nulls last. A null source is treated as a regular source value.
Extra columns, regardless of name, pass through every stage except the last unchanged.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.llm.jobs import (
    END_OF_DOCUMENT_ID,
    TOXICITY_THRESHOLD,
    mix_for_training,
    pack_for_training,
    read_table,
)
from sectorlink.llm.mixing import replicate_documents
from sectorlink.llm.near_duplicates import drop_near_duplicates
from sectorlink.llm.packing import assemble_sequences
from sectorlink.llm.repeated_spans import remove_repeated_spans
from sectorlink.llm.tasks import freeing_shuffles
from sectorlink.llm.toxicity import fit_toxicity, score_toxicity
from sectorlink.session import build_session
from sectorlink.workspace import temporary_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with toxic passages. Null and empty texts count as non-toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score_toxicity("text", model)["score"] < TOXICITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, >= 80% similar).

    Documents without words never match other documents. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, width=5, min_percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans and recompute ``n_chars``.

    All rows are kept, including emptied and duplicate ones. Rows with null text are unchanged.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return remove_repeated_spans(docs).withColumn("n_chars", n_chars)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Texts without words are dropped."""
    return replicate_documents(docs, mix_for_training(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence segment, with its token ids. ``copy`` distinguishes replicas."""
    return pack_for_training(docs)


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output."""
    *upstream_stages, (_, last_stage) = STAGES
    return last_stage(
        spark, _materialize_stages(spark, upstream_stages, sf_dir), sf_dir
    )


def _materialize_stages(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str
) -> DataFrame:
    """Materialize the stages' output, then clean up the last stage's input and temporary tables."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with temporary_tables() as persist, freeing_shuffles(spark):
        return persist(
            last_stage(
                spark, _materialize_stages(spark, upstream_stages, sf_dir), sf_dir
            )
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the packed sequences")
    args = parser.parse_args()
    segments_df = run(build_session(), args.input)
    assemble_sequences(segments_df, pad_id=END_OF_DOCUMENT_ID).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

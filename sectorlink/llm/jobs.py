"""Runnable corpus jobs. Each applies one operator to a full table in the input directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.llm.alignment import align_corpus
from sectorlink.llm.bpe import BpeCodec
from sectorlink.llm.kneser_ney import train_model
from sectorlink.llm.language import build_dictionaries, detect_language
from sectorlink.llm.mixing import cycling_weights, mix_sources
from sectorlink.llm.near_duplicates import near_duplicate_groups
from sectorlink.llm.neighbours import build_index, search
from sectorlink.llm.packing import pack_documents
from sectorlink.llm.quality import is_plain_prose, evaluate_quality
from sectorlink.llm.repeated_spans import remove_repeated_spans
from sectorlink.llm.toxicity import fit_toxicity, score_toxicity
from sectorlink.llm.warc import read_archives, write_archives
from sectorlink.sources.tables import get_table_path
from sectorlink.workspace import create_working_dir

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# The two tokenizers to align: a byte-level BPE tokenizer and a SentencePiece model.
ALIGNMENT_TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of every 50th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected based on text statistics and perplexity.

    The language model is trained on all plain-prose documents in the same table.
    """
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(docs, train_model(docs, only=is_plain_prose)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "perplexity",
        "lower_perplexity",
        "upper_perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2,048-token sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, report="counts").select(
        "doc_id", "text", "counts.*"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", score_toxicity("text", model).alias("verdict"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "verdict.passages",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle similarity is at least 85%."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 4, min_percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix = mix_for_training(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the web pages to WARC archives, deduplicating payloads, and return the records.

    Without ``output_dir``, archives go to a working directory that is removed on application exit.
    """
    archive_dir = output_dir or create_working_dir(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    return read_archives(spark, archive_dir, columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third of them for evaluation.

    Low-margin predictions are still returned, but flagged as ``rejected``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = detect_language("text", build_dictionaries(docs.filter(~held_out)))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("verdict.best_language").alias("lang_pred"),
        "verdict.score",
        "verdict.margin",
        (F.col("verdict.language") != F.col("verdict.best_language")).alias("rejected"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    codec = BpeCodec(spark, _tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    encoded = codec.encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    paths = [_tokenizer_path(name, tokenizer_dir) for name in ALIGNMENT_TOKENIZER_FILES]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    docs = read_table(spark, data_dir, "documents")
    return align_corpus(docs, *paths, keep=[digest.alias("groups_sha256")]).documents


def mix_for_training(docs: DataFrame) -> DataFrame:
    """Sample a training mix of 1.5 times the corpus size, with at most two copies per document.

    Source weights cycle through 5, 2 and 1. Within a source, longer documents are slightly
    preferred because they provide longer training contexts.
    """
    weight_fn = cycling_weights([5, 2, 1])
    return mix_sources(
        docs, weight_fn, total_share=1.5, max_copies=2, preference=F.log1p
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum for each piece.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_file = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, sequence_length=2048
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset", "copy"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_cols, "token_ids"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id. Null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))

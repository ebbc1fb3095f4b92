"""Corpus-wide passage deduplication by hashing sliding spans of sentences.

A sentence ends at a line break, at an ideographic terminator, or at a word ending in ``.``, ``!``
or ``?``, optionally followed by one closing quote or bracket. Sentences are compared by their
words, ignoring the whitespace between them.

A single aggregation groups identical spans across all documents and finds the first occurrence of
each. With map-side partial aggregation, a passage in millions of documents shuffles only one row
per task. The first occurrences are joined back to their documents; all other spans are duplicates.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.llm.arrays import hash_runs, is_run_start, concat_ranges, run_sums
from sectorlink.llm.tasks import (
    DOCUMENT_KEY,
    checkpoint,
    document_key,
    document_order,
    join_documents,
    chunked_text_udf,
)
from sectorlink.llm.words import TokenizedTexts, iter_text_chunks, to_utf8_bytes

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_IDEOGRAPHIC_TERMINATOR = re.compile("。|！|？".encode())
_MARKED_TERMINATOR = re.compile("(。|！|？)\n".encode())

_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, span_no int, high bigint, low bigint"
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_sentences": pa.int64(), "n_removed_sentences": pa.int64()}
)


class SpanRule(NamedTuple):
    """Length thresholds at which a run of consecutive sentences is unlikely to repeat by chance.

    A run qualifies with at least ``sentences`` sentences whose words total ``min_bytes`` bytes.
    Fewer sentences qualify if they total ``long_bytes``, so that passages of one or two long
    sentences are also detected.
    """

    sentences: int = 3
    min_bytes: int = 40
    long_bytes: int = 120


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), report: str | None = None
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that meets ``rule`` and repeats an earlier span.

    An earlier span is one in a document with a smaller ``doc_id``, or earlier in the same document.
    All rows and columns are preserved, and texts without duplicate spans are unchanged, including
    null and empty ones. An exact duplicate of an earlier text becomes empty unless it is too short
    for the rule. If set, ``report`` names a struct column to add, with the fields ``n_sentences``,
    ``n_removed_sentences`` and ``n_removed_chars``.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text are treated as one document and get the same result.
    """
    keyed_df = docs.select(*document_key(), "text")
    spans_df = keyed_df.mapInArrow(partial(_hash_spans, rule=rule), _SPAN_SCHEMA)
    span_order = document_order().withField("span_no", F.col("span_no"))
    first_spans_df = (
        spans_df.groupBy("high", "low")
        .agg(F.min(span_order).alias("first"))
        .select("first.*")
    )
    by_document = first_spans_df.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    doc_spans_df = checkpoint(
        by_document.agg(F.sort_array(F.collect_list("span_no")).alias("firsts"))
    )

    dedup_udf = chunked_text_udf(
        partial(_remove_duplicate_sentences, rule=rule), _RESULT_TYPE
    )
    original_text = F.col("document.text")
    results_df = join_documents(docs, doc_spans_df, "left").withColumn(
        "outcome", dedup_udf(original_text, "firsts")
    )
    text = F.coalesce("outcome.text", original_text)
    document = F.col("document").withField("text", text)
    if report is not None:
        n_removed_chars = F.coalesce(
            F.length(original_text) - F.length(text), F.lit(0)
        ).cast("long")
        counts = (
            F.col("outcome")
            .dropFields("text")
            .withField("n_removed_chars", n_removed_chars)
        )
        document = document.withField(report, counts)
    return results_df.select(document.alias("document")).select("document.*")


class _Sentences:
    """Sentence boundaries and sliding spans for a batch of texts.

    The spans are the shortest runs meeting the rule that start or end at each sentence. Together
    they cover every longer run, so no other runs need to be hashed.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = words = TokenizedTexts(
            [_mark_sentence_boundaries(text) for text in to_utf8_bytes(texts)]
        )
        last_bytes = words.bytes[words.ends - 1]
        prev_bytes = words.bytes[words.ends - 2]
        is_start = np.ones(len(last_bytes) + 1, bool)
        is_start[1:] = _IS_TERMINATOR[last_bytes] | (
            _IS_CLOSING_PUNCTUATION[last_bytes] & _IS_TERMINATOR[prev_bytes]
        )
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(words.bytes == ord("\n")))
        ] = True
        self.first_words = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.first_words, words.offsets)
        self.span_starts, self.span_ends = self._spans(rule)
        self.span_offsets = np.searchsorted(self.span_starts, self.offsets)

    def _spans(self, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
        word_lengths = self.words.ends - self.words.starts
        cumulative_bytes = np.cumulative_sum(word_lengths, include_initial=True)[
            self.first_words
        ]
        indices = np.arange(len(cumulative_bytes) - 1)

        def find_span_ends(n_bytes: int) -> np.ndarray:
            return np.searchsorted(cumulative_bytes, cumulative_bytes[:-1] + n_bytes)

        def find_span_starts(n_bytes: int) -> np.ndarray:
            return (
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[1:] - n_bytes, "right"
                )
                - 1
            )

        ends = np.maximum(indices + rule.sentences, find_span_ends(rule.min_bytes))
        ends = np.minimum(ends, find_span_ends(rule.long_bytes))
        starts = np.minimum(
            indices + 1 - rule.sentences, find_span_starts(rule.min_bytes)
        )
        starts = np.maximum(starts, find_span_starts(rule.long_bytes))
        n_sentences = np.diff(self.offsets)
        forward_spans = (indices << 32 | ends)[
            ends <= np.repeat(self.offsets[1:], n_sentences)
        ]
        backward_spans = (starts << 32 | indices + 1)[
            starts >= np.repeat(self.offsets[:-1], n_sentences)
        ]
        spans = np.sort(np.concatenate([forward_spans, backward_spans]))
        return np.divmod(spans[is_run_start(spans)], 1 << 32)

    def span_hashes(self) -> Iterator[np.ndarray]:
        """Yield the two 64-bit halves of each span's 128-bit hash."""
        word_hashes = self.words.hashes()
        span_lengths = self.span_ends - self.span_starts
        for seed in range(2):
            sentence_hashes = hash_runs(
                word_hashes, self.first_words[:-1], np.diff(self.first_words), seed
            )
            yield hash_runs(sentence_hashes, self.span_starts, span_lengths, seed).view(
                np.int64
            )

    def text_without(self, text_index: int, removal_mask: np.ndarray) -> str:
        """Return one text with the flagged sentences and their trailing whitespace removed."""
        first, end = self.offsets[text_index : text_index + 2]
        starts = self.words.starts[self.first_words[first:end]].tolist()
        text_start, next_text_start = self.words.text_starts[
            text_index : text_index + 2
        ]
        bounds = zip([text_start, *starts], [*starts, next_text_start - 1], strict=True)
        segments = zip(bounds, [False, *removal_mask[first:end]], strict=True)
        retained_bytes = b"".join(
            self.words.buffer[a:b] for (a, b), is_removed in segments if not is_removed
        )
        return (
            _MARKED_TERMINATOR.sub(rb"\1", retained_bytes)
            .rstrip()
            .decode(errors="replace")
        )


def _mark_sentence_boundaries(text: bytes) -> bytes:
    """Insert a newline after each ideographic terminator, since whitespace need not follow one."""
    may_have_terminator = b"\xe3" in text or b"\xef" in text
    return (
        _IDEOGRAPHIC_TERMINATOR.sub(b"\\g<0>\n", text) if may_have_terminator else text
    )


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sentences = _Sentences(chunk["text"], rule)
        n_spans = np.diff(sentences.span_offsets)
        doc_keys = chunk.select(DOCUMENT_KEY).take(
            np.repeat(np.arange(len(chunk)), n_spans)
        )
        columns = [
            *doc_keys.columns,
            concat_ranges(0, n_spans).astype(np.int32),
            *sentences.span_hashes(),
        ]
        yield pa.record_batch(columns, [*DOCUMENT_KEY, "span_no", "high", "low"])


def _remove_duplicate_sentences(
    texts: pa.Array, firsts: pa.Array, rule: SpanRule
) -> pa.Array:
    """Return each deduplicated text (null if unchanged) with its total and removed sentence counts."""
    sentences = _Sentences(texts, rule)
    n_first_spans = pc.list_value_length(firsts).fill_null(0).to_numpy()
    is_duplicate = np.ones(len(sentences.span_starts), bool)
    is_duplicate[
        np.repeat(sentences.span_offsets[:-1], n_first_spans)
        + firsts.flatten().to_numpy()
    ] = False
    starts = sentences.span_starts[is_duplicate]
    ends = sentences.span_ends[is_duplicate]
    removal_mask = np.zeros(sentences.offsets[-1], bool)
    removal_mask[concat_ranges(starts, ends - starts)] = True
    n_removed = run_sums(removal_mask, sentences.offsets)
    deduped_texts = [
        sentences.text_without(i, removal_mask) if n else None
        for i, n in enumerate(n_removed)
    ]
    columns = [
        pa.array(deduped_texts, pa.string()),
        np.diff(sentences.offsets),
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, type=_RESULT_TYPE)

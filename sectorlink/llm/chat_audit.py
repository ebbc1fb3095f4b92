"""Parse formatted conversations and compute their digests, one part at a time.

Each part is parsed with Spark expressions. Partial SHA-256 digests cannot be combined, so one task
then streams a conversation's parts through the hashers in order, without buffering them.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorlink.llm.chat import (
    END,
    SEPARATOR,
    START,
    extract_loss_texts,
    parse_turns,
    unescape,
)

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_messages long"
)
_COUNT_COLUMNS = "n_turns", "loss_chars", "formatted_chars", "n_messages"
_ROWS_PER_BATCH = 10_000


def digest_parts(parts_df: DataFrame, grouped: bool = False) -> DataFrame:
    """Compute digests in bounded memory from ``format_conversations`` output, persisted or not.

    The result matches ``digest_conversations``, for conversations of any length. Parts with a null
    id form one conversation, and empty input returns no rows. Set ``grouped`` to skip the shuffle
    when each conversation is already in a single partition, as it is after ``spread=False``.
    """
    partitioned_df = parts_df if grouped else parts_df.repartition("conv_id")
    parsed_df = _parse_parts(partitioned_df).sortWithinPartitions("conv_id", "part")
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    return parsed_df.mapInArrow(
        partial(_digest_batches, to_arrow_schema(schema)), schema
    )


def _parse_parts(parts_df: DataFrame) -> DataFrame:
    """Split each part into the texts that continue an earlier part's message and the rest."""
    head, formatted, turns = map(F.col, ["head", "formatted", "turns"])
    head_segments = F.split(F.substring_index(head, END, 1), re.escape(SEPARATOR))
    parsed_cols = {
        "continued": F.transform(
            F.filter(head_segments, lambda _, index: index > 0), unescape
        ),
        "turns": parse_turns(F.substr(formatted, F.length(head) + 1)),
        "loss": F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), ""),
    }
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    with_head_df = parts_df.withColumn("head", F.substring_index(formatted, START, 1))
    return with_head_df.withColumns(parsed_cols).select(
        "conv_id",
        "part",
        F.col("continued").cast("array<binary>"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        F.try_element_at(turns, F.lit(-1)).role.cast("binary").alias("last_role"),
        F.col("loss").cast("binary"),
        (F.size("continued") + F.size(turns)).alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length(formatted).alias("formatted_chars"),
        "n_messages",
    )


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    conversations = groupby(parts, itemgetter("conv_id"))
    digests = (
        _digest_conversation(conv_parts) | {"conv_id": conv_id}
        for conv_id, conv_parts in conversations
    )
    for rows in batched(digests, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    role = None
    for part in parts:
        if part["continued"] and role is None:
            raise ValueError(f"Conversation {part['conv_id']} lacks its first part")
        for text in part["continued"]:
            turns_hash.update(b"%b\n%b\n" % (role, text))
        turns_hash.update(part["lines"])
        loss_hash.update(part["loss"])
        role = role if part["last_role"] is None else part["last_role"]
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

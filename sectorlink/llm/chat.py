"""Render conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>role
    first turn<|im_sep|>second turn<|im_end|>

Within a turn, ``<|`` is escaped by inserting a backslash between its two characters, even if there
are backslashes there already. This prevents marker injection and lets every turn round-trip.
"""

import codecs
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlink.operators.ordering import add_row_numbers

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = 512,
    spread: bool = True,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, ordered by ``turn``.

    To bound row size, each conversation is split into parts of ``turns_per_part`` turns. Messages
    can span part boundaries, so the concatenated parts are the same for any part size. The result
    has ``conv_id``, a zero-based ``part``, ``n_messages`` (those starting in the part), the
    ``formatted`` text, and ``loss_spans``: the zero-based start and the length, in characters, of
    each ``trained_role`` turn. With ``spread``, a long conversation is distributed across tasks.
    Without it, one task streams all its parts, which needs one shuffle and no materialized table.

    A null text or role is treated as empty. Null turn numbers sort last, and rows with a null id
    form one conversation. Rows with the same turn number are all kept, including duplicates, and
    are ordered by role and text. Empty input returns no rows.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    filled_df = turns_df.select("conv_id", "turn", role, text)
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]
    if spread:
        numbered_df = add_row_numbers(filled_df, sort_cols, "place", ["conv_id"])
    else:
        window = Window.partitionBy("conv_id").orderBy(*sort_cols)
        numbered_df = filled_df.withColumn("place", F.row_number().over(window))

    # Replicate each boundary turn to the adjacent part, with its role but a null text.
    prev_part, current_part, next_part = (
        F.floor((F.col("place") - n) / turns_per_part) for n in (2, 1, 0)
    )
    target_part = F.explode(F.sequence(F.greatest(prev_part, F.lit(0)), next_part))
    turn_struct = F.struct(
        "place",
        "role",
        F.when(F.col("part") == current_part, F.col("text")).alias("text"),
    )
    turns_by_part = numbered_df.withColumn("part", target_part).groupBy(
        "conv_id", "part"
    )
    parts_df = turns_by_part.agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        F.bool_or(F.col("part") == current_part).alias("has_turns"),
    )
    messages = F.col("messages")
    merged_df = parts_df.withColumn(
        "messages", _add_message_delimiters(_merge_turns(F.col("turns")))
    )
    return merged_df.filter("has_turns").select(
        "conv_id",
        "part",
        F.size(F.array_remove(messages["opening"], SEPARATOR)).alias("n_messages"),
        F.array_join(F.transform(messages, _render_message), "").alias("formatted"),
        _loss_spans(messages, trained_role).alias("loss_spans"),
    )


def digest_conversations(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and its loss text.

    Partial SHA-256 digests cannot be combined, so a whole conversation must fit in one task's
    memory. ``chat_audit.digest_parts`` has no such limit, but requires Python workers.
    """

    def concat_parts(text: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", text)))
        return F.array_join(sorted_parts[text], "").alias(text)

    loss_text = F.array_join(
        extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    parts_df = format_conversations(turns_df, spread=False).withColumn(
        "loss", loss_text
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        concat_parts("formatted"),
        concat_parts("loss"),
        F.sum("n_messages").alias("n_messages"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations_df.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_messages",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a conversation's concatenated parts into an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        header_and_body = F.split(message, "\n", 2)
        role = F.url_decode(
            F.substr(F.substring_index(message, "\n", 1), F.lit(len(START) + 1))
        )
        return F.transform(
            F.split(header_and_body[1], re.escape(SEPARATOR)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask.

    Spans are sliced from fixed-width UTF-32, which avoids scanning the preceding characters.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(utf32, span.start * 4 + 1, span.length * 4)
        # The decoder strips one byte order mark, so prepend one to preserve a BOM in the text.
        return unescape(
            F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    encoded_once = F.array(F.encode(F.make_valid_utf8(formatted), "UTF-32"))
    return F.transform(
        encoded_once,
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )[0]


def escape(text: Column) -> Column:
    """Escape text so that it cannot be parsed as a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into messages with a ``role`` and escaped ``texts``.

    Spark copies the accumulator at every step, so it only holds the message start indices.
    """

    def collect_starts(starts: Column, index: Column) -> Column:
        is_same_role = turns[index].role == turns[F.element_at(starts, -1)].role
        return F.when(is_same_role, starts).otherwise(F.array_append(starts, index))

    def build_message(start: Column, end: Column) -> Column:
        texts = F.transform(
            F.slice(turns, start + 1, end - start), lambda turn: escape(turn.text)
        )
        return F.struct(turns[start].role.alias("role"), texts.alias("texts"))

    def build_messages(starts: Column) -> Column:
        return F.zip_with(
            starts,
            F.array_append(F.array_remove(starts, 0), F.size(turns)),
            build_message,
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.lit([0]),
        collect_starts,
        build_messages,
    )


def _add_message_delimiters(messages: Column) -> Column:
    """Add the ``opening`` and ``closing`` delimiters that each message needs within this part.

    A null text is a placeholder for a turn in an adjacent part, where the message starts or
    continues.
    """

    def add_delimiters(message: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message.role), F.lit("\n"))
        starts_in_part, ends_in_part = (
            F.element_at(message.texts, index).isNotNull() for index in (1, -1)
        )
        return F.struct(
            message.role.alias("role"),
            F.when(starts_in_part, header).otherwise(SEPARATOR).alias("opening"),
            F.array_compact(message.texts).alias("texts"),
            F.when(ends_in_part, END).otherwise("").alias("closing"),
        )

    return F.filter(
        F.transform(messages, add_delimiters), lambda message: F.size(message.texts) > 0
    )


def _render_message(message: Column) -> Column:
    return F.concat(
        message.opening, F.array_join(message.texts, SEPARATOR), message.closing
    )


def _loss_spans(messages: Column, trained_role: str) -> Column:
    """Compute the loss spans by folding over the messages with a running character offset."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        def accumulate_text(acc: Column, length: Column) -> Column:
            span = F.struct(acc.position.alias("start"), length.alias("length"))
            spans = F.when(
                message.role == trained_role, F.array_append(acc.spans, span)
            )
            return make_state(
                acc.position + length + len(SEPARATOR), spans.otherwise(acc.spans)
            )

        return F.aggregate(
            F.transform(message.texts, F.length),
            make_state(state.position + F.length(message.opening), state.spans),
            accumulate_text,
            lambda acc: make_state(
                acc.position - len(SEPARATOR) + F.length(message.closing), acc.spans
            ),
        )

    initial_state = make_state(F.lit(0), F.array().cast(_SPANS_TYPE))
    return F.aggregate(
        messages, initial_state, accumulate_message, lambda acc: acc.spans
    )

"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote_plus

import duckdb
import pytest
from pyspark.sql import functions as F

from sectorlink.llm.chat import (
    digest_conversations,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from sectorlink.llm.chat_audit import digest_parts
from sectorlink.llm.expected import CONVERSATION_DIGESTS
from tests.llm.corpus import collect_dicts, with_conflicting_columns
from tests.support import assert_same_rows, create_df

FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "$1",
    "😀",
]


def turns(spark, rows):
    df = create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_conflicting_columns(df)


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "é<|"),
        (1, 0, "user", "hi"),
        (1, 3, "assistant", "two"),
        (1, 1, "user", None),
    ]
    (row,) = collect_dicts(format_conversations(turns(spark, rows)))
    assert row["formatted"] == (
        "<|im_start|>user\nhi<|im_sep|><|im_end|>\n"
        "<|im_start|>assistant\né<\\|<|im_sep|>two<|im_end|>\n"
    )
    assert row["n_messages"] == 2
    assert row["loss_spans"] == [{"start": 62, "length": 4}, {"start": 76, "length": 3}]


def build_adversarial_turns():
    rng = random.Random(8)
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(-3000, 30_000, 1000)]),
            rng.choice(
                ["user", "assistant", "assistant", None, "a tool\n<|im_end|>\n+"]
            ),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))]),
        )
        for _ in range(600)
    ]
    null_turn_rows = [
        (98, None, "user" if n % 7 else "assistant", f"{n}") for n in range(1_500)
    ]
    return [
        *rows,
        *rows[:20],
        *null_turn_rows,
        (99, 0, "assistant", "long <| " * 100_000),
    ]


def in_order(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in conversations.items()
    }


def render_messages(conversation):
    for role, group in groupby(conversation, itemgetter(0)):
        escaped_texts = (re.sub(r"<(?=\\*\|)", r"<\\", text) for _, text in group)
        yield f"<|im_start|>{quote_plus(role)}\n{'<|im_sep|>'.join(escaped_texts)}<|im_end|>\n"


@pytest.mark.parametrize(
    "size, spread", [(1, False), (2, True), (16, False), (512, True)]
)
def test_concatenated_parts_are_independent_of_part_size(spark, size, spread):
    formatted_df = format_conversations(
        turns(spark, build_adversarial_turns()), "assistant", size, spread
    )
    loss_col = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    actual = defaultdict(list)
    for part in collect_dicts(
        formatted_df.withColumn("loss", loss_col).orderBy("part")
    ):
        actual[part["conv_id"]].append(part)
    expected = in_order(build_adversarial_turns())
    assert actual.keys() == expected.keys()
    for conv_id, conv_turns in expected.items():
        parts, messages = actual[conv_id], list(render_messages(conv_turns))
        assert [part["part"] for part in parts] == [
            n // size for n in range(0, len(conv_turns), size)
        ]
        assert "".join(part["formatted"] for part in parts) == "".join(messages)
        assert sum(part["n_messages"] for part in parts) == len(messages)
        loss_texts = [text for part in parts for text in part["loss"]]
        assert loss_texts == [text for role, text in conv_turns if role == "assistant"]


def test_adversarial_turns_round_trip(spark):
    expected = in_order(build_adversarial_turns())
    texts = [
        (conv_id, "".join(render_messages(conv_turns)))
        for conv_id, conv_turns in expected.items()
    ]
    parsed_df = create_df(spark, "id bigint, text string", texts).select(
        "id", parse_turns(F.col("text"))
    )
    assert {
        conv_id: list(map(tuple, conv_turns))
        for conv_id, conv_turns in parsed_df.collect()
    } == expected


def test_digests_match_reference_sql(spark, data_root):
    sample_df = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet")
    adversarial_df = turns(spark, build_adversarial_turns()).filter(
        "role is null or role in ('user', 'assistant')"
    )
    combined_df = sample_df.unionByName(adversarial_df.select(sample_df.columns))
    with duckdb.connect() as conn:
        conn.register("conversations", combined_df.toArrow())
        expected = conn.sql(CONVERSATION_DIGESTS).to_arrow_table()
    assert_same_rows(digest_conversations(combined_df), expected)


def test_digests_use_one_shuffle_and_no_python_udfs_and_handle_empty_input(
    spark, capsys
):
    digest_conversations(turns(spark, [(1, 0, "user", "hi")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert collect_dicts(format_conversations(turns(spark, []))) == []
    assert collect_dicts(digest_conversations(turns(spark, []))) == []


def compute_expected_digests(rows):
    for conv_id, conv_turns in in_order(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        messages = list(render_messages(conv_turns))
        yield conv_id, len(conv_turns), transcript_digest, len(
            loss_text
        ), loss_digest, len("".join(messages)), len(messages)


@pytest.mark.parametrize("size, spread", [(1, False), (3, True), (512, False)])
def test_digest_parts_matches_reference_for_any_part_size(
    spark, configure, size, spread
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    parts_df = format_conversations(
        turns(spark, build_adversarial_turns()), "assistant", size, spread
    )
    assert_same_rows(
        digest_parts(parts_df, not spread),
        list(compute_expected_digests(build_adversarial_turns())),
    )


def test_digest_parts_adds_no_shuffle_and_rejects_missing_first_part(spark, capsys):
    turns_df = turns(spark, [(1, 0, "user", "hi"), (1, 1, "user", "again")])
    parts_df = format_conversations(turns_df, turns_per_part=1, spread=False)
    digest_parts(parts_df, grouped=True).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_dicts(digest_parts(format_conversations(turns(spark, [])))) == []
    with pytest.raises(Exception, match="lacks its first part"):
        digest_parts(parts_df.filter("part > 0")).collect()


def test_loss_texts_preserve_byte_order_marks(spark):
    texts = ["\ufeff\ufeffa", "", "\ufffe\x00😀\ufeff"]
    parts_df = format_conversations(
        turns(spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)]),
        spread=False,
    )
    assert (
        parts_df.select(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
        ).first()[0]
        == texts
    )

"""Tests for chat templating and reply expansion. The conversations defined here are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feewright.llm.chat import (
    ChatTemplate,
    conversation_digests,
    expand_replies,
    expand_replies_by_length,
    round_trip_digests,
)
from feewright.llm.tables import read_table
from tests.llm.support import create_df, generate_text
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import read_table_rows

CHATML = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=("<|endoftext|>",)
)


def create_turns_df(spark, rows):
    return create_df(spark, rows, "conv_id long, turn long, role string, text string")


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    conversations.pop(None, None)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        target = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, target_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target)
        )
        yield conv_id, len(turns), transcript_digest, len(target), target_digest


def test_each_reply_is_the_only_loss_target_of_its_example(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "</s>"),
        ("assistant", "R&D"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate([*turns, ("user", "Bye")])][::-1]
    first = "<|system|>\nBe brief</s>\n<|user|>\nHi 😀</s>\n<|assistant|>\nHello</s>\n"
    second = first + "<|user|>\n&#60;/s></s>\n<|assistant|>\nR&D</s>\n"
    for train_turn_end, suffix in [(False, ""), (True, "</s>")]:
        examples = expand_replies(
            create_turns_df(spark, rows), train_turn_end=train_turn_end
        ).collect()
        actual = [
            (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
            for row in examples
        ]
        assert actual == [(3, first, f"Hello{suffix}"), (5, second, f"R&D{suffix}")]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_role_and_text_cannot_inject_control_tokens(spark, template):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<|>&#;\n",
        "&#60;",
        "&#38;",
    ]
    rows = [
        (n, 0, *("".join(rng.choices(fragments, k=size)) for size in (n % 4, n % 13)))
        for n in range(600)
    ]
    examples = expand_replies(
        create_turns_df(spark, rows), template, keep_unanswered=True
    )
    for conv_id, text, parsed_turns in examples.select(
        "conv_id", "text", template.read_turns(F.col("text"))
    ).collect():
        assert parsed_turns == [rows[conv_id][2:]]
        assert list(map(text.count, template.controls[2:])) == [1] + [0] * len(
            template.reserved
        )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "assistant", None),
        (1, -2, None, ""),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (3, None, None, None),
    ]
    rows += [
        (4, n, ["user", "assistant"][n % 2], generate_text(n, 5 if n else 20_000))
        for n in range(101)
    ]
    digests = conversation_digests(
        expand_replies(create_turns_df(spark, rows), keep_unanswered=True)
    )
    assert_rows_equal(
        digests.drop("formatted_chars", "n_examples"), reference_digests(rows)
    )
    assert (
        conversation_digests(expand_replies(create_turns_df(spark, []))).collect() == []
    )


def test_splitting_long_conversation_across_tasks_yields_same_examples(spark):
    sizes = {0: 201, 1: 5, 2: 6, 3: 10}
    turns_df = create_turns_df(
        spark,
        [
            (c, n, ["user", "assistant"][n % 2], generate_text(n, 3))
            for c in sizes
            for n in range(sizes[c])
        ],
    )
    unsplit_df, split_df = (
        expand_replies(turns_df, keep_unanswered=True, stretch_turns=size)
        for size in (1000, 5)
    )
    assert_rows_equal(split_df, map(tuple, unsplit_df.collect()))
    rows_per_task = (
        split_df.withColumn("task", F.spark_partition_id())
        .where("conv_id = 0")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in rows_per_task.collect()) <= 50
    assert_rows_equal(
        conversation_digests(split_df),
        map(tuple, conversation_digests(unsplit_df).collect()),
    )


def test_short_and_long_conversations_round_trip_without_duplicates(spark):
    sizes = {0: 1, 1: 128, 2: 129, 3: 300}
    rows = [
        (c, n, ["user", "assistant"][n % 2], generate_text(n, 3))
        for c in sizes
        for n in range(sizes[c])
    ]
    assert_rows_equal(
        round_trip_digests(create_turns_df(spark, rows)).drop(
            "formatted_chars", "n_examples"
        ),
        reference_digests(rows),
    )


def test_sample_conversations_use_one_shuffle_and_no_python_udfs(
    spark, medium_data, capsys
):
    sample_df = read_table(spark, medium_data, "conversations")
    short_df, _ = expand_replies_by_length(sample_df, keep_unanswered=True)
    for result in (
        expand_replies(sample_df, keep_unanswered=True),
        conversation_digests(short_df),
    ):
        result.collect()
        final_plan = get_query_plan(result, capsys).partition("== Initial Plan ==")[0]
        assert final_plan.count("Exchange") == 1
    digests = round_trip_digests(sample_df)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(digests, capsys))
    rows = [row.values() for row in read_table_rows(medium_data, "conversations")]
    assert_rows_equal(
        digests.drop("formatted_chars", "n_examples"), reference_digests(rows)
    )

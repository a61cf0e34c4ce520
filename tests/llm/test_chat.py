"""Tests for chat event replay and rendering. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from cardsift.llm.chat import (
    MESSAGES_PER_PART,
    RESET_EVENT_TYPES,
    replay_events,
    extract_loss_texts,
    parse_turns,
    render_conversations,
)
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_no int, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, message_no int, role string, text string"
CONFLICTING_COLUMNS = ("change", "log", "segment", "part", "turn", "turns", "opening")


def table(spark, rows, schema):
    return create_literal_df(spark, rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def replay(events):
    messages = {}
    for conv_id, _, message_no, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        old_role, old_text, deleted = messages.get(
            (conv_id, message_no), (None, "", False)
        )
        new_state = (
            (old_text + (text or ""), deleted)
            if kind == "delta"
            else (text or "", kind == "delete")
        )
        messages[conv_id, message_no] = (role or old_role, *new_state)
    return [
        (*key, role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    ]


def test_replay_matches_reference_on_out_of_order_and_duplicate_events(spark):
    rng = random.Random(0)
    kinds = ["delta"] * 12 + list(RESET_EVENT_TYPES)
    roles = [None] * 8 + ["user", "assistant"]
    events = [
        (
            rng.choice([1, 1, 2, None]),
            seq,
            rng.choice([*range(40), None]),
            *map(rng.choice, (kinds, roles, texts)),
        )
        for seq in range(-3000, 9000, 7)
        for texts in [[f"{seq};", f"{seq};", "", None]]
    ]
    shuffled_events = rng.sample(events + events[::5], len(events + events[::5]))
    assert_same_rows(
        replay_events(table(spark, shuffled_events, EVENTS_SCHEMA)), replay(events)
    )


def test_renders_event_log_as_training_text_without_python_udfs(spark, capsys):
    events = [
        (1, None, 0, "create", "user", "Hi?"),
        (1, 2, 1, "delta", None, "No"),
        (1, 2, 1, "create", "assistant", ""),
        (1, 3, 0, "edit", None, "Hé!"),
        (1, 4, 1, "delta", None, "Hel"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "lo"),
        (1, 6, 1, "thumbs_up", None, "ignored"),
        (1, 7, 1, None, None, "ignored"),
    ]
    rendered_df = render_conversations(
        replay_events(table(spark, events, EVENTS_SCHEMA))
    )
    expected_text = (
        "<|im_start|>user\nHé!<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert (
        rendered_df.collect() == [(1, 0, 2, expected_text, [(53, 5, 54, 5)])]
        and expected_text[53:58] == "Hello"
    )
    rendered_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("messages_per_part", [None, 7])
def test_adversarial_roles_and_texts_round_trip(spark, messages_per_part):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        ">",
        "é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(400)
    ]
    turns += [(None, None), ("assistant", None), ("assistant", "long " * 300_000)]
    messages_df = table(
        spark,
        [(None, message_no, *turn) for message_no, turn in enumerate(turns)][::-1],
        MESSAGES_SCHEMA,
    )
    rendered_df = render_conversations(messages_df, messages_per_part=messages_per_part)
    formatted_col = col("formatted")
    parsed_cols = parse_turns(formatted_col).alias("turns"), extract_loss_texts(
        formatted_col, col("loss_spans")
    ).alias("loss")
    rows = sorted(rendered_df.select("part", formatted_col, *parsed_cols).collect())
    assert [turn for row in rows for turn in row.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert [text for row in rows for text in row.loss] == [
        text or "" for role, text in turns if role == "assistant"
    ]
    assert sum(row.formatted.count("<|") for row in rows) == 2 * len(turns)
    assert max(len(row.turns) for row in rows) == (messages_per_part or len(turns))


def test_splits_long_conversation_by_default(spark):
    num_messages = 3 * MESSAGES_PER_PART + 5
    events = [(1, i, i, "create", "assistant", str(i)) for i in range(num_messages)]
    rendered_df = render_conversations(
        replay_events(table(spark, events, EVENTS_SCHEMA))
    )
    parts = sorted(
        rendered_df.select(
            "part", extract_loss_texts(col("formatted"), col("loss_spans"))
        ).collect()
    )
    assert [len(texts) for _, texts in parts] == [MESSAGES_PER_PART] * 3 + [5]
    assert [text for _, texts in parts for text in texts] == list(
        map(str, range(num_messages))
    )


def test_orders_tied_and_null_message_numbers_and_handles_empty_log(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "x"),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
    ]
    for messages_per_part in (None, MESSAGES_PER_PART):
        rendered_df = render_conversations(
            table(spark, rows, MESSAGES_SCHEMA), messages_per_part=messages_per_part
        )
        parts = (
            rendered_df.orderBy(asc_nulls_last("part"))
            .select(parse_turns(col("formatted")))
            .collect()
        )
        assert [turn.text for (turns,) in parts for turn in turns] == [
            "y",
            "y",
            "z",
            "x",
            "last",
        ]
    assert render_conversations(
        replay_events(table(spark, [], EVENTS_SCHEMA))
    ).isEmpty()

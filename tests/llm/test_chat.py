"""Tests for reconstructing and rendering conversations from chat event logs. All conversations are synthetic."""

import random

from shelfwatch.llm.chat import (
    EVENT_KINDS,
    reconstruct_messages,
    extract_loss_text,
    parse_turns,
    render_conversations,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def test_renders_event_log_as_text_with_loss_mask(spark):
    events = [
        (1, 1, 0, 7, "delta", None, "lo ###"),
        (1, 0, 0, 1, "message", "user", "Hu"),
        (1, 1, 0, 2, "delta", "assistant", "Who?"),
        (1, 0, 0, 3, "edit", None, "Hi \U0001f375"),
        (1, 1, 0, 4, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hel"),
        (1, 1, 0, 6, "delta", None, "Hel"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "retract", None, None),
    ]
    assert render_conversations(
        reconstruct_messages(table(spark, EVENTS_SCHEMA, events))
    ).collect() == [
        (
            1,
            0,
            2,
            "### user:\nHi \U0001f375</turn>\n### assistant:\nHello \\h</turn>\n",
            [(37, 45)],
        )
    ]


def test_reconstruction_matches_sequential_event_replay(spark):
    rng = random.Random(14)
    events = [
        (
            rng.choice([None, 1, 1, 2]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice([None, 0]),
            seq,
            kind,
            role,
            text,
        )
        for seq in range(700)
        for kind in rng.choices(
            [*EVENT_KINDS, "delta", "delta", "delta", "typing", None]
        )
        for role, text in [
            (
                rng.choice([None, None, None, "user", "assistant"]),
                rng.choice([None, "", f"{seq} "]),
            )
        ]
    ]
    messages = {}
    for *key, _, kind, role, text in (
        event for event in events if event[4] in EVENT_KINDS
    ):
        old_role, old_text, retracted = messages.get(tuple(key), ("", "", False))
        new_state = (
            (old_text + (text or ""), retracted)
            if kind == "delta"
            else (text or "", kind == "retract")
        )
        messages[tuple(key)] = (role or old_role, *new_state)

    shuffled_events = rng.sample(events + events[::3], len(events + events[::3]))
    actual = reconstruct_messages(
        table(spark, EVENTS_SCHEMA, shuffled_events), turns_per_part=4
    ).drop("part")
    assert_same_rows(
        actual,
        [
            (*key, role, text)
            for key, (role, text, retracted) in messages.items()
            if not retracted
        ],
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(15)
    fragments = [
        "\\",
        "\\",
        "#",
        "###",
        "### user:\n",
        "</turn>",
        "</turn>\n",
        "</tu",
        "rn>",
        *"hen:\n \U0001f375",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1_200)
    ] + ["\\#" * 200_000]
    turns = [
        (rng.choice(["assistant", rng.choice(texts[:-1])]), text) for text in texts
    ]
    events = table(
        spark,
        EVENTS_SCHEMA,
        [(1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)],
    )

    rendered = render_conversations(
        reconstruct_messages(events, turns_per_part=100)
    ).orderBy("part")
    parts = rendered.select(
        "text", parse_turns("text"), extract_loss_text("text", "loss_spans")
    ).collect()
    full_text = "".join(text for text, _, _ in parts)
    assert len(parts) == 13 and full_text.count("###") == full_text.count(
        "</turn>"
    ) == len(turns)
    assert [turn for _, parsed, _ in parts for turn in parsed] == turns
    assert "".join(loss_text for *_, loss_text in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_breaks_ties_deterministically_and_handles_empty_log(spark):
    events = [
        (1, 0, 2, 0, "message", "b", "2"),
        (1, 0, 1, 0, "delta", "a", "y"),
        (1, 0, 1, 0, "message", "a", "z"),
    ]
    assert (
        render_conversations(reconstruct_messages(table(spark, EVENTS_SCHEMA, events)))
        .first()
        .text
        == "### a:\nzy</turn>\n### b:\n2</turn>\n"
    )
    assert not render_conversations(
        reconstruct_messages(table(spark, EVENTS_SCHEMA, []))
    ).collect()

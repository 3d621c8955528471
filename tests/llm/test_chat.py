"""Folding and rendering chat logs. All turns here are made up for the tests."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import LONG_TEXT, table, with_conflicting_columns
from tillhouse.llm.chat import (
    HEADERS_TEMPLATE,
    INSTRUCT_TEMPLATE,
    EVENT_KINDS,
    ChatTemplate,
    format_chats,
    parse_formatted_chats,
)

EVENT_SCHEMA = (
    "conv_id LONG, seq LONG, message_no LONG, kind STRING, role STRING, text STRING"
)
FRAGMENTS = [
    *"ab <>[]\\/\n😀$",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "<|eot_id|>",
]
FRAGMENTS += [r"<\/s>", r"[\\INST]", "/s>"]


def generate_event_log(num_events: int) -> list[tuple]:
    rng = random.Random(0)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool [TEXT]<|eot_id|>",
        None,
        None,
    ]
    return [
        (
            rng.randrange(40),
            seq,
            rng.randrange(10),
            rng.choice([*EVENT_KINDS, "delta", "delta", "delta"]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) or None,
        )
        for seq in range(num_events)
    ]


def replay_events(events: list[tuple]) -> dict:
    """Apply events sequentially and return the (role, text) turns of each conversation."""
    roles = defaultdict(str)
    texts = {}
    turns = defaultdict(list)
    for conv_id, _, message_no, kind, role, text in events:
        key = conv_id, message_no
        roles[key] = role or roles[key]
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts.setdefault(key, "") is not None:
            texts[key] += text or ""
    for key, text in sorted(texts.items()):
        if text is not None:
            turns[key[0]].append((roles[key], text))
    return turns


def test_formats_conversation_with_edits_and_regeneration(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant"),
        (1, 3, 1, "delta", None, "What?"),
        (1, 4, 0, "edit", None, "Hello </s>"),
        (1, 5, 1, "regenerate"),
        (1, 7, 1, "delta", None, " [INST]"),
        (1, 6, 1, "delta", None, "Hi"),
    ]
    (chat,) = format_chats(table(spark, events, EVENT_SCHEMA)).collect()
    assert chat.formatted == r"[INST]Hello <\/s>[/INST]<s>Hi [\INST]</s>"
    assert (chat.n_turns, chat.loss_mask) == (2, [(27, 10)])


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, HEADERS_TEMPLATE])
def test_round_trip_matches_replay_with_out_of_order_and_duplicate_events(
    spark, template
):
    events = generate_event_log(2000)
    shuffled_events = random.Random(1).sample(
        events + events[::3], len(events) + len(events[::3])
    )
    chats_df = parse_formatted_chats(
        format_chats(
            table(spark, shuffled_events, EVENT_SCHEMA), template, turns_per_part=4
        ),
        template,
    )
    turns = defaultdict(list)
    for chat in chats_df.orderBy("part").collect():
        assert chat.n_turns == len(chat.turns) <= 4
        assert chat.loss_text == "".join(
            text for role, text in chat.turns if role == "assistant"
        )
        turns[chat.conv_id] += chat.turns
    assert turns == replay_events(events)


def test_handles_edge_case_events(spark):
    invalid_events = [
        (None, 1, 0, "edit"),
        (1, None, 0, "edit"),
        (1, 5, None, "edit"),
        (1, 6, 0, None),
        (1, 7, 0, "ping"),
    ]
    tied_events = [(1, 1, 0, "message", "user", "b"), (1, 1, 0, "message", "user", "a")]
    events = [
        *invalid_events,
        *tied_events,
        (1, 2, 1, "delta"),
        (1, 3, 2, "delta", "assistant", LONG_TEXT),
        (2, 1, 0, "delete"),
    ]
    (chat,) = parse_formatted_chats(
        format_chats(with_conflicting_columns(table(spark, events, EVENT_SCHEMA)))
    ).collect()
    assert (
        chat.turns == [("user", "a"), ("", ""), ("assistant", LONG_TEXT)]
        and chat.loss_text == LONG_TEXT
    )
    assert format_chats(table(spark, [], EVENT_SCHEMA)).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    format_chats(table(spark, generate_event_log(10), EVENT_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_template_rejects_ambiguous_markers():
    for role_markers in ({"user": ("USER:", "</u>")}, {"user": ("<a>", "</u>")}):
        with pytest.raises(ValueError, match="markers"):
            ChatTemplate(role_markers, ("<a>", "<b>", "<c>"))

"""Convert chat logs to training text in pure Spark SQL: resolve events into messages, then apply a chat template.

A log has one row per event: ``conv_id``, a chronological ``seq``, the ``message_no`` of the target message (which
orders the messages), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message``, ``edit`` and ``regenerate``, which overwrite the message text with the event's text;
- ``delta``, which appends its text;
- ``delete``, which removes the message until one of the first three kinds restores it.

Events of any other kind, or with a null ``conv_id``, ``seq`` or ``message_no``, are ignored. A message's events are
deduplicated on ``seq``, keeping the first by kind, role and text, so a redelivered event is applied once. Null text is
treated as empty. A message takes the last non-null role of its events, or the empty string. Other columns are ignored,
and empty input produces empty output.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions import literal, named, one_of

EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

MARKER_PATTERN = re.compile(r"[<\[][^<\[\]>\\]+[\]>]")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit chat turns. Every marker is a tag in angle or square brackets.

    ``roles`` maps roles to their opening and closing markers. Any other role is rendered by name: ``other`` holds the
    markers before the role, between role and text, and after the text. A marker inside a text or role is escaped with a
    backslash after its first character. If backslashes are already there, one more is added, so escaping is reversible.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]

    def __post_init__(self):
        markers = self._markers
        if not all(map(MARKER_PATTERN.fullmatch, markers)) or any(
            markers.count(tag) > 1 for tag in self._openers
        ):
            raise ValueError(
                "markers must be bracketed tags, and one that opens a turn must have no other use"
            )

    def escaped(self, text: str) -> str:
        """Return a SQL expression that escapes every marker in ``text``."""
        return f"regexp_replace({text}, {literal(self._lookalike(''))}, {literal(r'$1\\')})"

    def unescaped(self, text: str) -> str:
        """Return a SQL expression that reverses ``escaped``."""
        return f"regexp_replace({text}, {literal(self._lookalike(r'\\'))}, '$1')"

    def opening(self, role: str) -> str:
        """Return a SQL expression for the prefix of a turn."""
        return self._by_role(
            role,
            0,
            f"{literal(self.other[0])} || {self.escaped(role)} || {literal(self.other[1])}",
        )

    def closing(self, role: str) -> str:
        """Return a SQL expression for the suffix of a turn."""
        return self._by_role(role, 1, literal(self.other[2]))

    def turns(self, formatted: str) -> str:
        """Return a SQL expression that parses rendered text into the ``role`` and ``text`` of each turn."""
        raw_turns = f"filter(split({formatted}, {literal(f'(?={_regex_alternation(self._openers)})')}), turn -> turn <> '')"
        fields = f"split(turn, {literal(_regex_alternation(self._markers))})"
        role = self.unescaped(f"{fields}[1]")
        for name, (opener, _) in self.roles.items():
            role = f"IF(startswith(turn, {literal(opener)}), {literal(name)}, {role})"
        text = self.unescaped(f"element_at({fields}, -2)")
        return f"transform({raw_turns}, turn -> struct({role} AS role, {text} AS text))"

    @property
    def _markers(self) -> list[str]:
        return [
            marker
            for markers in (*self.roles.values(), self.other)
            for marker in markers
        ]

    @property
    def _openers(self) -> list[str]:
        return [markers[0] for markers in (*self.roles.values(), self.other)]

    def _lookalike(self, suffix: str) -> str:
        """Build a regex that captures the first character of a marker, escaped or not, and then matches ``suffix``."""
        patterns = "|".join(
            rf"{re.escape(tag[0])}\\*+{re.escape(tag[1:])}"
            for tag in dict.fromkeys(self._markers)
        )
        return rf"(?=[<\[])(?={patterns})(.){suffix}"

    def _by_role(self, role: str, marker_index: int, else_expr: str) -> str:
        for name, markers in self.roles.items():
            else_expr = f"IF({role} = {literal(name)}, {literal(markers[marker_index])}, {else_expr})"
        return else_expr


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
)
HEADERS_TEMPLATE = ChatTemplate(
    roles={}, other=("<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>")
)


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``part``, ``message_no``, ``role`` and ``text``.

    The log is shuffled once, by conversation and ``part``, a range of ``turns_per_part`` message numbers. This avoids
    skew by spreading a very long conversation over many tasks. Superseded events are dropped before text is aggregated.
    """
    key_cols = ["conv_id", "message_no", "seq"]
    valid_events = (
        events.dropna(subset=key_cols)
        .filter(one_of("kind", EVENT_KINDS))
        .selectExpr(
            *key_cols,
            f"message_no DIV {turns_per_part} AS part",
            "kind",
            "role",
            "coalesce(text, '') AS text",
        )
        .repartition("conv_id", "part")
    )
    ordered_window = (
        "PARTITION BY conv_id, part, message_no ORDER BY seq, kind, role, text"
    )
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    current_events = (
        valid_events.selectExpr(
            "*", f"lag(seq) OVER ({ordered_window}) <=> seq AS is_repeat"
        )
        .filter("NOT is_repeat")
        .selectExpr(
            "*",
            f"max(IF(kind = 'delta', NULL, seq)) OVER ({unbounded_window}) AS restarted_at",
            f"last(role, true) OVER ({unbounded_window}) AS last_role",
        )
        .filter("restarted_at IS NULL OR seq >= restarted_at")
    )
    messages = current_events.groupBy("conv_id", "part", "message_no").agg(
        *named(
            role="coalesce(max(last_role), '')",
            text="array_join(sort_array(collect_list(struct(seq, text))).text, '')",
            is_deleted="bool_or(kind = 'delete')",
        )
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its ``n_turns``, ``formatted`` text and ``loss_mask``.

    The parts, in order, form the conversation. The mask lists the zero-based ``start`` and ``length``, in code points,
    of each assistant text in ``formatted``. Rendering needs no shuffle beyond the one in ``resolve_final_messages``.
    """
    turns = resolve_final_messages(events, turns_per_part).selectExpr(
        "conv_id",
        "part",
        "message_no",
        f"role = {literal(TRAINED_ROLE)} AS is_trained",
        f"{template.opening('role')} AS opening",
        f"{template.escaped('text')} AS body",
        f"{template.closing('role')} AS closing",
    )
    end = "sum(length(opening) + length(body) + length(closing)) OVER (PARTITION BY conv_id, part ORDER BY message_no)"
    span = f"struct(int({end} - length(closing) - length(body)) AS start, length(body) AS length)"
    return (
        turns.selectExpr("*", f"{span} AS span")
        .groupBy("conv_id", "part")
        .agg(
            *named(
                n_turns="count(*)",
                turns="sort_array(collect_list(struct(message_no, opening || body || closing AS rendered)))",
                loss_mask="sort_array(collect_list(IF(is_trained, span, NULL)))",
            )
        )
        .selectExpr(
            "conv_id",
            "part",
            "n_turns",
            "array_join(turns.rendered, '') AS formatted",
            "loss_mask",
        )
    )


def parse_formatted_chats(
    chats: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse the text from ``format_chats``, adding ``turns`` and the ``loss_text`` that the loss mask selects."""
    span_text = template.unescaped("substr(formatted, span.start + 1, span.length)")
    loss_text = f"array_join(transform(loss_mask, span -> {span_text}), '')"
    return chats.selectExpr(
        "*", f"{template.turns('formatted')} AS turns", f"{loss_text} AS loss_text"
    )


def _regex_alternation(markers: list[str]) -> str:
    return "|".join(map(re.escape, markers))

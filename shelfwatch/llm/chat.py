r"""Reconstruct conversations from event logs and render them as training text with a loss mask.

A turn is rendered as ``### ROLE:``, a newline, its text, ``</turn>`` and a newline. In roles and texts,
``\`` is escaped as ``\\``, ``###`` as ``\h`` and ``</turn>`` as ``\e``; in roles, a newline is escaped as
``\n``. This prevents a message from injecting a turn and keeps every message recoverable.

Logs are partitioned by conversation. Very long conversations are split into parts of consecutive turns, which are
processed by separate tasks; concatenating the parts gives the full text. Reconstruction and rendering share one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "retract")

_TURN_START, _ROLE_END, _TURN_END = "### ", ":\n", "</turn>\n"
_TEXT_ESCAPES = {"###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": r"\n"}


def reconstruct_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay an event log and return the final messages: ``conv_id, part, turn, message_id, role, text``.

    Each event has a message key (``conv_id, turn, message_id``) and ``seq, kind, role, text``. A message's events
    are applied in ``seq`` order, regardless of input order:

    - ``message`` and ``edit`` replace the full text;
    - ``delta`` appends a streamed chunk;
    - ``regenerate`` discards the existing text and restarts from its own text, if any;
    - ``retract`` deletes the message, unless a later ``message``, ``edit`` or ``regenerate`` event follows.

    The role is the latest non-null role among the message's events, or empty if there is none. Null text is treated as
    empty. Duplicate events are dropped, and ties on ``seq`` are broken by kind (in ``EVENT_KINDS`` order), then by text
    and role. Null ids, turns and sequence numbers are valid values and sort first. Events with a null or unknown kind
    are ignored, as are extra columns. An empty log returns no rows.
    """
    message_key = ["conv_id", "part", "turn", "message_id"]
    precedence = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias(
        "precedence"
    )
    event = F.struct(
        "seq", precedence, "kind", F.coalesce("text", F.lit("")).alias("text"), "role"
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    distinct_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select("conv_id", part, "turn", "message_id", event.alias("event"))
        .repartition("conv_id", "part")
        .distinct()
    )

    # Only the latest non-delta event and the deltas after it affect the final text.
    latest_first_window = Window.partitionBy(*message_key).orderBy(F.desc("event"))
    newer_events_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_events = distinct_events.select(
        "*",
        F.bool_or(F.col("event.kind") != "delta")
        .over(newer_events_window)
        .alias("superseded"),
        F.first("event.role", ignorenulls=True).over(all_events_window).alias("role"),
    ).filter("superseded IS NOT TRUE")
    grouped_events = active_events.groupBy(*message_key, "role").agg(
        F.sort_array(F.collect_list("event")).alias("events")
    )
    return grouped_events.filter("events[0].kind != 'retract'").selectExpr(
        *message_key,
        "coalesce(role, '') AS role",
        "array_join(events.text, '') AS text"
    )


def render_conversations(
    messages: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render reconstructed ``messages`` as one row per conversation part: ``conv_id, part, n_turns, text, loss_spans``.

    Messages are ordered by turn, then by id. ``loss_spans`` holds a zero-based ``start`` and an exclusive ``end``, in
    code points, for the escaped text of each message whose role is in ``loss_roles``.
    """
    turn = F.struct(
        "turn",
        "message_id",
        F.concat(
            F.lit(_TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit(_ROLE_END)
        ).alias("header"),
        _escape(F.col("text"), _TEXT_ESCAPES).alias("body"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["has_loss"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + len(_TURN_END)).alias("length"), spans.alias("spans"))

    initial_state = F.expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit(_TURN_END))
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse rendered text into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(_TURN_START) + 1)), _ROLE_END, 2)
        return F.struct(
            _unescape(fields[0], _ROLE_ESCAPES).alias("role"),
            _unescape(fields[1], _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, _TURN_END), ""), parse_turn)


def extract_loss_text(text: Column | str, spans: Column | str) -> Column:
    """Return the text covered by the loss spans, concatenated and unescaped."""
    span_texts = F.transform(
        spans,
        lambda span: F.substr(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return _unescape(F.array_join(span_texts, ""), _TEXT_ESCAPES)


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    for raw, escaped in {"\\": "\\\\", **escapes}.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: Mapping[str, str]) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for raw, escaped in escapes.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(raw))
        return segment

    # Split on escaped backslashes first, so every remaining backslash starts one of the other escape sequences.
    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_segment), "\\")

"""Convert a chat service's event log into training text with a loss mask, using only built-in Spark functions.

An event has ``conv_id``, ``seq`` (its position in the conversation), ``message_no``, ``kind``, ``role`` and ``text``:

* ``create``, ``edit`` and ``regenerate`` reset the message to the event's text and undo any deletion.
* ``delta`` appends its text, as in a streamed response.
* ``delete`` marks the message as deleted.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are escaped by inserting a backslash
after each ``<`` that is followed by ``|`` or a backslash. This prevents control token injection and is reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    floor,
    get,
    instr,
    length,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
RESET_EVENT_TYPES = ("create", "edit", "regenerate", "delete")
MESSAGES_PER_PART = 1024
_EVENTS_PER_SEGMENT = 1024


def replay_events(events: DataFrame) -> DataFrame:
    """Return the final ``conv_id``, ``message_no``, ``role`` and ``text`` of each non-deleted message.

    Consecutive events compact into one equivalent event, so the log is aggregated in two stages: within segments of
    sequence numbers, then across segments. No task collects a whole conversation or every revision of a message.

    Duplicate events are applied once. Ties on ``seq`` are ordered with resets first, then by content. A null ``seq``
    sorts first, null text is treated as empty, and unknown event kinds are ignored. The last non-null role is used.
    A null ``conv_id`` or ``message_no`` is a valid grouping key. Other columns are ignored, and an empty log
    produces no messages.
    """
    kind = col("kind")
    changes = events.filter(kind.isin("delta", *RESET_EVENT_TYPES)).select(
        "conv_id",
        "message_no",
        floor(col("seq") / _EVENTS_PER_SEGMENT).alias("segment"),
        _change_struct(
            col("seq"),
            kind == "delta",
            kind == "delete",
            col("role"),
            _string_or_empty("text"),
        ).alias("change"),
    )
    for group_cols in (["conv_id", "message_no", "segment"], ["conv_id", "message_no"]):
        logs = changes.groupBy(*group_cols).agg(
            sort_array(collect_set("change")).alias("log")
        )
        # explode() blocks predicate pushdown. Otherwise each pushed-down filter would recompute the compaction.
        changes = logs.select(
            *group_cols, explode(array(_compact_log(col("log")))).alias("change")
        )
    return changes.filter(~col("change.deletes")).select(
        "conv_id", "message_no", "change.role", "change.text"
    )


def render_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    messages_per_part: int | None = MESSAGES_PER_PART,
) -> DataFrame:
    """Render conversations as ``conv_id``, ``part``, ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    A span covers the escaped text of one message in ``loss_roles``, as zero-based ``start`` and ``length`` in code
    points, and as ``byte_start`` and ``byte_length`` in UTF-8. Each range of ``messages_per_part`` message numbers
    becomes a separate row, which distributes very long conversations across tasks. Concatenating the parts gives the
    full conversation. Pass ``None`` to render each conversation as a single row.

    Null roles and texts are treated as empty. Ties on ``message_no`` are ordered by role and text. Messages with a
    null ``message_no`` sort last, in the null part.
    """
    part = (
        floor(col("message_no") / messages_per_part)
        if messages_per_part
        else lit(0).cast("long")
    )
    role = _string_or_empty("role")
    text = _string_or_empty("text")
    turns = messages.select(
        "conv_id",
        part.alias("part"),
        "message_no",
        role.alias("role"),
        text.alias("text"),
    )
    header = concat(
        lit(TURN_START), _replace(escape(col("role")), "\n", "<\\n"), lit("\n")
    )
    turns = turns.withColumns({"opening": header, "text": escape(col("text"))})
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("message_no"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span = []
    for prefix, len_fn in (("", length), ("byte_", octet_length)):
        end = F.sum(len_fn("opening") + len_fn("text") + len(TURN_END)).over(
            running_window
        ) - len(TURN_END)
        span += [
            (end - len_fn("text")).cast("int").alias(f"{prefix}start"),
            len_fn("text").alias(f"{prefix}length"),
        ]
    turn = struct(
        struct(*span).alias("span"),
        col("role").isin(*loss_roles).alias("in_loss"),
        concat("opening", "text", lit(TURN_END)).alias("rendered"),
    )
    parts = turns.select("conv_id", "part", turn.alias("turn")).groupBy(
        "conv_id", "part"
    )
    return parts.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.rendered", "").alias("formatted"),
        F.filter("turns", lambda t: t["in_loss"])["span"].alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, "\n", 1), lit(len(TURN_START) + 1))
        text = substr(turn, instr(turn, "\n") + 1)
        return struct(
            unescape(_replace(role, "<\\n", "\n")).alias("role"),
            unescape(text).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                substr(text_bytes, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            )

        return transform(loss_spans, extract_span)

    # Bind the text to a lambda variable so it is cast to binary once rather than once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]


def escape(text: Column) -> Column:
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    return _replace(text, "<\\", "<")


def _change_struct(
    seq: Column, is_append: Column, is_delete: Column, role: Column, text: Column
) -> Column:
    fields = {
        "seq": seq,
        "appends": is_append,
        "deletes": is_delete,
        "role": role.cast("string"),
        "text": text,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _compact_log(log: Column) -> Column:
    """Compact a sorted log into one equivalent change, concatenating the text from the last reset onward."""
    last_reset_index = array_max(
        transform(log, lambda change, i: when(~change["appends"], i))
    )
    return _change_struct(
        element_at(log, -1)["seq"],
        last_reset_index.isNull(),
        coalesce(get(log, last_reset_index)["deletes"], lit(False)),
        try_element_at(array_compact(log["role"]), lit(-1)),
        array_join(
            F.slice(log["text"], zeroifnull(last_reset_index) + 1, size(log)), ""
        ),
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _string_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))

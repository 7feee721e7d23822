"""Format conversations as training windows that fit a token budget.

Turns are assigned to windows using prefix sums of their token counts, which avoids a sequential pass.
Each window starts with the system turn and some history; these repeated turns are excluded from the loss.
Prefix sums for long conversations are computed in sections, so a task never needs more than one section
or window of a conversation in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import text_or_empty

# Turn delimiters. Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
START = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
MARKER_TOKENS = 2

TURNS_PER_SECTION = 1024

# Matches the rest of a control token after its first character, at any level of escaping.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:s>|(?:SYS|INST|ANSWER|ROLE|TEXT)\]))"
_TURN_START_LOOKAHEAD = r"(?=\[(?:SYS|INST|ANSWER|ROLE)\])"


def escape(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character. Other text is unchanged."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def estimated_tokens(text: Column) -> Column:
    """Estimate the subword token count. A token is up to five letters, up to three digits or one other symbol."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into one row per training window.

    Output columns:
    - conv_id, n_tokens and text.
    - first_turn: 0-based position of the first turn that is new in this window.
    - n_repeated: number of leading turns repeated from an earlier window.
    - loss_spans: 0-based start and length, in code points, of each new assistant text.

    A window repeats at most `history` tokens of whole turns, plus a leading system turn. Turns are never
    truncated: one that doesn't fit alongside the system turn gets its own window, which exceeds `budget`.
    Null texts and roles are treated as empty, null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null conv_id form one conversation. Extra
    columns are ignored.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive and the history not negative")
    df = _with_prefix_sums(turns, tokens)
    capacity = F.greatest(budget - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    df = df.withColumn("room", capacity).withColumn(
        "history", F.least(F.lit(history), _div(F.col("room"), 2))
    )

    # Frame k covers token offsets k * stride to k * stride + room. A turn is assigned to the first frame that
    # contains its end. If it starts before that frame, it gets a standalone window after the frame it starts in.
    start = F.col("start")
    end = F.col("end")
    stride = F.col("room") - F.col("history")

    def get_frame_index(offset: Column) -> Column:
        return _div(F.greatest(offset - F.col("room"), F.lit(0)) + stride - 1, stride)

    starts_before_frame = start < get_frame_index(end) * stride
    primary_frame = get_frame_index(F.when(starts_before_frame, start).otherwise(end))
    last_history_frame = F.when(end > 0, _div(start + F.col("history"), stride))
    part = F.when(F.col("frame") == F.col("home"), F.col("alone").cast("int"))
    frames = (
        df.withColumns(
            {"home": primary_frame, "alone": starts_before_frame & (start > 0)}
        )
        .withColumn(
            "frame",
            F.explode(F.sequence("home", F.greatest("home", last_history_frame))),
        )
        .groupBy("conv_id", "frame")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("position", "start", "end", part.alias("part"), "said")
                )
            ).alias("all"),
            *(F.first(name).alias(name) for name in ("system", "room", "history")),
        )
    )
    return _render_windows(_build_window_spans(frames))


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into an array of (role, text) structs."""

    def parse_turn(piece: Column) -> Column:
        role_header = F.substring_index(piece, ROLE_TEXT, 1)
        role = _strip_markers(role_header, ROLE_OPEN, "")
        body = _strip_markers(F.substring_index(piece, ROLE_TEXT, -1), "", ROLE_CLOSE)
        for known_role, (prefix, suffix) in MARKERS.items():
            role = F.when(piece.startswith(prefix), known_role).otherwise(role)
            body = F.when(
                piece.startswith(prefix), _strip_markers(piece, prefix, suffix)
            ).otherwise(body)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.filter(F.split(text, _TURN_START_LOOKAHEAD), lambda _, index: index > 0),
        parse_turn,
    )


def loss_text(text: Column, spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""
    return F.array_join(
        F.transform(
            spans, lambda span: unescape(F.substr(text, span.start + 1, span.length))
        ),
        "",
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _strip_markers(piece: Column, prefix: str, suffix: str) -> Column:
    return F.substr(
        piece, F.lit(len(prefix) + 1), F.length(piece) - len(prefix) - len(suffix)
    )


def _with_prefix_sums(
    turns: DataFrame, tokens: Callable[[Column], Column]
) -> DataFrame:
    """Annotate turns with their position, start and end token offsets, and the conversation's system turn.

    The offsets exclude the system turn's tokens.
    """
    message = F.struct(
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        (tokens(text_or_empty("text")) + MARKER_TOKENS).cast("bigint").alias("tokens"),
    )
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    # Wrapping conv_id in a struct makes the join key null-safe.
    section = F.struct("conv_id", _div(turn, TURNS_PER_SECTION).alias("number"))
    df = turns.select(
        section.alias("section"), turn.alias("turn"), message.alias("said")
    )

    conv_window = Window.partitionBy("section.conv_id").orderBy("section.number")
    system_turn = F.first("opening").over(conv_window)
    sections = (
        df.groupBy("section")
        .agg(
            F.count("*").alias("n"),
            F.sum("said.tokens").alias("sum"),
            F.min(F.struct("turn", "said")).alias("first"),
        )
        .withColumn(
            "opening", F.when(F.col("first.said.role") == "system", F.col("first.said"))
        )
        .select(
            "section",
            (F.sum("n").over(conv_window) - F.col("n")).alias("turns_before"),
            (
                F.sum("sum").over(conv_window)
                - F.col("sum")
                - F.coalesce(system_turn.tokens, F.lit(0))
            ).alias("tokens_before"),
            system_turn.alias("system"),
        )
    )
    running_window = (
        Window.partitionBy("section")
        .orderBy("turn", "said")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col("tokens_before") + F.sum("said.tokens").over(running_window)
    return df.join(sections, "section").select(
        *("section.conv_id", "said", "system"),
        (F.col("turns_before") + F.row_number().over(running_window) - 1).alias(
            "position"
        ),
        F.greatest(end - F.col("said.tokens"), F.lit(0)).alias("start"),
        end.alias("end"),
    )


def _build_window_spans(frames: DataFrame) -> DataFrame:
    """Build a window for each frame's assigned turns and another for any standalone turn, adding history that fits."""
    new_turns = F.col("new")
    first = new_turns[0]
    last = F.element_at(new_turns, -1)
    min_start = F.greatest(first.start - F.col("history"), last.end - F.col("room"))
    history = F.filter(
        "all",
        lambda turn: (turn.position < first.position)
        & (turn.start >= min_start)
        & (turn.end > 0),
    )
    system = F.array_compact(F.array(F.when(first.position > 0, F.col("system"))))
    parts = F.transform(
        F.lit([0, 1]), lambda part: F.filter("all", lambda turn: turn.part == part)
    )
    return (
        frames.withColumn("new", F.explode(parts))
        .filter(F.size(new_turns) > 0)
        .select(
            "conv_id",
            first.position.alias("first_turn"),
            F.concat(system, history.said).alias("repeated"),
            new_turns.said.alias("new"),
        )
    )


def _render_windows(spans: DataFrame) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        prefix = F.concat(F.lit(ROLE_OPEN), escape(turn.role), F.lit(ROLE_TEXT))
        suffix = F.lit(ROLE_CLOSE)
        for role, markers in MARKERS.items():
            prefix = F.when(turn.role == role, markers[0]).otherwise(prefix)
            suffix = F.when(turn.role == role, markers[1]).otherwise(suffix)
        return F.concat(prefix, escape(turn.text), suffix)

    def build_loss_span(_: Column, index: Column) -> Column:
        prefix_length, suffix_length = map(len, MARKERS["assistant"])
        start = F.col("offsets")[index] + prefix_length
        end = F.col("offsets")[index + 1] - suffix_length
        is_target = (index >= F.col("n_repeated")) & (
            F.col("turns")[index].role == "assistant"
        )
        return F.when(
            is_target, F.struct(start.alias("start"), (end - start).alias("length"))
        )

    offsets = F.aggregate(
        "pieces",
        F.lit([len(START)]),
        lambda acc, piece: F.array_append(acc, F.element_at(acc, -1) + F.length(piece)),
    )
    return (
        spans.withColumns(
            {"n_repeated": F.size("repeated"), "turns": F.concat("repeated", "new")}
        )
        .withColumn("pieces", F.transform("turns", render_turn))
        .withColumn("offsets", offsets)
        .select(
            *("conv_id", "first_turn", "n_repeated"),
            F.aggregate(
                "turns.tokens", F.lit(0).cast("bigint"), lambda acc, n: acc + n
            ).alias("n_tokens"),
            F.concat(F.lit(START), F.array_join("pieces", "")).alias("text"),
            F.array_compact(F.transform("turns", build_loss_span)).alias("loss_spans"),
        )
    )

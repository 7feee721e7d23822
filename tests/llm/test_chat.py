"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from blotter.llm import chat
from blotter.llm.chat import escape, format_windows, loss_text, parse_turns, unescape
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import to_multiset, frame, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[TEXT]",
    "[",
    "<",
    "\\",
    "/",
    "s>",
    "SYS]",
    "\n",
    "😀",
]


def compute_windows(turns_df, **kwargs):
    windows_df = format_windows(turns_df, **kwargs).withColumn(
        "turns", parse_turns(F.col("text"))
    )
    windows_by_conv = defaultdict(list)
    for window in (
        windows_df.withColumn("loss", loss_text(F.col("text"), F.col("loss_spans")))
        .sort("first_turn")
        .collect()
    ):
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def test_short_conversation_fits_in_one_window(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "a[0] < </s>?"),
        (1, 2, "assistant", "😀 Yes"),
    ]
    ((window,),) = compute_windows(frame(spark, TURNS_SCHEMA, turns)).values()
    assert (
        window.text
        == "<s>[SYS]Be brief.[/SYS][INST]a[0] < <\\/s>?[/INST][ANSWER]😀 Yes</s>"
    )
    assert [window.text[span.start :][: span.length] for span in window.loss_spans] == [
        "😀 Yes"
    ]


def test_escape_removes_control_tokens_and_round_trips(spark):
    rng = Random(2)
    texts_df = frame(
        spark,
        "text string",
        [("".join(rng.choices(FRAGMENTS, k=8)),) for _ in range(3000)],
    )
    for text, escaped, restored in texts_df.select(
        "text", escape(texts_df.text), unescape(escape(texts_df.text))
    ).collect():
        assert restored == text and not any(
            marker in escaped for marker in (*FRAGMENTS[:7], "[SYS]", "[/SYS]")
        )


@pytest.mark.parametrize(("budget", "history"), [(100, 30), (60, 0), (40, 500), (1, 1)])
def test_windows_respect_token_budget_and_loss_covers_each_answer_once(
    large, monkeypatch, budget, history
):
    monkeypatch.setattr(chat, "TURNS_PER_SECTION", 7)
    rng, conversations = Random(budget), {}
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "to[TEXT]ol"], [4, 4, 1], k=conv_id + 1
        )
        conversations[conv_id] = [
            (role, "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 2, 3, 5, 9, 40]))))
            for role in roles
        ]
    rows = [
        (conv_id, 2 * i - 9, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    windows_by_conv = compute_windows(
        frame(large, TURNS_SCHEMA, rows).repartition(4),
        budget=budget,
        history=history,
        tokens=F.length,
    )

    def count_tokens(turns):
        return sum(len(text) + chat.MARKER_TOKENS for _, text in turns)

    n_with_history = 0
    for conv_id, turns in conversations.items():
        assert [
            tuple(turn)
            for window in windows_by_conv[conv_id]
            for turn in window.turns[window.n_repeated :]
        ] == turns
        assert "".join(window.loss for window in windows_by_conv[conv_id]) == "".join(
            text for role, text in turns if role == "assistant"
        )
        n_system = conv_id % 2
        for window in windows_by_conv[conv_id]:
            window_turns = [tuple(turn) for turn in window.turns]
            history_turns = window_turns[n_system : window.n_repeated]
            assert window_turns[:n_system] == turns[:n_system]
            assert (
                history_turns
                == turns[window.first_turn - len(history_turns) : window.first_turn]
            )
            assert count_tokens(history_turns) <= history
            assert window.n_tokens == count_tokens(window_turns) and (
                count_tokens(window_turns) <= budget
                or len(window_turns) <= n_system + 1
            )
            n_with_history += bool(history_turns)
    assert (n_with_history > 10) == (history > 1)


def test_edge_cases(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (None, 0, "assistant", LONG_TEXT),
        (2, 0, "system", "alone"),
    ]
    turns_df = with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows))
    windows_by_conv = compute_windows(turns_df)
    assert windows_by_conv[1][0].turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert [window.loss for window in windows_by_conv[None]] == [LONG_TEXT]
    assert [window.text for window in windows_by_conv[2]] == ["<s>[SYS]alone[/SYS]"]
    assert not to_multiset(format_windows(turns_df.limit(0)))
    assert "Python" not in get_physical_plan(format_windows(turns_df))

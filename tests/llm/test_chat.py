"""Tests for chat formatting. All conversations are synthetic."""

from dataclasses import astuple
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.chat import ChatTemplate, format_chats, decode_chat_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    load_reference_tokenizer,
    with_conflicting_columns,
    words,
)

SCHEMA = "conv_id long, turn long, role string, text string"
MARKERS = astuple(ChatTemplate())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*MARKERS, "\\", "<", "[", "/", "s>", "INST]", "a", "\n"])
    ).map("".join)
)
def test_escaping_hides_all_markers_and_is_reversible(text):
    escaped = ChatTemplate().escape(text)
    assert (
        not any(marker in escaped for marker in MARKERS)
        and ChatTemplate.unescape(escaped) == text
    )


def test_markers_use_reserved_ids_and_loss_mask_covers_answer(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "no </s>"), (1, 0, "user", "hi <|endoftext|>")], SCHEMA
    )
    [chat] = format_chats(turns_df).collect()
    tokenizer, (bos, role_open, role_close, turn_end) = (
        load_reference_tokenizer(),
        range(50257, 50261),
    )
    tokenizer.encode_special_tokens = True
    user, question, assistant, answer = (
        tokenizer.encode(s).ids
        for s in ("user", "hi <|endoftext|>", "assistant", "no <\\/s>")
    )
    prompt = [
        bos,
        role_open,
        *user,
        role_close,
        *question,
        turn_end,
        role_open,
        *assistant,
        role_close,
    ]
    assert (
        chat.text
        == "<s>[INST]user[/INST]hi <|endoftext|></s>[INST]assistant[/INST]no <\\/s></s>"
    )
    assert chat.input_ids == [*prompt, *answer, turn_end]
    assert chat.loss_mask == [False] * len(prompt) + [True] * (len(answer) + 1)


@pytest.mark.parametrize(
    "hot_from", [3, 100, 1000], ids=["all_hot", "one_hot", "none_hot"]
)
def test_round_trip_with_edge_case_and_large_conversations(
    spark, nothing_is_small, monkeypatch, hot_from
):
    monkeypatch.setattr("loanloom.operators.skew.HOT_SIGHTINGS", hot_from)
    rng = Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "[INST]\\"]
    texts = [*EDGE_CASE_TEXTS, "".join(MARKERS), "\\", " ".join(words(rng, 20_000))]
    rows = [
        (conv, turn, rng.choice(roles), text)
        for conv in (1, 2, None)
        for turn, text in enumerate(texts)
    ]
    rows += [(3, turn, roles[turn % 2], " ".join(words(rng, 5))) for turn in range(600)]
    rows += [
        (4, None, "user", "last"),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
        *[(4, 0, "assistant", "twice")] * 2,
    ]
    rng.shuffle(rows)
    formatted_df = format_chats(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        train_on_turn_end=False,
        part_bytes=2000,
    )
    actual = {row.conv_id: row for row in decode_chat_digests(formatted_df).collect()}

    assert formatted_df.filter("conv_id = 3").count() > 10 and len(actual) == 5
    for conv_id, row in actual.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == conv_id
        )
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        assert (
            row.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()
            ).hexdigest()
        )
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
            len(turns),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


@pytest.mark.parametrize("hot_from", [3, 1000], ids=["hot", "not_hot"])
def test_turn_ties_break_by_full_role_and_text(
    spark, nothing_is_small, monkeypatch, hot_from
):
    monkeypatch.setattr("loanloom.operators.skew.HOT_SIGHTINGS", hot_from)
    turns = [
        ("r" * 70 + role, f"{'x' * 500}{number:02}")
        for role in "ab"
        for number in range(30)
    ]
    rows = [(1, 0, *turn) for turn in Random(2).sample(turns, len(turns))]
    formatted_df = format_chats(spark.createDataFrame(rows, SCHEMA))
    assert "x" * 100 not in formatted_df._jdf.queryExecution().analyzed().toString()
    [chat] = formatted_df.collect()
    assert chat.text.removeprefix("<s>").split("</s>")[:-1] == [
        f"[INST]{role}[/INST]{text}" for role, text in turns
    ]


def test_conversations_ending_near_part_boundary_decode_identically(spark):
    rows = [
        (size, turn, "assistant", "a" * size)
        for size in range(1, 80)
        for turn in range(2)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    parts_df = format_chats(turns_df, part_bytes=100)
    assert {row.conv_id for row in parts_df.filter("whole").collect()} == set(
        range(1, 9)
    )
    assert sorted(decode_chat_digests(parts_df).collect()) == sorted(
        decode_chat_digests(format_chats(turns_df)).collect()
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        decode_chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).collect()
        == []
    )

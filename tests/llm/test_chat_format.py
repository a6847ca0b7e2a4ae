"""Chat layouts, escaping and the loss mask. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tessera.llm import chat_format

BY_TURN = "conv_id long, turn int, role string, text string"


def read(spark, rows, schema):
    return {r.conv_id: [tuple(t) for t in r.turns] for r in formatted(spark, rows, schema).select("conv_id", chat_format.read_turns("formatted").alias("turns")).collect()}


def formatted(spark, rows, schema):
    return chat_format.format_conversations(spark.createDataFrame(rows, schema))


def test_texts_with_control_strings_are_read_back(spark):
    rng = random.Random(1)
    parts = ["\\", "<", "|end|>", "<|end|>", "<|end|>\n", "<|turn|>", "<|text|>", "<\\|end|>", "\n", "é𝄞", "a", "$1", "\r\n", "\\$0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)]
    rows = [(i // 3, i % 3, ["user", "assistant", f"odd {text}"][i % 3], text) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    expected = {}
    for conv, _, role, text in sorted(rows):
        expected.setdefault(conv, []).append((role, text))
    assert read(spark, rows, BY_TURN) == expected
    learnt = formatted(spark, rows, BY_TURN).select("conv_id", chat_format.read_learnt("formatted", "loss_mask").alias("learnt")).collect()
    assert {r.conv_id: r.learnt for r in learnt} == {conv: [text for role, text in turns if role == "assistant"] for conv, turns in expected.items()}
    digests = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, BY_TURN)).collect()}
    for conv, turns in expected.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        own = "".join(text for role, text in turns if role == "assistant")
        assert (digests[conv].n_turns, digests[conv].loss_chars) == (3, len(own))
        assert digests[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert digests[conv].loss_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_the_template_is_as_documented(spark):
    row = formatted(spark, [(1, 0, "user", "1 < 2"), (1, 1, "assistant", "So <|end|> \\")], BY_TURN).first()
    assert row.formatted == "<|turn|>user<|text|>1 < 2<|end|>\n<|turn|>assistant<|text|>So <\\|end|> \\\\<|end|>\n"
    assert [row.formatted[s.start : s.end] for s in row.loss_mask] == ["So <\\|end|> \\\\"]


@pytest.mark.parametrize(
    ("schema", "row", "turns"),
    [
        ("prompt string, response string", ("q", "a"), [("user", "q"), ("assistant", "a")]),
        ("system string, prompt string, response string", (None, "q", "a"), [("user", "q"), ("assistant", "a")]),
        ("prompt string, completion string, text string", ("q", "a", "x"), [("user", "q"), ("assistant", "a")]),
        ("instruction string, input string, output string", ("do", "this", "a"), [("user", "do\n\nthis"), ("assistant", "a")]),
        ("instruction string, input string, output string", ("do", None, ""), [("user", "do"), ("assistant", "")]),
        ("messages array<struct<role: string, content: string>>", ([("system", "s"), ("user", None)],), [("system", "s"), ("user", "")]),
        ("conversations array<struct<`from`: string, value: string, weight: int>>", ([("human", "q", 1), ("gpt", "a", 1)],), [("user", "q"), ("assistant", "a")]),
        ("messages array<struct<role: string, content: string>>", ([],), None),
    ],
)
def test_layouts_become_the_same_turns(spark, schema, row, turns):
    assert read(spark, [(5, "x", *row)], f"conv_id long, language string, {schema}") == ({5: turns} if turns else {})


def test_an_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError, match="No known chat layout"):
        chat_format.canonical_turns(spark.createDataFrame([(1, "a")], "conv_id long, speech string"))


def test_nulls_ties_repeated_rows_and_clashing_columns(spark):
    rows = [(1, 2, "user", "b", 0, 0), (1, 2, "user", "a", 0, 0), (1, None, None, None, 0, 0), (1, 2, "user", "a", 0, 0), (None, 1, "user", "c", 0, 0)]
    assert read(spark, rows, f"{BY_TURN}, said int, body int") == {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], None: [("user", "c")]}
    long = "\\<|end|>" * 200_000
    assert read(spark, [(1, 0, "assistant", long)], BY_TURN) == {1: [("assistant", long)]}
    assert read(spark, [], BY_TURN) == {}

"""Formatted conversations read back exactly."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tidewater.llm import chat

# Made-up chat turns: markup inside texts, nulls, repeated turn numbers.
TURNS = [
    (1, 2, "user", "and </s> now? \\<s>"),
    (1, 0, "system", "be \\\\ brief"),
    (1, 1, "assistant", "[INST] hi [/INST]\n"),
    (1, 3, "assistant", "bye"),
    (1, 4, "user", "wait"),
    (2, 0, "user", None),
    (2, 1, "assistant", None),
    (3, 0, None, "no role"),
    (4, 0, "assistant", "b"),
    (4, 0, "assistant", "a"),
    (4, 0, "assistant", "a"),
]


@given(st.text(alphabet="<s>/[]INT\\ a", max_size=40))
def test_escape_round_trip(text):
    hidden = chat.escape(text)
    assert chat.unescape(hidden) == text
    assert not any(mark in hidden for mark in chat.CONTROL)


def test_examples(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    examples = chat.prefix_examples(df)
    got = {r["conv_id"]: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2, 3, 4):
        turns = sorted((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        replies = "".join(t for _, r, t in turns if r == "assistant")
        row = got.pop(conv)
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
        assert row["n_examples"] == sum(r == "assistant" for _, r, _ in turns)
    assert not got
    full = {(r["conv_id"], r["example"]): r for r in examples.collect()}
    assert len(full) == 8 and sum(r["is_last"] for r in full.values()) == 4
    last = full[1, 1]
    assert last["text"].startswith("<s>[INST] system [/INST]") and last["text"].endswith("bye</s>")
    assert last["text"][last["loss_start"] : last["loss_end"]] == "bye"
    assert full[1, 0]["text"] == last["text"][: len(full[1, 0]["text"])]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.prefix_examples(df)).collect() == []

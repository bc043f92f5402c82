"""Formatted conversations read back as they were; all turns here are made up for the test."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm import chat_format
from listenlake.llm.chat_format import conversation_digests, escape, format_conversations, format_turn, parse_turns, unescape

PIECES = ["</s>", "<s>", "[INST]", "[INST] ", " [/INST]", "[SYS] ", " [/SYS]", "[ROLE] ", " [/ROLE]", "\\", "[", "<", "/", "]",
          "hello", " ", "\n", "é漢", "[\\INST]", "<\\/s>"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
ROLE = st.sampled_from(["user", "assistant", "system", ""]) | TEXT


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=6))
def test_any_turns_read_back(turns):
    formatted = "".join(format_turn(*turn)[0] for turn in turns)
    assert [t[:2] for t in parse_turns(formatted)] == turns
    assert all(unescape(escape(text)) == text for _, text in turns)


def test_harmless_text_is_not_escaped():
    assert format_turn("user", "the [INST] mark")[0] == "[INST] the [INST] mark [/INST]"
    assert format_turn("assistant", "the </s> mark")[0] == "the <\\/s> mark</s>"


def expected(rows):
    by_conversation = {}
    for conv, turn, role, text in rows:
        by_conversation.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    out = {}
    for conv, turns in by_conversation.items():
        turns.sort()
        loss = b"".join(text for *_, role, text in turns if role == b"assistant")
        said = b"".join(role + b"\n" + text + b"\n" for *_, role, text in turns)
        out[conv] = len(turns), hashlib.sha256(said).hexdigest(), len(loss.decode()), hashlib.sha256(loss).hexdigest()
    return out


def test_digests_of_short_long_and_odd_conversations(spark):
    rng = random.Random(6)
    say = lambda n: "".join(rng.choices(PIECES, k=n))
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "tool"]), say(9)) for c in range(40) for t in range(c % 5 + 1)]
    # One conversation is longer than a part and than a partition.
    rows += [(77, t, ("user", "assistant")[t % 2], say(2000)) for t in range(300)]
    rows += [(88, None, None, None), (88, None, None, None), (None, 1, "user", "x"), (None, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    parts = format_conversations(table)
    assert parts.where("conv_id = 77").count() > 1
    found = {r.conv_id: r for r in conversation_digests(parts).collect()}
    assert {c: tuple(r)[1:5] for c, r in found.items()} == expected(rows)
    for r in parts.collect():
        spoken = [t.text for t in parse_turns(r.formatted) if t.role == chat_format.ASSISTANT]
        assert [unescape(r.formatted[s.start : s.end]) for s in r.loss] == spoken
    assert conversation_digests(format_conversations(table.where("false"))).count() == 0

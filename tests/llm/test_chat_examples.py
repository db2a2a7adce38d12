"""Examples from conversations against a plain rebuild.  All turns are made up for the test."""

from __future__ import annotations

from rehablens.llm.chat_examples import read_conversations, reply_examples

SCHEMA = "conv_id long, turn int, role string, text string, loose string, example string"
MARKS = "\\### user: </turn>\n\\h\\\\e ####"

ROWS = [
    (1, 2, "user", "and then?"), (1, 0, "user", "hello"), (1, 1, "assistant", MARKS), (1, 3, "assistant", "é ß"),
    (2, 0, "system", "be brief"), (2, 1, "user", MARKS),  # no reply
    (3, 0, "assistant", None), (3, 1, "user", ""), (3, None, None, "no turn"),
    (4, 0, "a: b</turn>", "x"), (4, 1, "assistant", "y"), (4, 1, "assistant", "y"), (4, 1, "assistant", "a"),
    (5, 0, "assistant", "long " * 50_000),
]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(3)


def _turns(conv_id):
    own = [r for r in ROWS if r[0] == conv_id]
    own.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    return [(r[2] or "", r[3] or "") for r in own]


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    got = {}
    for r in reply_examples(_frame(spark, ROWS)).orderBy("conv_id", "example").collect():
        got.setdefault(r.conv_id, []).append(r)
    assert set(got) == {1, 2, 3, 4, 5}
    for conv_id, examples in got.items():
        turns = _turns(conv_id)
        ends = [k for k, (role, _) in enumerate(turns, 1) if role == "assistant" or k == len(turns)]
        assert [e.text.count("</turn>\n") for e in examples] == ends
        assert all(b.text.startswith(a.text) for a, b in zip(examples, examples[1:], strict=False))
    first, second = got[1]
    assert first.text.startswith("### user: hello</turn>\n### assistant: \\b\\h user: \\e\n")
    assert second.text[second.loss_start : second.loss_end] == "é ß"
    assert got[2][0].loss_start == got[2][0].loss_end


def test_conversations_read_back_unchanged(spark):
    got = {r.conv_id: r for r in read_conversations(reply_examples(_frame(spark, ROWS))).collect()}
    for conv_id, r in got.items():
        turns = _turns(conv_id)
        assert [tuple(t) for t in r.turns] == turns
        assert "".join(r.trained) == "".join(text for role, text in turns if role == "assistant")


def test_turns_without_a_conversation_stand_alone(spark):
    rows = [(None, 0, "user", "same"), (None, 0, "user", "same"), (None, 1, "assistant", "b")]
    got = read_conversations(reply_examples(_frame(spark, rows))).collect()
    assert sorted((r.conv_id, len(r.turns), r.trained) for r in got) == [(None, 1, []), (None, 1, []), (None, 1, ["b"])]


def test_no_conversations(spark):
    assert read_conversations(reply_examples(_frame(spark, []))).collect() == []

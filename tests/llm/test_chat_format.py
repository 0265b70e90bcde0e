"""Chat records of several layouts, all made up for the tests."""

import json

from trafficrank.llm.chat_format import canonical_turns, format_turns, gather_turns, masked_text, read_turns
from pyspark.sql import functions as F

TEXTS = [
    "", " ", "\n", "plain", "</turn>", "\\</turn>", "a\\\\</turn>\n<turn user>\nb", "ends with \\", "\n</turn>\n", "<turn assistant>\nhi",
    "$1 \\1 ${x}", "東京 😀 é", "<</turn", "long " * 50_000,
]


def test_each_layout_gives_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"id": 7, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a", "meta": {"prompt": "other"}},
        {"instruction": "q", "output": "a"},
    ]
    rows = [(json.dumps(r), "clash") for r in records]
    found = canonical_turns(spark.createDataFrame(rows, "record string, turns string")).collect()
    assert [r.turns for r in found] == [[("user", "q"), ("assistant", "a")]] * 4
    assert [r.layout for r in found] == ["messages", "from and value", "prompt", "instruction"]


def test_optional_and_missing_fields(spark):
    records = [
        '{"instruction": "q", "input": "more", "output": "a", "system": "s"}',
        '{"prompt": null, "completion": "a"}',
        '{"messages": [{"role": "user", "content": null}, {"content": "x"}]}',
        '{"messages": []}',
        '{"prompt": "no completion"}',
        '{"prompt": "q", "completion": "a", "output": "two layouts at once"}',
        "not json",
        "[1, 2]",
        None,
    ]
    found = canonical_turns(spark.createDataFrame([(r,) for r in records], "record string")).collect()
    assert [r.turns for r in found] == [
        [("system", "s"), ("user", "q\n\nmore"), ("assistant", "a")],
        [("user", ""), ("assistant", "a")],
        [("user", ""), ("", "x")],
        [],
        *[None] * 5,
    ]
    assert [r.layout is None for r in found] == [False] * 4 + [True] * 5


def test_any_text_and_role_comes_back(spark):
    rows = [(k, 0, role, text) for k, text in enumerate(TEXTS) for role in ["user"]]
    rows += [(k, 1, "assistant", text) for k, text in enumerate(TEXTS)]
    rows += [(k, 2, "> odd\n</turn>", text) for k, text in enumerate(TEXTS)]
    rows += [(k, 3, "assistant", text[::-1]) for k, text in enumerate(TEXTS)]
    done = format_turns(gather_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    done = done.select(
        "conv_id", "turns", read_turns(F.col("formatted")).alias("back"),
        masked_text(F.col("formatted"), F.col("loss_mask")).alias("learnt"),
    )
    for r in done.collect():
        assert r.back == r.turns
        assert r.learnt == TEXTS[r.conv_id] + TEXTS[r.conv_id][::-1]


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 2, "user", "c"), (1, 0, None, None), (1, 1, "user", "b"), (1, 1, "user", "b"), (1, 1, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    assert gather_turns(table).first().turns == [("", ""), ("user", "a"), ("user", "b"), ("user", "b"), ("user", "c")]
    assert gather_turns(table.limit(0)).count() == 0
    assert format_turns(gather_turns(table.limit(0))).count() == 0


def test_conversations_without_turns(spark):
    done = format_turns(spark.createDataFrame([([],), (None,)], "turns array<struct<role:string,text:string>>")).collect()
    assert [tuple(r)[1:] for r in done] == [("", []), (None, None)]

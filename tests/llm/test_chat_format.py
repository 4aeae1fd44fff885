"""Formatted conversations read back exactly, whatever their texts hold. All turns are made up."""

from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.llm.chat_format import CONTROL_STRINGS, format_conversations, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string"


def _check(spark, rows):
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    formatted = format_conversations(df)
    got = {r.id: r for r in read_conversations(formatted).collect()}
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(want)
    for conv, turns in want.items():
        turns = [x[2:] for x in sorted(turns)]
        assert [tuple(x) for x in got[conv].turns] == turns
        assert got[conv].loss_texts == [text for role, text in turns if role == "assistant"]


def test_texts_that_look_like_markup(spark):
    parts = [*CONTROL_STRINGS[:4], "\\", "\n", "", "a"]
    rows = [(k, n, role, "".join(x)) for k, x in enumerate(product(parts, repeat=3)) for n, role in enumerate(("user", "assistant"))]
    _check(spark, rows)


def test_odd_rows(spark):
    rows = [
        (1, None, "assistant", None), (1, 0, None, "é🙂</s>"), (1, 0, "user", "b"), (1, 0, "user", "b"),
        (1, 0, "user", "a"), (2, 5, "a role\n<s>+%41", "<|im_end"), (None, 1, "assistant", "|>" * 5000), (3, 1, "", ""),
    ]
    _check(spark, rows)


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(1, 0, "user", r"a \ b \n", "x"), (1, 1, "assistant", "</s>", "x")]
    text = format_conversations(spark.createDataFrame(rows, SCHEMA)).first().formatted
    assert r"a \ b \n" in text and "\\</s>" in text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from([*CONTROL_STRINGS, "\\", "\n", "<", "|", ">", "x", "é"]), max_size=8), min_size=1, max_size=60))
def test_random_texts(spark, texts):
    _check(spark, [(k % 7, k, ("user", "assistant")[k % 2], "".join(x)) for k, x in enumerate(texts)])

"""Removed passages against a comparison of every run of words."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.substring_dedup import _part, remove_repeated_passages

SCHEMA = "doc_id long, text string, id string"
NO_ID = 1 << 63


def _expected(rows, window):
    first, words = {}, [(NO_ID if k is None else k, (text or "").encode().split()) for k, text in rows]
    for key, w in words:
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            first[run] = min(first.get(run, key), key)
    for key, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < key:
                gone.update(range(k, k + window))
        yield key, [x for k, x in enumerate(w) if k not in gone], len(w), len(gone)


@pytest.mark.parametrize(("window", "group_bytes"), [(13, 300), (13, 10**7), (8, 2000)])
def test_against_every_run(spark, window, group_bytes):
    random.seed(window)
    passages = [[random.choice("abcdefgh") * random.randrange(1, 3) for _ in range(random.randrange(5, 40))] for _ in range(12)]
    rows = []
    for k in range(80):
        words = [w for _ in range(random.randrange(4)) for w in [*random.choice(passages), str(random.random())]]
        cut = random.randrange(5)
        rows.append((k, random.choice([" ", "\n", "\t  "]).join(words[cut:])))
    rows += [(3, rows[3][1]), (None, rows[3][1]), (None, rows[4][1]), (100, None), (101, ""), (102, " \n"), (103, "é " * 500), (104, "é " * 20)]
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    got = remove_repeated_passages(df, window=window, group_bytes=group_bytes, keep=["id"]).collect()
    assert {r.kept.id for r in got} == {"extra"}
    found = sorted((NO_ID if r.id is None else r.id, r.text.encode().split(), r.n_words, r.n_removed) for r in got)
    assert found == sorted(_expected(rows, window))


def test_rows_without_an_id_are_spread_over_the_groups(spark):
    rows = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    sizes = [r["count"] for r in rows.groupBy(_part(F.col("doc_id"), F.col("text"), 10)).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200


def test_untouched_text_keeps_its_white_space(spark):
    rows = [(1, " a\n b ", ""), (2, "  first " + "x y z " * 6 + "\n last ", ""), (3, "one " + "x y z " * 6 + " two\n", "")]
    got = {r.id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1], 3: "one two\n"}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []

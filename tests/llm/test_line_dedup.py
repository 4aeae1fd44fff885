"""Common lines against a plain count of documents per line."""

import random
from collections import Counter

import pytest

from shelfwise.llm.line_dedup import remove_common_lines

SCHEMA = "doc_id long, text string, lines string, gone int"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)


def _expected(rows, min_docs, min_chars):
    docs = [(k, (text or "").split("\n")) for k, text in rows]
    count = Counter(key for _, lines in docs for key in {_key(x) for x in lines})
    common = {k for k, n in count.items() if n >= min_docs and len(k) >= min_chars}
    for k, lines in docs:
        kept = [x for x in lines if _key(x) not in common]
        yield k, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize(("min_docs", "min_chars"), [(10, 1), (3, 1), (4, 6), (2, 0)])
def test_against_a_plain_count(spark, min_docs, min_chars):
    random.seed(min_docs)
    lines = ["", " ", "Home | About", "home | about\r", "\tHOME | ABOUT ", "Éclair", "éclair", "日本語", "日本語 ", "\x0bx\x0c", "a ", "a", "x" * 9]
    lines += [f"line {k}" for k in range(60)]
    weights = [9] * 13 + [1] * 60
    rows = [(k, "\n".join(random.choices(lines, weights, k=random.randrange(1, 12)))) for k in range(60)]
    rows += [(3, rows[3][1]), (None, rows[3][1]), (None, rows[3][1]), (None, "a"), (100, None), (101, ""), (102, "\n"), (103, "a\n" * 3000 + "end"), (104, "z" * 200_000)]
    got = remove_common_lines(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), min_docs=min_docs, min_chars=min_chars)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, _expected(rows, min_docs, min_chars)))


def test_line_in_every_document(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "concat('Subscribe now\n', id, '\nsubscribe NOW') as text")
    got = remove_common_lines(rows)
    assert got.where("n_dropped = 2 and n_lines = 3 and text = cast(id as string)").count() == 5000


def test_empty_table(spark):
    assert remove_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []

"""The audit against applying the filters in every order; the matrix against plain word counts."""

import random
import tempfile
from collections import Counter, defaultdict
from itertools import permutations

from shelfwise.llm import filter_audit
from shelfwise.llm.filter_audit import audit_filters, document_term_matrix, row_totals

SCHEMA = "doc_id long, text string, source string, rows int, failed string"
LABELS = "doc_id long, quality int, toxic int"
SPACES = " \t\n\x0b\x0c\r"


def _words(text):
    for space in SPACES:
        text = text.replace(space, " ")
    return [x for x in text.split(" ") if x]


def _failed(k, text, rows):
    words = _words(text)
    last = float("inf")
    return {
        name
        for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(other == text and (last if i is None else i) < (last if k is None else k) for i, other, _ in rows),
        }.items()
        if fails
    }


def _expected(rows, labels):
    rows = [(k, text or "", source or "") for k, text, source in rows]
    parts = defaultdict(list)
    for k, text, source in rows:
        parts[source].append((_failed(k, text, rows), labels.get(k, (0, 0))))
    orders, result = ["".join(x) for x in permutations("ABCDE")], {}
    shapley = Counter()
    for part, docs in parts.items():
        for order in orders:
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[part, name] += len(removed)
                redundant = sum(name in d[0] for d in docs) - len(removed)
                lost = [sum(d[1][k] == 1 for d in removed) for k in (0, 1)]
                result[part, order, step] = (len(left), len(removed), redundant, sum(d[0] == {name} for d in docs), *lost)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def _rows():
    """Documents made up so that they fail the filters in many combinations."""
    random.seed(4)
    rows = []
    for k in range(150):
        words = [random.choice("abcdefghij") * random.randrange(1, 30) for _ in range(random.choice([5, 150, 210, 400]))]
        if random.random() < 0.5:
            words = [f"{w}{i}" for i, w in enumerate(words)]
        words += random.choice([[], ["%"], ["LOUD" * 40], ["é#", "B" * 90]])
        rows.append((k, random.choice([" ", "\n", "\x0b\t"]).join(words), random.choice(["web", "", None, "news"])))
    copies = [(200 + k, rows[k % 7][1], random.choice(["web", None])) for k in range(60)]
    odd = [(300, None, "web"), (301, "", None), (302, "", "web"), (None, rows[1][1], "web"), (None, "", "only"), (5, rows[5][1], "web")]
    return rows + copies + odd + [(303, "a b   " * 150, "news")]


def test_against_every_order(spark):
    rows = _rows()
    random.seed(5)
    labels = {k: (random.choice([0, 1, None]), random.choice([0, 1, None])) for k in range(0, 300, 2)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], LABELS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert got == _expected(rows, labels)


def test_matrix_holds_all_word_counts(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.llm.filter_audit.SHARD_BYTES", 20_000)
    monkeypatch.setattr("shelfwise.llm.filter_audit.BUCKET_BYTES", 100_000)
    rows = _rows()
    matrix = document_term_matrix(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), keep=["doc_id", "text"])
    shards, numbers = matrix.collect(), {}
    assert len(shards) > 3
    found = []
    for s in shards:
        for row, start, end in zip(s.rows, s.starts, s.starts[1:]):
            words = Counter(_words(row.text or ""))
            entries = dict(zip(s.words[start:end], s.counts[start:end]))
            assert len(entries) == end - start and sorted(entries.values()) == sorted(words.values())
            found.append((row.doc_id, row.text))
            for word, n in words.items():
                numbers.setdefault(word, set(entries)).intersection_update(k for k, v in entries.items() if v == n)
    assert sorted(map(repr, found)) == sorted(repr(r[:2]) for r in rows)
    # Each word keeps a number that fits it in all documents.
    assert all(numbers.values())
    totals = {r.doc_id: (r.n_words, r.n_distinct) for r in row_totals(matrix).collect()}
    assert all(totals[k] == (len(_words(t or "")), len(set(_words(t or "")))) for k, t, _ in rows if k is not None)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).collect() == []
    one = spark.createDataFrame([(1, "a", None, 1, "x")], SCHEMA)
    assert audit_filters(one, labels).count() == 600


def test_each_stored_shard_has_its_own_file(spark, monkeypatch):
    """So that a task decodes one shard at a time, however many its input fills."""
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 100)
    folder = tempfile.mkdtemp()
    monkeypatch.setattr(filter_audit, "work_dir", lambda spark, name: f"{folder}/{name}")
    docs = spark.createDataFrame([(k, "some words " * 10, "a", 0, "") for k in range(12)], SCHEMA).coalesce(1)
    assert row_totals(document_term_matrix(docs)).count() == 12
    files = spark.read.parquet(f"{folder}/term_matrix").groupBy("_metadata.file_path").count().collect()
    assert [r["count"] for r in files] == [1] * 12

"""License phrases and notices against a word-by-word comparison of all runs and templates."""

import random
import re
from math import ceil

from shelfwise.llm.license_scan import PHRASES, SEPARATOR, scan_licenses
from shelfwise.llm.license_texts import MIT, TEMPLATES

SCHEMA = "doc_id long, text string, labels string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return [w for w in re.split(SEPARATOR, text) if w]


def _expected(text, containment):
    text = (text or "").translate(LOWER)
    words, places, base, share = _words(text), [], set(), 0.0
    for label, phrase in PHRASES.items():
        phrase = phrase.split()
        here = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
        places += here
        base |= {label} if here else set()
    labels = set(base)
    for label, notice in TEMPLATES:
        notice = _words(notice.translate(LOWER))
        run, notice = ceil(len(notice) / containment), set(notice)
        if len(notice & set(words)) < ceil(containment * len(notice)):
            continue
        for block in (words[k : k + run] for k in range(len(words))):
            common = len(notice & set(block))
            if common >= ceil(containment * len(notice)):
                labels.add(label)
                share = max(share, common / len(notice))
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if places else share


def test_against_all_pairs(spark):
    random.seed(3)
    notices = [notice for _, notice in TEMPLATES]
    texts = [
        None, "", " ", "\n", "cc by cc by", "CC-BY", "...cc\nby", "cc byte", "general public license " * 300,
        "All rights reserved. all rights\nRESERVED", "É" * 20, "cc by", "cc by", "Kcc by",
    ]
    for _ in range(300):
        words = [w for notice in random.sample(notices, 2) for w in notice.split() if random.random() < 0.9]
        random.shuffle(words)
        line = " ".join(words) if random.random() < 0.5 else random.choice(notices)
        texts.append("\n".join(random.sample(["some text", line, "the end of the license"], 3)))
        texts.append("".join(w + random.choice(" \n") for w in ["intro", *line.split(), *random.choice(notices).split()]))
    for containment in (0.8, 0.9):
        df = spark.createDataFrame([(k, x, "clash") for k, x in enumerate(texts)], SCHEMA)
        got = {r.id: tuple(r)[1:] for r in scan_licenses(df, containment=containment).collect()}
        assert len(got) == len(texts)
        for k, text in enumerate(texts):
            assert got[k] == _expected(text, containment), text


def test_wrapped_notices(spark):
    """Each notice as a file's header comment, a few words on a line."""
    rows = []
    for k, (label, notice) in enumerate(TEMPLATES):
        words = notice.split()
        header = "\n".join(" * " + " ".join(words[at : at + 4]) for at in range(0, len(words), 4))
        rows.append((k, f"/*\n * Copyright of the authors\n{header}\n */\nint main() {{ return 0; }}", label))
    got = {r.id: (r.labels.split(","), r.score) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(label in got[k][0] and got[k][1] == 1 for k, _, label in rows)


def test_words_scattered_over_a_sentence(spark):
    """A template's words far apart are no notice; a whole license with some changed words is one."""
    scattered = (
        "The film was released in spring under a new title, and the reviewers from mit who had seen it before the others "
        "wrote that nobody needs a driving license to enjoy the long chase through the hills"
    )
    changed = MIT.replace("THE AUTHORS", "ACME CORP").replace("Software", "Program")
    filler = " ".join(f"word{k}" for k in range(300_000))
    rows = [(1, scattered, ""), (2, changed, ""), (3, f"{filler} {MIT} {filler}", "")]
    got = {r.id: r.labels for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "", 2: "mit", 3: "mit"}


def test_repeated_rows_and_missing_ids(spark):
    mit = "released under the mit license"
    rows = [(1, "cc by"), (1, "cc by"), (None, "x"), (None, "one two three four five"), (None, mit)]
    df = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = sorted((r.id or 0, r.n_words, r.n_base, r.labels) for r in scan_licenses(df).collect())
    assert got == [(0, 1, 0, ""), (0, 5, 0, ""), (0, 5, 0, "mit"), (1, 2, 1, "cc-by"), (1, 2, 1, "cc-by")]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []

"""Benchmark items found in documents against a comparison of all shingles."""

import pickle
import random

from shelfwise.llm.decontaminate import ItemIndex, find_benchmark_items

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"


def _shingles(text, size=5):
    words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()
    return set(zip(*(words[k:] for k in range(size))))


def _expected(docs, items):
    sets = [(k, _shingles(text)) for k, text in items]
    for doc, text in docs:
        inside = _shingles(text)
        yield from ((doc, item, len(x & inside), len(x)) for item, x in sets if x and len(x & inside) >= 0.8 * len(x))


def test_against_all_shingles(spark):
    random.seed(4)
    words = ["".join(random.choices("abcdeéñ", k=random.randrange(2, 7))) for _ in range(3000)]
    items = [(k, " ".join(random.choices(words, k=random.randrange(5, 200)))) for k in range(60)]
    items += [(60, "four words are few"), (61, None), (62, ""), (5, items[5][1]), (None, items[6][1])]
    docs = []
    for k in range(150):
        text = random.choices(words, k=random.randrange(3000))
        if k % 2:
            passage = (random.choice(items[:60])[1]).upper().split()
            if k % 3 == 0:  # a changed word costs up to five shingles
                passage[random.randrange(len(passage))] = "changed"
            at = random.randrange(len(text) + 1)
            text[at:at] = ["(" + passage[0], *passage[1:-1], passage[-1] + "),"]
        docs.append((k, " ".join(text)))
    docs += [(200, None), (201, ""), (202, "four words are few"), (None, items[7][1]), (1, docs[1][1])]
    df = spark.createDataFrame([(*r, "clash") for r in docs], DOCS)
    wanted = sorted(map(repr, _expected(docs, items)))
    assert len(wanted) > 60
    for block_chars in (5_000_000, 3000):
        got = find_benchmark_items(df, spark.createDataFrame(items, ITEMS), block_chars=block_chars)
        assert sorted(repr(tuple(r)) for r in got.collect()) == wanted


def test_items_of_one_shingle_are_found_everywhere(spark):
    random.seed(6)
    words = ["".join(random.choices("abcdefgh", k=6)) for _ in range(3000)]
    items = [(k, " ".join(random.choices(words, k=5))) for k in range(50)]
    docs = []
    for k in range(4000):
        text = random.choices(words, k=60)
        text[k % 60 : k % 60] = [items[k % 50][1]]
        docs.append((k, " ".join(text), ""))
    found = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert {(r.id, r.item_id) for r in found.collect()} >= {(k, k % 50) for k in range(4000)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "")], DOCS)
    items = spark.createDataFrame([(1, "a b c d e f")], ITEMS)
    assert find_benchmark_items(docs, items).count() == 1
    assert find_benchmark_items(docs.limit(0), items).collect() == []
    assert find_benchmark_items(docs, items.limit(0)).collect() == []


def test_index_of_many_items_is_small():
    """Every executor holds the index, so its size must follow that of the items."""
    random.seed(2)
    items = [(k, " ".join(random.choice("abcdefghij") * random.randrange(1, 9) for _ in range(random.choice([7, 20, 60, 110])))) for k in range(15_000)]
    assert len(pickle.dumps(ItemIndex(items, 5))) < 30_000_000

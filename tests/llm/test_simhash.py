"""SimHash fingerprints, links and components against direct computation."""

import random

import pytest
import xxhash

from shelfwise.llm.components import connected_components
from shelfwise.llm.simhash import near_duplicate_groups, near_fingerprints, simhash


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def _bits(text, size=3):
    words = text.lower().encode().split()
    shingles = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t", "One", "one TWO", "a b c d e", "a\x0bb\x85c " * 40, "x y z " * 90_000])
def test_fingerprint(text):
    assert simhash(text.encode()) % (1 << 64) == _bits(text)


@pytest.mark.parametrize("bucket_size", [2, 1000])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_join_all_near_fingerprints(spark, bucket_size, max_bits):
    random.seed(max_bits)
    prints = set()
    for _ in range(25):
        value = random.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for _ in range(random.randrange(4)):
                value ^= 1 << random.randrange(64)
    prints = list(prints)
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in enumerate(prints)]
    df = spark.createDataFrame(rows, "id long, fingerprint long")
    links = [(r.a, r.b) for r in near_fingerprints(df, max_bits, bucket_size=bucket_size).collect()]
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert _components(range(len(prints)), links) == _components(range(len(prints)), near)


def test_components_of_random_graphs(spark):
    random.seed(1)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)]
    links += [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(120)] + [(5, 5), (None, 3)]
    random.shuffle(links)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert got == _components({n for x in real for n in x}, real)


def test_groups_of_odd_documents(spark):
    rows = [(5, "a b c d"), (3, "A B C D"), (3, "A B C D"), (None, "a b c d"), (7, None), (6, ""), (None, "alone here"), (9, "other words here now")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    got = sorted((str(r.id), str(r.component)) for r in near_duplicate_groups(df).collect())
    assert got == [("3", "3"), ("3", "3"), ("5", "3"), ("6", "6"), ("7", "6"), ("9", "9"), ("None", "3"), ("None", "None")]
    assert near_duplicate_groups(df.limit(0)).collect() == []

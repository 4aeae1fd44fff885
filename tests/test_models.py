"""Operators without a SQL statement of their result, checked by brute force or by their laws."""

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators.classify import fill_missing_categories
from shelfwise.operators.graph import product_identity_resolution
from shelfwise.operators.reports import approx_category_price_quantiles, approx_distinct_products_per_month
from shelfwise.operators.sampling import stratified_sample
from shelfwise.operators.similarity import near_duplicate_titles
from shelfwise.sources.tables import read_table


def brute_force_pairs(names, threshold=0.8):
    from fractions import Fraction

    t = Fraction(threshold).limit_denominator(1000)
    sets = {frozenset(w for w in n.lower().split()) for n in names if n is not None}
    sets = [s for s in sets if s]
    out = {}
    for a, b in itertools.combinations(sets, 2):
        j = len(a & b) / len(a | b)
        if Fraction(len(a & b), len(a | b)) >= t:
            ta, tb = " ".join(sorted(a)), " ".join(sorted(b))
            ta, tb = min(ta, tb), max(ta, tb)
            out[(ta, tb)] = j
    return out


def test_near_duplicates_match_brute_force_on_built_rows(spark):
    # Made-up titles for the test, with case and spacing variants, blanks and NULL.
    names = [
        "red cotton shirt large size new", "red cotton shirt large size", "Red  Cotton shirt LARGE size new",
        "blue mug", "blue mug big", "a b c d e f g h i j", "a b c d e f g h i k", "a b c d e f g h i",
        None, "   ", "solo", "x y z w v", "x y z w u",
    ]
    df = spark.createDataFrame([(n,) for n in names], "product_name string")
    got = {(r.title_a, r.title_b): r.similarity for r in near_duplicate_titles(df).collect()}
    want = brute_force_pairs(names)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_near_duplicates_match_brute_force_on_table(spark, sf001):
    df = read_table(spark, sf001, "transformed_listings")
    names = [r[0] for r in df.select("product_name").distinct().collect()]
    got = {(r.title_a, r.title_b) for r in near_duplicate_titles(df).collect()}
    assert got == set(brute_force_pairs(names))


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = {}
    for code, title in pairs:
        find(code)
        if title:
            by_title.setdefault(title, []).append(code)
    for codes in by_title.values():
        for c in codes[1:]:
            ra, rb = find(codes[0]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_identity_resolution_chain(spark):
    # Made-up listing rows: A-B share a title, B-C share another, D stands alone, E has no title.
    rows = [
        ("Lamp One", "https://shop.example/dp/C3?ref=1"), ("lamp  one", "https://shop.example/dp/B2"),
        ("Lamp Two", "https://shop.example/dp/B2?x"), ("LAMP TWO", "https://shop.example/dp/A1"),
        ("Desk", "https://shop.example/dp/D4"), (None, "https://shop.example/dp/E5"), ("Lamp One", "https://other/x"),
        ("", "https://shop.example/dp/F6"), ("Z", "https://shop.example/dp/G7"), ("z", "https://shop.example/dp/H8"),
    ]
    df = spark.createDataFrame(rows, "product_name string, product_url string")
    got = {r.item_code: (r.product_group, r.group_size) for r in product_identity_resolution(df).collect()}
    assert got == {
        "A1": ("A1", 3), "B2": ("A1", 3), "C3": ("A1", 3), "D4": ("D4", 1), "E5": ("E5", 1),
        "F6": ("F6", 1), "G7": ("G7", 2), "H8": ("G7", 2),
    }


def test_identity_resolution_matches_union_find(spark, sf001):
    raw = read_table(spark, sf001, "listing_rows")
    got = {r.item_code: (r.product_group, r.group_size) for r in product_identity_resolution(raw).collect()}
    links = [
        (r[0], r[1])
        for r in raw.where(F.col("product_url").contains("/dp/"))
        .select(
            F.regexp_extract("product_url", r"/dp/([^?]*)", 1),
            F.lower(F.regexp_replace(F.trim("product_name"), r"(?U)\s+", " ")),
        )
        .collect()
    ]
    assert got == union_find_groups(links)


def test_stratified_sample_exact_sizes_and_subset(spark, sf001):
    df = read_table(spark, sf001, "transformed_listings")
    sample = stratified_sample(df, "category", 0.01, seed=7)
    rows = sample.collect()
    sizes = Counter(r.category for r in rows)
    n = Counter(r.category for r in df.select("category").collect())
    assert sizes == {c: math.ceil(k / 100) for c, k in n.items()}
    source = Counter(tuple(r) for r in df.collect())
    assert all(source[k] >= v for k, v in Counter(tuple(r) for r in rows).items())
    again = Counter(tuple(r) for r in stratified_sample(df, "category", 0.01, seed=7).collect())
    assert again == Counter(tuple(r) for r in rows)


def test_stratified_sample_hot_group_and_nulls(spark):
    # Built rows: one category holds most rows, a NULL category and repeated copies.
    data = [("hot", i % 7) for i in range(5000)] + [(None, 1)] * 250 + [("rare", 2)]
    df = spark.createDataFrame(data, "category string, v int")
    sizes = Counter(r.category for r in stratified_sample(df, "category", 0.01, seed=1).collect())
    assert sizes == {"hot": 50, None: 3, "rare": 1}


def test_category_model_quality_laws(spark, sf001):
    predictions, metrics = fill_missing_categories(read_table(spark, sf001, "transformed_listings"))
    m = metrics.collect()[0]
    assert m.accuracy >= m.baseline_accuracy
    assert m.seen_title_accuracy >= 0.8
    labels = {r[0] for r in read_table(spark, sf001, "transformed_listings").select(F.lower(F.trim("category"))).collect()}
    preds = predictions.collect()
    missing = read_table(spark, sf001, "transformed_listings").where(
        F.col("category").isNull() & F.col("product_name").isNotNull()
    ).select("product_name").distinct().count()
    assert len(preds) == missing == len({p.product_name for p in preds})
    assert all(p.predicted_category in labels for p in preds)


def test_approximate_aggregates_within_bounds(spark, sf001):
    df = read_table(spark, sf001, "transformed_listings")
    exact = {
        (r.crawl_year, r.crawl_month): r.n
        for r in df.groupBy("crawl_year", "crawl_month").agg(F.countDistinct("product_name").alias("n")).collect()
    }
    for r in approx_distinct_products_per_month(df).collect():
        assert abs(r.distinct_products - exact[(r.crawl_year, r.crawl_month)]) <= 0.05 * exact[(r.crawl_year, r.crawl_month)]
    prices = {}
    for r in df.where(F.col("current_discounted_price").isNotNull()).select("category", "current_discounted_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    quartiles = approx_category_price_quantiles(df).collect()
    assert {r.category for r in quartiles} == {r[0] for r in df.select("category").distinct().collect()}
    for r in quartiles:
        if r.category not in prices:
            assert tuple(r)[1:] == (0, None, None, None)
            continue
        values = sorted(prices[r.category])
        n = len(values)
        assert r.priced_rows == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_segments_cover_every_row_once(spark, sf001):
    from shelfwise.operators.segments import price_rating_segments

    df = read_table(spark, sf001, "transformed_listings")
    seg = price_rating_segments(df).collect()
    assert sum(r.rows for r in seg) == df.count()
    assert len({r.segment for r in seg}) == len(seg)
    by_band = {}
    for r in seg:
        if r.price_band > 0:
            lo, hi = by_band.get(r.price_band, (math.inf, -math.inf))
            by_band[r.price_band] = (min(lo, r.min_price), max(hi, r.max_price))
    bands = sorted(by_band)
    assert all(by_band[a][1] <= by_band[b][0] for a, b in zip(bands, bands[1:]))
    assert all(r.min_price is None for r in seg if r.price_band == 0)


def test_stratified_sample_is_uniform_over_rows(spark):
    # Built rows: two categories, one of them with exact copies; each row should be chosen
    # about equally often across seeds.
    data = [("a", i) for i in range(200)] + [("b", i % 10) for i in range(100)]
    df = spark.createDataFrame(data, "category string, v int").repartition(4).cache()
    hits = Counter()
    seeds = range(12)
    for seed in seeds:
        for r in stratified_sample(df, "category", 0.1, seed=seed).collect():
            hits[(r.category, r.v < 100 if r.category == "a" else r.v < 5)] += 1
    # Each half of each category holds half its rows, so it should get about half the picks.
    for cat, size in (("a", 20), ("b", 10)):
        low, high = hits[(cat, True)], hits[(cat, False)]
        assert low + high == size * len(seeds)
        assert abs(low - high) <= 0.35 * size * len(seeds)


def test_near_duplicates_random_titles_match_brute_force(spark):
    # Made-up titles: a skewed vocabulary and many edited copies, so pairs sit on both sides
    # of the threshold and share frequent words.
    rnd = __import__("random").Random(3)
    vocab = [f"w{i}" for i in range(60)]
    weights = [1.0 / (i + 1) for i in range(60)]
    bases = [rnd.choices(vocab, weights, k=rnd.randint(2, 12)) for _ in range(120)]
    names = []
    for words in bases:
        names.append(" ".join(words))
        for _ in range(rnd.randint(0, 3)):
            edited = list(words)
            op = rnd.random()
            if op < 0.4 and len(edited) > 1:
                edited.pop(rnd.randrange(len(edited)))
            elif op < 0.8:
                edited.insert(rnd.randrange(len(edited) + 1), rnd.choice(vocab))
            else:
                edited[rnd.randrange(len(edited))] = rnd.choice(vocab).upper()
            names.append(" ".join(edited))
    df = spark.createDataFrame([(n,) for n in names], "product_name string")
    got = {(r.title_a, r.title_b): r.similarity for r in near_duplicate_titles(df).collect()}
    want = brute_force_pairs(names)
    assert len(want) > 50
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)
    for threshold in (0.5, 0.9):
        got_t = {(r.title_a, r.title_b) for r in near_duplicate_titles(df, threshold).collect()}
        assert got_t == set(brute_force_pairs(names, threshold))


def test_near_duplicates_of_long_titles_match_brute_force(spark):
    """Made-up word sets of 1 to 90 words, many of them near the length from which sets are joined on one word."""
    names = [" ".join(f"w{k}" for k in range(first, first + n)) for n in (1, 2, 3, 5, 45, 52, 60, 64, 65, 70, 80, 90) for first in (0, 1, 4)]
    df = spark.createDataFrame([(n,) for n in names], "product_name string")
    for threshold in (0.4, 0.8):
        got = [(r.title_a, r.title_b) for r in near_duplicate_titles(df, threshold).collect()]
        assert len(got) == len(set(got)) and set(got) == set(brute_force_pairs(names, threshold))


def test_near_duplicate_candidates_are_not_shuffled(spark):
    """Candidate pairs grow with the square of a word's frequency, so none may be kept beyond the join."""
    df = spark.createDataFrame([("red mug",), ("blue mug",)], "product_name string")
    plan = near_duplicate_titles(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan[: plan.index("Join")]


def test_identity_resolution_random_chains_match_union_find(spark):
    # Made-up listing rows: codes linked through shared titles, including long chains and
    # titles that differ only in case and spacing.
    rnd = __import__("random").Random(9)
    rows = []
    for chain in range(15):
        length = rnd.randint(1, 40)
        codes = [f"C{chain:02d}{i:03d}" for i in range(length)]
        rnd.shuffle(codes)
        for i in range(length - 1):
            title = f"Title {chain} {i}"
            rows.append((title, f"https://shop.example/dp/{codes[i]}?ref={i}"))
            rows.append(("  " + title.upper().replace(" ", "   ") + " ", f"https://shop.example/dp/{codes[i + 1]}"))
        rows.append((None, f"https://shop.example/dp/{codes[-1]}"))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "product_name string, product_url string")
    got = {r.item_code: (r.product_group, r.group_size) for r in product_identity_resolution(df).collect()}
    links = []
    for name, url in rows:
        code = url.split("/dp/", 1)[1].split("?", 1)[0]
        title = None if name is None else " ".join(name.strip(" ").split()).lower() or None
        links.append((code, title))
    assert got == union_find_groups(links)

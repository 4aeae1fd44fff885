"""Near-duplicate product titles by word-set Jaccard similarity, found exactly.

Titles become sets of lower-cased words, each ordered rare-first (by document frequency, then text). Candidates come
from prefix filtering: two sets of Jaccard >= t share at least ``r = ceil(t * n)`` words, ``n`` being the larger size,
so ``k <= r`` of them are among the first ``n - r + k`` words of each. Sets are joined on the first two words they share,
which few sets have in common even if all words are frequent; very small and very long ones on the first word. Each
pair meets once, under the first words it shares, and is compared there with the exact similarity: no candidates are
written out, no qualifying pair is missed and none is returned wrongly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer sets are joined on one word, as the pairs of words grow with the square of the length.
LONG_SET = 64


def word_sets(df: DataFrame, col: str = "product_name") -> DataFrame:
    """Distinct word sets: ``words`` (sorted, distinct), ``title`` (words joined by one space), ``n``."""
    words = F.sort_array(F.array_distinct(F.array_remove(F.split(F.lower(col), r"(?U)\s+"), "")))
    sets = df.select(words.alias("words")).where(F.size("words") > 0).distinct()
    return sets.select("words", F.array_join("words", " ").alias("title"), F.size("words").alias("n"))


def _join_keys(t: Fraction) -> Column:
    """What a set of ``n`` words in ``ordered`` is joined on: arrays of its first words, one or two in each."""
    num, den = t.numerator, t.denominator
    beyond = (F.col("n") - F.floor((F.col("n") * num + (den - 1)) / den)).cast("int")  # n - ceil(t * n), in integers
    ones = F.transform(F.slice("ordered", 1, beyond + 1), lambda x: F.array(x))
    first = F.slice("ordered", 1, beyond + 2)
    twos = F.flatten(F.transform(first, lambda x, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda y: F.array(x, y))))
    # Sets that may resemble one that is joined on one word have both kinds of keys.
    near_single = (F.col("n") * num * num <= den * den) | (F.col("n") * den > LONG_SET * num)
    none = F.array().cast("array<array<string>>")
    return F.concat(F.when(near_single, ones).otherwise(none), F.when(_single(t, "n"), none).otherwise(twos))


def _single(t: Fraction, n: str) -> Column:
    """Whether a set of this size is joined on one word: it need not share two, or is long."""
    return (F.col(n) * t.numerator <= t.denominator) | (F.col(n) > LONG_SET)


def near_duplicate_titles(df: DataFrame, threshold: float = 0.8, col: str = "product_name") -> DataFrame:
    """Pairs of distinct word sets with Jaccard similarity >= ``threshold``, each once with title_a < title_b."""
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    words = word_sets(df, col).select("title", "n", F.explode("words").alias("w"))
    freq = words.groupBy("w").agg(F.count(F.lit(1)).alias("df"))
    ranked = words.join(freq, "w").groupBy("title", "n").agg(F.sort_array(F.collect_list(F.struct("df", "w"))).alias("ranked"))
    keyed = ranked.select("title", "n", F.col("ranked.w").alias("ordered")).select("*", F.explode(_join_keys(t)).alias("key"))
    a, b = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("title", "n", "ordered")]) for side in "ab")
    size_ok = (F.least("n_a", "n_b") * den) >= (F.greatest("n_a", "n_b") * num)
    kind = F.size("key") == F.when(_single(t, "n_a") | _single(t, "n_b"), 1).otherwise(2)
    shared = F.array_intersect("ordered_a", "ordered_b")
    union = F.col("n_a") + F.col("n_b") - F.size(shared)
    return (
        a.join(b, "key")
        .where((F.col("title_a") < F.col("title_b")) & size_ok & kind)
        .where((F.size(shared) * den >= union * num) & (F.slice(shared, 1, F.size("key")) == F.col("key")))
        .select("title_a", "title_b", (F.size(shared) / union).cast("double").alias("similarity"))
    )

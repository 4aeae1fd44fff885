"""License notices in documents: exact phrases, and text blocks that hold most of a known notice."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.license_texts import TEMPLATES

#: Phrases that are a license mark wherever their words follow each other.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Between words stand ASCII characters other than letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A template's different words, those of which a match has at least one, how many a match has, and the
#: length of the runs of words that are compared with it.
NOTICES = "array<struct<label:string,words:array<string>,rare:array<string>,needed:int,run:int>>"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _words(text: Column) -> Column:
    """The words of a lower-cased text; the first and last may be empty."""
    return F.split(text, SEPARATOR)


def _literal(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """For each phrase: its label and the places where its words start."""

    def places(phrase: Sequence[str]) -> Column:
        def here(k: Column) -> Column:
            found = F.get(words, k) == phrase[0]
            for offset, word in enumerate(phrase[1:], 1):
                found = found & (F.get(words, k + offset) == word)
            return found

        return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)

    return F.array(*(F.struct(F.lit(k).alias("label"), places(x.split()).alias("places")) for k, x in phrases.items()))


def _match(notice: Column, common: Column) -> Column:
    """The notice's label and the share of its words in common; a null share if that is too little."""
    share = F.when(common >= notice["needed"], common / F.size(notice["words"]))
    return F.struct(notice["label"].alias("label"), share.alias("share"))


def _rarest_first(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The vocabulary, ordered by the number of documents that hold each word."""
    present = texts.select(F.explode(F.array_intersect(_literal(vocabulary), _words(F.col("text")))).alias("word"))
    counts = dict(present.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES, containment: float = 0.9,
) -> DataFrame:
    """``id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every document.

    ``n_base`` counts the places of all phrases; ``first_word`` and ``last_word`` are the smallest and
    the largest of them, words being counted from 0. A block of text matches a template if it holds at
    least ``containment`` of the template's different words. Blocks are all runs of consecutive words, across
    line breaks, that are as long as the template divided by ``containment``: room for comment marks or a few
    changed words, but not for words that a long text holds here and there. ``labels`` joins the labels of
    phrases and templates, and ``score`` is the largest share of a template found in a block, or 1 for a phrase.

    The join of blocks and templates is exact, and done within each row, so every row gives a row of its
    own. Words are ordered by how many documents hold them, rarest first. With ``c`` the least number of
    common words, three filters leave few blocks to be counted:

    * prefix: a match has one of the words that are left when the template's last ``c - 1`` are taken away, so
      only runs around these words are looked at;
    * length: the text has at least ``c`` words;
    * position: where such a word is the rarest that a run shares with the template, the others come later in the
      template's order, so ``c`` of the words from there on must stand near the place.

    Only the templates' own words are counted over all documents, and no text is shuffled.

    Null and empty texts have no words and no labels.
    """
    lower = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    texts = docs.select(F.col(id_col).alias("id"), lower.alias("text"))
    split = [(label, [w for w in re.split(SEPARATOR, notice.lower()) if w]) for label, notice in templates]
    order = _rarest_first(texts, sorted({w for _, words in split for w in words}))
    notices, rare = [], set()
    for label, words in split:
        ranked = sorted(set(words), key=order.index)
        needed = ceil(containment * len(ranked))
        first = ranked[: len(ranked) - needed + 1]
        notices.append(F.struct(F.lit(label), _literal(ranked), _literal(first), F.lit(needed), F.lit(ceil(len(words) / containment))))
        rare |= set(first)
    known = F.array(*notices).cast(NOTICES)

    def in_runs(words: Column) -> Column:
        def best(notice: Column, place: Column) -> Column:
            """The most words that a run around the place shares with the notice, the word there being the rarest."""
            run, first = notice["run"], F.greatest(place - notice["run"] + 1, F.lit(0))
            rank = F.array_position(notice["words"], F.get(words, place)).cast("int")

            def most(later: Column) -> Column:
                def common(start: Column, size: Column) -> Column:
                    return F.size(F.array_intersect(F.slice(words, start + 1, size), later))

                runs = F.transform(F.sequence(first, place), lambda start: common(start, run))
                return F.when(common(first, place - first + run) >= notice["needed"], F.array_max(runs)).otherwise(0)

            return _let(F.slice(notice["words"], rank, F.size(notice["words"])), most)

        def matches(place: Column) -> Column:
            near = F.filter(known, lambda x: (F.size(words) >= x["needed"]) & F.array_contains(x["rare"], F.get(words, place)))
            return F.transform(near, lambda x: _match(x, best(x, place)))

        places = F.filter(F.transform(words, lambda w, k: F.when(w.isin(rare), k)), lambda k: k.isNotNull())
        return F.flatten(F.transform(places, matches))

    def summary(words: Column) -> Column:
        leading = (F.get(words, F.lit(0)) == "").cast("int")
        trailing = (F.element_at(words, -1) == "").cast("int")
        marked = F.lit(False)
        for phrase in phrases.values():
            marked = marked | F.col("text").contains(max(phrase.split(), key=len))
        return F.struct(
            F.greatest(F.size(words) - leading - trailing, F.lit(0)).cast("bigint").alias("n_words"),
            leading.alias("leading"),
            F.when(marked, _phrase_places(words, phrases)).alias("phrases"),
            F.when(F.arrays_overlap(words, _literal(sorted(rare))), in_runs(words)).alias("matches"),
        )

    # A generator computes the summary once, however many columns are taken from it.
    parsed = texts.select("id", F.inline(F.transform(F.array(_words(F.col("text"))), summary)))
    found = F.filter("phrases", lambda x: F.size(x["places"]) > 0)
    found = F.coalesce(found, F.array().cast("array<struct<label:string,places:array<int>>>"))
    matched = F.coalesce(F.filter("matches", lambda x: x["share"].isNotNull()), F.array().cast("array<struct<label:string,share:double>>"))
    placed = parsed.select("id", "n_words", "leading", found.alias("found"), matched.alias("matched"))
    places, base = F.flatten("found.places"), F.array_sort("found.label")
    return placed.select(
        "id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        (F.array_min(places) - F.col("leading")).cast("bigint").alias("first_word"),
        (F.array_max(places) - F.col("leading")).cast("bigint").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "matched.label")), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max("matched.share"), F.lit(0.0))).alias("score"),
    )

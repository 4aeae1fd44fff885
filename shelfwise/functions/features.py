"""Derived listing features: discount, rating band, text length and name markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schema import RATING_BANDS, RATING_DEFAULT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_amount(listed: Column | str = "listed_price", paid: Column | str = "current_discounted_price") -> Column:
    """Listed price minus discounted price; NULL if either is NULL, and possibly negative."""
    return _col(listed) - _col(paid)


def discount_flag(amount: Column | str = "discount_amount") -> Column:
    """1 when the discount amount is above 0, else 0 (a NULL amount gives 0)."""
    return F.when(_col(amount) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def rating_bucket(rating: Column | str = "rating", bands=RATING_BANDS, default: str = RATING_DEFAULT) -> Column:
    """Label a rating by the first band whose lower bound it reaches; NULL falls to the default."""
    col = _col(rating)
    expr = None
    for bound, label in bands:
        expr = F.when(col >= bound, F.lit(label)) if expr is None else expr.when(col >= bound, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def text_length(c: Column | str = "about_product") -> Column:
    """Length in characters (Unicode code points); NULL for NULL text."""
    return F.length(_col(c)).cast("int")


def contains_marker(c: Column | str, marker: str) -> Column:
    """True if the text holds ``marker`` as a literal substring in any letter case; NULL text is False."""
    return F.coalesce(F.lower(_col(c)).contains(marker.lower()), F.lit(False))


def discount_pct(listed: Column | str = "listed_price", paid: Column | str = "current_discounted_price") -> Column:
    """Percentage discount (listed - paid) / listed * 100; NULL where listed is 0 or either is NULL."""
    return F.try_divide(_col(listed) - _col(paid), _col(listed)) * F.lit(100.0)

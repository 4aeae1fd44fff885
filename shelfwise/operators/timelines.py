"""Joining and adding up rows in the order of time, in slices that keep a frequent key from one task.

A key's rows are cut into slices of time. What earlier slices contribute is summed up per slice and enters
each slice as its first row, so a window over one slice sees the whole past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str, unit: str = "day"
) -> DataFrame:
    """Every row of ``left`` with the latest earlier row of ``right``: the columns of ``left`` and a struct ``last``.

    Rows match on ``keys``, NULL equal to NULL, and on time: ``last`` is the row of ``right`` with the greatest
    ``right_time`` strictly before ``left_time``, the greatest row where several share that time, and NULL if there
    is none. Rows of ``right`` without a time never match; rows of ``left`` without a time have no match.
    """

    def slice_of(time: str) -> Column:
        return F.date_trunc(unit, time)

    known = right.where(F.col(right_time).isNotNull()).select(
        *keys, slice_of(right_time).alias("_slice"), F.struct(F.col(right_time).alias("_at"), *right.columns).alias("last")
    )
    asked = left.select(*keys, slice_of(left_time).alias("_slice"), F.lit(None).cast(known.schema["last"].dataType).alias("last"))
    per_slice = known.unionByName(asked).groupBy(*keys, "_slice").agg(F.max("last").alias("last"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.withColumn("last", F.last("last", ignorenulls=True).over(before)).where("last is not null")

    points = known.unionByName(carried).select("*", F.col("last._at").alias("_time"), F.lit(1).alias("_order"))
    rows = left.select(
        *keys, slice_of(left_time).alias("_slice"), F.col(left_time).alias("_time"), F.lit(0).alias("_order"), F.struct(*left.columns).alias("_row")
    )
    # At equal times the rows of ``left`` come first, so they don't see what happens at their own time.
    order = [F.col("_time"), F.col("_order"), F.col("last")]
    past = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = rows.unionByName(points, allowMissingColumns=True).withColumn("last", F.last("last", ignorenulls=True).over(past))
    return events.where("_row is not null").select("_row.*", F.col("last").dropFields("_at").alias("last"))


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], unit: str = "day") -> DataFrame:
    """The rows with each of ``values`` summed up over all rows of equal ``keys`` up to them.

    ``order`` names the columns that put the rows in order, a time first. Rows of equal order count one after another.
    """
    sliced = rows.withColumns({"_slice": F.date_trunc(unit, order[0]), "_carried": F.lit(0)})
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(*keys, "_slice").agg(*[F.sum(v).alias(v) for v in values])
    carried = sums.select(*keys, "_slice", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(v) for v in values], F.lit(1).alias("_carried"))
    past = Window.partitionBy(*keys, "_slice").orderBy(F.desc("_carried"), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sliced.unionByName(carried, allowMissingColumns=True).withColumns({v: F.sum(v).over(past) for v in values})
    return totals.where("_carried = 0").drop("_slice", "_carried")


def price_against_last_stored(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Each new observation with the product's last price in the stored layer before it.

    Of several prices stored for one time, the lowest counts. Rows without a name or time are left out.
    """
    priced = stored.where("product_name is not null and collected_at is not null and current_discounted_price is not null")
    points = priced.groupBy("product_name", F.col("collected_at").alias("last_stored_at")).agg(
        F.min("current_discounted_price").alias("last_stored_price")
    )
    observed = new.where("product_name is not null and collected_at is not null").select(
        "product_name", "collected_at", F.col("current_discounted_price").alias("price")
    )
    joined = as_of_join(observed, points, ["product_name"], "collected_at", "last_stored_at")
    return joined.select("product_name", "collected_at", "price", "last.last_stored_at", "last.last_stored_price")


LISTING = ("category", "product_name")


def discount_periods(cleaned: DataFrame) -> DataFrame:
    """The periods in which a listing (a category and name) is discounted: first and last time of each.

    A period is a run of consecutive observation times with a discounted row. It ends before the listing's next time
    without one, so its times share the last undiscounted time before them.
    """
    times = cleaned.where("category is not null and product_name is not null and collected_at is not null")
    times = times.groupBy(*LISTING, "collected_at").agg(F.max("discount_flag").alias("discounted"))
    other = times.where("discounted = 0").select(*LISTING, F.col("collected_at").alias("undiscounted_at"))
    runs = as_of_join(times.where("discounted = 1"), other, LISTING, "collected_at", "undiscounted_at")
    periods = runs.groupBy(*LISTING, F.col("last.undiscounted_at").alias("after"))
    return periods.agg(F.min("collected_at").alias("starts_at"), F.max("collected_at").alias("ends_at")).drop("after")


def overlapping_discount_periods(cleaned: DataFrame) -> DataFrame:
    """Per listing, its discount periods and how they coincide with those of other listings in its category.

    The periods that overlap one are those of the category that start by its end, less those that end before
    its start. Both are running totals, so no pair of periods is ever formed. A listing's own periods never overlap.
    """
    period = F.struct("product_name", "starts_at").alias("period")
    ends = F.array(
        F.struct(F.col("starts_at").alias("at"), F.lit(0).alias("is_end"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("ends_at").alias("at"), F.lit(1).alias("is_end"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    events = discount_periods(cleaned).select("category", period, F.inline(ends))
    totals = running_totals(events, ["category"], ["at", "is_end"], ["started", "ended"])
    others = F.sum(F.when(F.col("is_end") == 1, F.col("started") - 1).otherwise(-F.col("ended")))
    per_period = totals.groupBy("category", "period").agg(others.alias("others"))
    return per_period.groupBy("category", F.col("period.product_name").alias("product_name")).agg(
        F.count("*").alias("periods"), F.count_if(F.col("others") > 0).alias("overlapping_periods"), F.sum("others").alias("overlaps")
    )


def review_growth_by_discount(cleaned: DataFrame) -> DataFrame:
    """Per product, the median daily growth of its review count after discounted and after other observations.

    A step leads from one observation time of a product to its next. Of several rows at one time, the greatest
    review count stands, and one discounted row makes the time discounted.
    """
    seen = cleaned.where("product_name is not null and collected_at is not null and number_of_reviews is not null")
    times = seen.groupBy("product_name", "collected_at").agg(
        F.max("number_of_reviews").alias("reviews"), (F.max("discount_flag") == 1).alias("discounted")
    )
    steps = as_of_join(times, times, ["product_name"], "collected_at", "collected_at").where("last is not null")
    days = (F.unix_micros("collected_at") - F.unix_micros("last.collected_at")) / 86_400_000_000
    steps = steps.select("product_name", F.col("last.discounted").alias("discounted"), ((F.col("reviews") - F.col("last.reviews")) / days).alias("growth"))
    return steps.groupBy("product_name").agg(
        F.count_if("discounted").alias("discounted_steps"),
        F.count_if(~F.col("discounted")).alias("other_steps"),
        F.median(F.when(F.col("discounted"), F.col("growth"))).alias("discounted_growth"),
        F.median(F.when(~F.col("discounted"), F.col("growth"))).alias("other_growth"),
    )


def verify_discount_claims(cleaned: DataFrame, days: int = 30) -> DataFrame:
    """Each time a product is marked as discounted, with its lowest price in the ``days`` before.

    ``verdict`` is ``genuine`` if the price is below that, ``not genuine`` if it isn't, and ``unknown`` without an earlier price.
    A product's price at a time is the lowest of its rows there.

    The days before a time are its own day up to it, the whole days before, and the end of the first day. Whole days
    are looked up in one row per day, which enters a day as its first price, so no task sees a product's whole past.
    """
    day = 86_400_000_000
    priced = cleaned.where("product_name is not null and collected_at is not null and current_discounted_price is not null")
    times = priced.groupBy("product_name", F.unix_micros("collected_at").alias("at")).agg(
        F.min("current_discounted_price").alias("price"), F.max("discount_flag").alias("discounted")
    )
    points = times.select("product_name", F.floor(F.col("at") / day).alias("day"), "at", "price")
    whole_days = Window.partitionBy("product_name").orderBy("day").rangeBetween(1 - days, -1)
    earlier = points.groupBy("product_name", "day").agg(F.min("price").alias("price"))
    earlier = earlier.select("product_name", "day", F.lit(-(1 << 62)).alias("at"), F.min("price").over(whole_days).alias("price"))

    claims = times.where("discounted = 1")
    since = F.col("at") - days * day
    asked = F.array(F.struct("at", F.lit(False).alias("first_day")), F.struct(since.alias("at"), F.lit(True).alias("first_day")))
    claims = claims.select("product_name", F.struct("at", "price").alias("claim"), F.inline(asked)).withColumn("day", F.floor(F.col("at") / day))

    events = points.unionByName(earlier).unionByName(claims, allowMissingColumns=True)
    one_day = Window.partitionBy("product_name", "day")
    before = F.min("price").over(one_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    after = F.min("price").over(one_day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumns({"before": before, "after": after}).where("claim is not null")
    lowest = F.min(F.when(F.col("first_day"), F.col("after")).otherwise(F.col("before")))
    price = F.col("claim.price")
    verdict = F.when(F.col("lowest").isNull(), "unknown").when(price < F.col("lowest"), "genuine").otherwise("not genuine")
    return found.groupBy("product_name", "claim").agg(lowest.alias("lowest")).select(
        "product_name", F.timestamp_micros("claim.at").alias("collected_at"), price.alias("price"),
        F.col("lowest").alias("lowest_prior_price"), verdict.alias("verdict"),
    )

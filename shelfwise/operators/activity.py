"""User events: how far users get through a sequence of steps, and what the events' properties hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import clock_micros

PURCHASE_STEPS = ("signup", "view", "click", "purchase")

#: The kinds of JSON values, by the beginning of their types' names.
JSON_KINDS = {
    "STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array",
    "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number",
}


def funnel(events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS, hours: int = 24) -> DataFrame:
    """How far each user gets through ``steps``: ``user_id, steps_reached, reached_at``.

    A chain starts at any event of the first step and goes on with the user's next steps in order, each strictly later
    than the one before and at most ``hours`` after the start. A user's longest chain counts, and of those of that
    length, the one that ends first. Users without a first step are left out, as are events without user, time or type.

    From any event, the earliest next step is the best one, so each event looks up the next event of the following
    step, last steps first. Events are dealt by user and period of ``hours``, and each also belongs to the period
    before, which therefore holds all chains that start in it. A very busy user is many periods.
    """
    known = events.where("user_id is not null and ts is not null").where(F.col("event_type").isin(*steps))
    period = F.floor(clock_micros("ts") / (hours * 3_600_000_000))
    rows = known.select("user_id", "ts", "event_type", period.alias("starts_in")).distinct()
    rows = rows.withColumn("period", F.explode(F.array(F.col("starts_in"), F.col("starts_in") - 1)))

    # In descending order of time, everything before the rows of the same time is strictly later.
    moment = F.dense_rank().over(Window.partitionBy("user_id", "period").orderBy(F.desc("ts"))).alias("moment")
    rows = rows.select("*", moment)
    later = Window.partitionBy("user_id", "period").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    chain = F.array(F.col("ts"))
    for step in reversed(steps[1:]):
        rows = rows.withColumn("chain", F.last(F.when(F.col("event_type") == step, chain), ignorenulls=True).over(later))
        chain = F.concat(F.array("ts"), F.coalesce("chain", F.array().cast(rows.schema["chain"].dataType)))

    limit = F.col("ts") + F.make_dt_interval(hours=F.lit(hours))
    starts = rows.where((F.col("event_type") == steps[0]) & (F.col("period") == F.col("starts_in")))
    times = starts.select("user_id", F.filter(chain, lambda t: t <= limit).alias("times"))
    best = F.min(F.struct((-F.size("times")).alias("length"), F.element_at("times", -1).alias("at")))
    return times.groupBy("user_id").agg(best.alias("best")).select("user_id", (-F.col("best.length")).alias("steps_reached"), F.col("best.at").alias("reached_at"))


def parse_json_value(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON value, and else NULL.

    The parser stops at the end of a value and does not see what follows. Inside an array and inside an object it has
    to go on, and no text that holds more than one value fits into both. Objects that repeat a name, numbers of more
    than 1000 digits and values nested deeper than 1000 levels are not read.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).cast("array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(named.isNotNull() & (F.size(listed) == 1), F.get(listed, F.lit(0)))


def json_kind(value: Column) -> Column:
    """The kind of a VARIANT: string, number, boolean, null, object or array."""
    kinds = F.create_map(*[F.lit(x) for pair in JSON_KINDS.items() for x in pair])
    return kinds[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]


def profile_json(texts: DataFrame, column: str) -> DataFrame:
    """Which fields the JSON objects in ``column`` have, and of which kinds: ``field, kind, rows``.

    Fields of the outermost object count. Rows without such a field have a NULL ``field`` and the kind ``missing`` (NULL),
    ``empty`` (an object without fields), ``not an object`` (another JSON value) or ``invalid``. Equal texts are read once.
    """
    counted = texts.groupBy(F.col(column).alias("text")).agg(F.count("*").alias("n"))
    read = counted.select("text", "n", parse_json_value(F.col("text")).alias("value"))
    kind = json_kind(F.col("value"))
    fields = F.when(kind == "object", F.col("value").cast("map<string,variant>"))
    read = read.select("text", "n", kind.alias("outer_kind"), fields.alias("fields"))
    reason = (
        F.when(F.col("text").isNull(), "missing").when(F.col("outer_kind").isNull(), "invalid")
        .when(F.col("outer_kind") == "object", "empty").otherwise("not an object")
    )
    shown = read.select("n", reason.alias("reason"), F.explode_outer("fields").alias("field", "content"))
    found = F.when(F.col("field").isNull(), F.col("reason")).otherwise(json_kind(F.col("content")))
    return shown.select("field", found.alias("kind"), "n").groupBy("field", "kind").agg(F.sum("n").alias("rows"))

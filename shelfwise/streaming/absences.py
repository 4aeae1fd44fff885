"""Alerts on products that deliveries stop listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.parsing import trim_spaces
from shelfwise.streaming.run import run_stream

ABSENCE = "product_name string, last_seen bigint, returned bigint"
#: The times at which a batch has seen each product, in microseconds. Those without a return are left to the next batch.
LAST_SEEN = "product_name string, at bigint, returned bigint, reported boolean, new boolean"


def stream_absences(stream: DataFrame, out_dir: str, checkpoint: str, allowed_days: int = 30, trigger: dict | None = None):
    """Report products that no delivery has listed for more than ``allowed_days``, and again when they come back.

    A product is a trimmed name, seen when the files that list it landed (``file_modified_at``). The latest landing
    time is the clock, also where a row has no name. An alert is written by the batch that moves the clock past the
    span, and a second row follows if the product returns; see :func:`read_absences`. Files must arrive in the order
    of their landing times.

    When each product was last seen is a table under ``checkpoint``, which every batch reads and writes anew. It keeps
    the one before, so a batch that is repeated after a failure starts from the same state.
    """
    allowed = allowed_days * 86_400_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, f"{checkpoint}/last_seen/{batch_id % 2}"
        name = F.nullif(trim_spaces("product_name"), F.lit("")).alias("product_name")
        landed = batch.where(F.col("file_modified_at").isNotNull())
        seen = landed.select(name, F.unix_micros("file_modified_at").alias("at"), F.lit(False).alias("reported"), F.lit(False).alias("known"))
        if batch_id > 0:
            before = spark.read.schema(LAST_SEEN).parquet(f"{checkpoint}/last_seen/{(batch_id - 1) % 2}").where("returned IS NULL")
            seen = seen.unionByName(before.select("product_name", "at", "reported", F.lit(True).alias("known")))
        clock = seen.agg(F.max("at")).first()[0]
        named = F.col("product_name").isNotNull()
        # Of the rows without a name, those of the latest landing time stay, as the clock.
        times = seen.where(named | (F.col("at") == clock)).groupBy("product_name", "at").agg(F.max("reported").alias("reported"), F.max("known").alias("known"))
        product = Window.partitionBy("product_name")
        times = times.withColumn("before", F.max(F.when(F.col("known"), F.col("at"))).over(product))
        times = times.where(F.col("before").isNull() | (F.col("at") >= F.col("before")))
        spans = times.withColumn("returned", F.lead("at").over(product.orderBy("at")))
        absent = named & (F.coalesce("returned", F.lit(clock)) - F.col("at") > allowed)
        new = absent & ~(F.col("returned").isNull() & F.col("reported"))
        spans.select("product_name", "at", "returned", absent.alias("reported"), new.alias("new")).write.mode("overwrite").parquet(table)
        alerts = spark.read.schema(LAST_SEEN).parquet(table).where("new").select("product_name", F.col("at").alias("last_seen"), "returned")
        alerts.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return run_stream(stream.writeStream.option("checkpointLocation", f"{checkpoint}/files").foreachBatch(process), trigger)


def read_absences(spark: SparkSession, out_dir: str) -> DataFrame:
    """``product_name, last_seen_at, returned_at`` of every absence; the last is NULL while it lasts."""
    rows = spark.read.schema(ABSENCE).parquet(out_dir).groupBy("product_name", "last_seen").agg(F.max("returned").alias("returned"))
    return rows.select("product_name", F.timestamp_micros("last_seen").alias("last_seen_at"), F.timestamp_micros("returned").alias("returned_at"))

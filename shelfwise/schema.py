"""Column lists, schemas and constants shared by the jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten columns of one delivered CSV line, in file order.
RAW_COLUMNS = (
    "product_name",
    "category",
    "current_discounted_price",
    "listed_price",
    "rating",
    "number_of_reviews",
    "collected_at",
    "about_product",
    "product_url",
    "image_url",
)

# Columns of the raw table that describe the delivery, not the line.
DELIVERY_COLUMNS = ("source_file", "file_modified_at")

# Text columns that are read as numbers.
NUMERIC_COLUMNS = ("current_discounted_price", "listed_price", "rating", "number_of_reviews")

# Link columns dropped by the cleaning job.
LINK_COLUMNS = ("product_url", "image_url")

# Fields checked when values are parsed (numbers and the scrape time).
PARSED_FIELDS = NUMERIC_COLUMNS + ("collected_at",)

PARTITION_COLUMNS = ("crawl_year", "crawl_month")

# Rating bands: lower bound (inclusive) and label, checked top to bottom; anything else,
# a null rating included, is "Poor".
RATING_BANDS = ((4.5, "Excellent"), (3.5, "Good"), (2.5, "Average"))
RATING_DEFAULT = "Poor"

# Length limits of the warehouse text columns, in characters.
NAME_LIMIT = 255
BUCKET_LIMIT = 50

CLEANED_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("current_discounted_price", DoubleType()),
        StructField("listed_price", DoubleType()),
        StructField("rating", DoubleType()),
        StructField("number_of_reviews", DoubleType()),
        StructField("collected_at", TimestampType()),
        StructField("about_product", StringType()),
        StructField("discount_amount", DoubleType()),
        StructField("discount_flag", IntegerType()),
        StructField("rating_bucket", StringType()),
        StructField("about_product_length", IntegerType()),
        StructField("crawl_year", IntegerType()),
        StructField("crawl_month", IntegerType()),
    ]
)
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)

FACT_COLUMNS = (
    "product_name",
    "current_discounted_price",
    "listed_price",
    "rating",
    "number_of_reviews",
    "discount_amount",
    "discount_flag",
    "rating_bucket",
    "crawl_year",
    "crawl_month",
)
DIM_PRODUCT_COLUMNS = ("product_name", "category")
DIM_DATE_COLUMNS = ("crawl_year", "crawl_month")

RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])
RAW_DELIVERY_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("file_modified_at", TimestampType())]
    + list(RAW_SCHEMA.fields)
)

# Markers searched for in product names, as case-insensitive literal substrings.
BEST_SELLER_MARKER = "best seller"
SPONSORED_MARKER = "sponsored"

# Storage notifications: the key prefix and suffix of delivered listing files.
RAW_KEY_PREFIX = "raw/listings/"
RAW_KEY_SUFFIX = ".csv"
CREATED_EVENT_PREFIX = "ObjectCreated:"

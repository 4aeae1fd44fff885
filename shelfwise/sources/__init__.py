"""Readers and writers: delivered CSV, month-partitioned Parquet, star tables and the warehouse."""

from shelfwise.sources.files import (
    read_cleaned,
    read_raw_csv,
    read_star,
    write_csv_delivery,
    write_partitioned,
    write_star,
    write_table,
    write_unpartitioned,
)
from shelfwise.sources.tables import read_table

__all__ = [
    "read_cleaned",
    "read_raw_csv",
    "read_star",
    "read_table",
    "write_csv_delivery",
    "write_partitioned",
    "write_star",
    "write_table",
    "write_unpartitioned",
]

"""Declared schemas of the point-of-sale extract and the scanner exports.

Tables are read with these schemas rather than inferred ones, and a read checks
that the stored columns carry the declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

ITEM_MASTER = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("item_pk", T.LongType()),
    T.StructField("item_cpk", T.LongType()),
    T.StructField("primary_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("size", T.StringType()),
])

ALT_CODES = T.StructType([
    T.StructField("item_pk", T.LongType()),
    T.StructField("item_cpk", T.LongType()),
    T.StructField("alt_code", T.StringType()),
])

SCAN_FILES = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("display_id", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

TRANS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("item_pk", T.LongType()),
    T.StructField("item_cpk", T.LongType()),
    T.StructField("quantity", T.DecimalType(18, 3)),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("line_type", T.IntegerType()),
    T.StructField("line_void", T.IntegerType()),
    T.StructField("txn_void", T.IntegerType()),
    T.StructField("posted_at", T.TimestampNTZType()),
])

PERIOD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("store_id", T.LongType()),
])

HEATMAP_COMPARISONS = T.StructType([
    T.StructField("comparison_id", T.LongType()),
    T.StructField("first_request_id", T.LongType()),
    T.StructField("second_request_id", T.LongType()),
])

STORE_PROFILES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
])

STOCK_COUNTS = T.StructType([
    T.StructField("count_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("counted_at", T.TimestampNTZType()),
    T.StructField("code", T.StringType()),
    T.StructField("on_hand", T.DecimalType(18, 3)),
])

# Table name -> (declared schema, columns that must never be NULL).
TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "stores": (STORES, ("store_id",)),
    "item_master": (ITEM_MASTER, ("store_id", "item_pk", "item_cpk")),
    "alt_codes": (ALT_CODES, ("item_pk", "item_cpk")),
    "scan_files": (SCAN_FILES, ("scan_id", "store_id", "display_id", "exported_at", "content")),
    "trans_lines": (TRANS_LINES, ("line_id", "txn_id", "store_id", "start_ts", "end_ts", "posted_at")),
    "period_requests": (PERIOD_REQUESTS, ("request_id", "store_id")),
    "heatmap_comparisons": (HEATMAP_COMPARISONS, ("comparison_id",)),
    "store_profiles": (STORE_PROFILES, ("store_id",)),
    "stock_counts": (STOCK_COUNTS, ("count_id", "store_id", "counted_at")),
}

# Tables the jobs maintain.

ITEM_UNITS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("item_pk", T.LongType()),
    T.StructField("item_cpk", T.LongType()),
    T.StructField("units", T.DecimalType(28, 3)),
    T.StructField("lines", T.LongType()),
])

DAILY_UNITS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("item_pk", T.LongType()),
    T.StructField("item_cpk", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("units", T.DecimalType(28, 3)),
    T.StructField("lines", T.LongType()),
])

LATE_LINES = T.StructType([
    *TRANS_LINES.fields,
    T.StructField("sale_date", T.DateType()),
    T.StructField("closes_at", T.TimestampNTZType()),
])

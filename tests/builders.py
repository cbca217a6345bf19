"""Small made-up tables for rule tests, built with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfheat.sources import schemas

PREAMBLE = "Scan export\nStore 11\nTea\nUPC\tQuantity\n"


def scan_files(spark, rows):
    """rows: (scan_id, store_id, display_id, exported_at, content)."""
    return spark.createDataFrame(rows, schemas.SCAN_FILES)


def scan_file(spark, body: str, store_id=11, display_id="tea", scan_id=1,
              exported_at=dt.datetime(2019, 1, 1, 8, 0)):
    return scan_files(spark, [(scan_id, store_id, display_id, exported_at, PREAMBLE + body)])


def items(spark, rows):
    """rows: (store_id, item_pk, item_cpk, primary_code, brand, name, size)."""
    return spark.createDataFrame(rows, schemas.ITEM_MASTER)


def alt_codes(spark, rows):
    """rows: (item_pk, item_cpk, alt_code)."""
    return spark.createDataFrame(rows, schemas.ALT_CODES)


def line(line_id, store_id, item_pk, quantity, start, end, line_type=1, line_void=0, txn_void=0,
         item_cpk=1, txn_id=None, posted=None):
    """One sales line; ``start``/``end`` are datetimes."""
    q = None if quantity is None else Decimal(str(quantity))
    return (line_id, txn_id if txn_id is not None else line_id, store_id, item_pk, item_cpk, q, start, end,
            line_type, line_void, txn_void, posted or end + dt.timedelta(minutes=5))


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANS_LINES)

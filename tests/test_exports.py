"""Export files on disk read back as the scan_files rows they were written from."""

from __future__ import annotations

import calendar
import os
import tempfile
from collections import Counter

from shelfheat.operators import layout
from shelfheat.sources.exports import read_scan_exports
from shelfheat.sources.tables import SourceTables


def _write_exports(root: str, rows) -> None:
    """One file per delivered export, dated by its export time."""
    for n, r in enumerate(rows):
        folder = os.path.join(root, f"store_id={r['store_id']}", f"display_id={r['display_id']}")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"export-{n:05d}.txt")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["content"])
        stamp = calendar.timegm(r["exported_at"].timetuple())
        os.utime(path, (stamp, stamp))


def test_round_trip_keeps_each_file_exactly(spark, small_dir):
    table = SourceTables(spark, small_dir).scan_files
    rows = [r for r in table.collect() if r["content"] is not None and r["display_id"] is not None]
    root = tempfile.mkdtemp(prefix="shelfheat-exports-")
    _write_exports(root, rows)

    back = read_scan_exports(spark, root)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    got = Counter((r["store_id"], r["display_id"], r["content"]) for r in back.collect())
    want = Counter((r["store_id"], r["display_id"], r["content"]) for r in rows)
    assert got == want
    ids = [r["scan_id"] for r in back.collect()]
    assert len(set(ids)) == len(ids)


def test_layout_from_files_equals_layout_from_table(spark, small_dir):
    table = SourceTables(spark, small_dir).scan_files
    rows = [r for r in table.collect() if r["content"] is not None and r["display_id"] is not None]
    root = tempfile.mkdtemp(prefix="shelfheat-exports-")
    _write_exports(root, rows)

    cols = ["store_id", "display_id", "shelf", "slot", "scan_code"]
    from_files = layout.display_layout(read_scan_exports(spark, root)).select(*cols)
    kept = table.filter("content IS NOT NULL AND display_id IS NOT NULL")
    from_table = layout.display_layout(kept).select(*cols)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_odd_files(spark):
    # Made-up exports: CRLF ends, a blank line, no final line end, a Unicode name
    # and a display named only with digits.
    root = tempfile.mkdtemp(prefix="shelfheat-exports-")
    texts = {
        (11, "tea"): "Scan export\nStore 11\nTea\nUPC\tQuantity\n41001\t2\n77985\t1\r\n52002\t1",
        (11, "12"): "a\r\nb\r\nc\r\nd\r\n63003\t1\r\n",
        (12, "café-2"): "a\nb\nc\nd\n\n74004\t2\n",
    }
    for (store, display), text in texts.items():
        folder = os.path.join(root, f"store_id={store}", f"display_id={display}")
        os.makedirs(folder)
        with open(os.path.join(folder, "scan.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    back = {(r["store_id"], r["display_id"]): r["content"] for r in read_scan_exports(spark, root).collect()}
    assert back == texts
    cells = {(r["store_id"], r["display_id"], r["shelf"], r["slot"]): r["scan_code"]
             for r in layout.display_layout(read_scan_exports(spark, root)).collect()}
    assert cells == {
        (11, "tea", 1, 1): 41001, (11, "tea", 1, 2): 41001, (11, "tea", 2, 1): 52002,
        (11, "12", 1, 1): 63003,
        (12, "café-2", 1, 1): 74004, (12, "café-2", 1, 2): 74004,
    }

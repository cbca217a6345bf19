"""Scanner exports -> shelf layout.

A scanner export is one row of ``scan_files`` whose ``content`` holds the whole
file: four preamble lines, then ``code<TAB>facings[<TAB>...]`` per scan in shelf
order, left to right, shelf after shelf, with marker codes starting each new
shelf. Row order is data, so a file is never split across rows before its lines
are numbered: each file is parsed with array functions inside its own row, and
the line number comes from ``posexplode``.

Displays are keyed by ``(store_id, display_id)``. Every window below is
partitioned by the display (or by display and shelf, which the same hash
partitioning satisfies), so the whole layout costs one shuffle of small rows,
and a display's rows are bounded by the size of one export file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfheat.constants import PREAMBLE_LINES, SHELF_MARKERS
from shelfheat.functions.codes import is_marker, parse_facings, parse_scan_code

DISPLAY = ["store_id", "display_id"]


def parsed_lines(content: Column, preamble: int = PREAMBLE_LINES) -> Column:
    """ARRAY<STRUCT<scan_code BIGINT, facings INT>> of a file's data lines, in file order.

    Lines split at LF with a trailing CR removed; the preamble lines are skipped,
    then empty lines. Fields split at TAB; fields after the second are ignored.
    """
    lines = F.transform(F.split(content, "\n"), lambda x: F.regexp_replace(x, "\r\\z", ""))
    data = F.filter(lines, lambda x, i: (i >= preamble) & (x != ""))

    def parse(line: Column) -> Column:
        fields = F.split(line, "\t")
        return F.struct(
            parse_scan_code(F.try_element_at(fields, F.lit(1))).alias("scan_code"),
            parse_facings(F.try_element_at(fields, F.lit(2))).alias("facings"),
        )

    return F.transform(data, parse)


def distinct_exports(scan_files: DataFrame) -> DataFrame:
    """One row per scan_id; repeated deliveries are identical copies and count once."""
    return scan_files.dropDuplicates(["scan_id"])


def with_export_checks(exports: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Add ``lines`` (parsed data lines), line counts and ``valid`` to each export row."""
    return (
        exports
        .withColumn("lines", parsed_lines(F.col("content"), preamble))
        .withColumn("data_lines", F.size("lines").cast("bigint"))
        .withColumn("bad_codes", F.size(F.filter("lines", lambda x: x["scan_code"].isNull())).cast("bigint"))
        .withColumn("bad_counts", F.size(F.filter(
            "lines", lambda x: x["facings"].isNull() | (x["facings"] < 0))).cast("bigint"))
        .withColumn("valid", F.col("bad_counts") == 0)
    )


def latest_export_rank() -> Column:
    """1 for the export with the greatest exported_at (ties: greatest scan_id) per display."""
    w = Window.partitionBy(*DISPLAY).orderBy(F.col("exported_at").desc(), F.col("scan_id").desc())
    return F.row_number().over(w)


def explode_lines(exports: DataFrame) -> DataFrame:
    """One row per parsed data line, numbered by ``seq`` from 0 in file order."""
    return (
        exports
        .select("scan_id", "store_id", "display_id", F.posexplode("lines").alias("seq", "line"))
        .select(
            "scan_id", "store_id", "display_id",
            F.col("seq").cast("bigint").alias("seq"),
            F.col("line.scan_code").alias("scan_code"),
            F.col("line.facings").alias("facings"),
        )
    )


def parse_scan_files(scan_files: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Every distinct export parsed into ordered data lines (scan_id, seq) -> code, facings."""
    exports = with_export_checks(distinct_exports(scan_files), preamble)
    return explode_lines(exports).select("scan_id", "store_id", "display_id", "seq", "scan_code", "facings")


def scan_export_lines(exports: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Data lines of every export, older and invalid ones included, with the time of the export."""
    parsed = exports.select(*DISPLAY, "scan_id", "exported_at", F.posexplode(parsed_lines(F.col("content"), preamble)).alias("seq", "line"))
    return parsed.select(*DISPLAY, "scan_id", "exported_at", F.col("seq").cast("bigint").alias("seq"), "line.scan_code", "line.facings")


def scan_file_validation(scan_files: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Per distinct export: size, bad lines, deliveries, validity and currency."""
    deliveries = scan_files.groupBy("scan_id").agg(F.count(F.lit(1)).alias("deliveries"))
    exports = with_export_checks(distinct_exports(scan_files), preamble)
    checked = exports.withColumn("is_current", latest_export_rank() == 1)
    return checked.join(deliveries, "scan_id").select(
        "scan_id", "store_id", "display_id", "exported_at", "data_lines", "bad_codes",
        "bad_counts", "deliveries", "valid", "is_current",
    )


def select_exports(scan_files: DataFrame, as_of: Column | None = None,
                   preamble: int = PREAMBLE_LINES) -> DataFrame:
    """The export in effect for each display, with its parsed lines and validity.

    The export in effect is the latest by exported_at, then scan_id, among those
    made no later than ``as_of`` (all of them when ``as_of`` is None). Copies of
    one delivery are identical, so ranking all rows both removes repeated
    deliveries and picks the latest export in one shuffle by display.
    """
    files = scan_files if as_of is None else scan_files.filter(F.col("exported_at") <= as_of)
    current = files.withColumn("_rank", latest_export_rank()).filter(F.col("_rank") == 1).drop("_rank")
    return with_export_checks(current, preamble)


def ingest_scan_files(scan_files: DataFrame, as_of: Column | None = None,
                      preamble: int = PREAMBLE_LINES) -> tuple[DataFrame, DataFrame]:
    """Parsed data lines of each display's current valid export, and the quarantine.

    Returns (scans, quarantine). A current export with any NULL or negative
    facings count quarantines its display, which then yields no rows; older
    exports never stand in for it.
    """
    exports = select_exports(scan_files, as_of, preamble)
    scans = explode_lines(exports.filter("valid")).select(
        "store_id", "display_id", "scan_id", "seq", "scan_code", "facings")
    quarantine = exports.filter(~F.col("valid")).select(
        "store_id", "display_id", "scan_id", "exported_at", "data_lines", "bad_counts",
        F.lit("facings count missing or negative").alias("reason"),
    )
    return scans, quarantine


def expand_facings(scans: DataFrame, display: list[str] = DISPLAY) -> DataFrame:
    """Repeat each data line once per facing, numbered facing_no 1..n; 0 facings -> no row."""
    reps = F.when(F.col("facings") > 0, F.sequence(F.lit(1), F.col("facings")))
    return scans.select(*display, "seq", F.explode(reps).alias("facing_no"), "scan_code")


def scan_order() -> list[Column]:
    return [F.col("seq"), F.col("facing_no")]


def assign_shelves(expanded: DataFrame, markers=SHELF_MARKERS, display: list[str] = DISPLAY) -> DataFrame:
    """shelf = 1 + markers met so far in scan order, the row itself included."""
    w = (Window.partitionBy(*display).orderBy(*scan_order())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = expanded.withColumn("is_marker", is_marker("scan_code", markers))
    return marked.withColumn("shelf", (1 + F.sum(F.col("is_marker").cast("int")).over(w)).cast("int"))


def drop_markers(shelved: DataFrame, markers=SHELF_MARKERS) -> DataFrame:
    """Remove marker rows; NULL codes stay as unreadable products."""
    return shelved.filter(~is_marker("scan_code", markers)).drop("is_marker")


def assign_slots(products: DataFrame, display: list[str] = DISPLAY) -> DataFrame:
    """slot = left-to-right position from 1 on each shelf of a display."""
    w = Window.partitionBy(*display, "shelf").orderBy(*scan_order())
    return products.withColumn("slot", F.row_number().over(w).cast("int")).select(
        *display, "shelf", "slot", "seq", "facing_no", "scan_code")


def lay_out(scans: DataFrame, markers=SHELF_MARKERS, display: list[str] = DISPLAY) -> DataFrame:
    """Parsed scan lines -> one row per product facing with shelf and slot.

    ``display`` names the columns that tell layouts apart: those of a display, or of one
    of its exports as well.
    """
    shelved = assign_shelves(expand_facings(scans, display), markers, display)
    return assign_slots(drop_markers(shelved, markers), display)


def display_layout(scan_files: DataFrame, as_of: Column | None = None,
                   markers=SHELF_MARKERS, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Shelf and slot of every product facing of each display's current valid export."""
    scans, _ = ingest_scan_files(scan_files, as_of, preamble)
    return lay_out(scans, markers)


def exports_in_force(scan_files: DataFrame) -> DataFrame:
    """Every distinct export with the time from which (``in_force_from``, included) and until
    which (``in_force_to``, excluded) it describes its display; the last one has no end.

    An export holds until the display's next one by exported_at, then scan_id, valid or not.
    """
    in_order = Window.partitionBy(*DISPLAY).orderBy("exported_at", "scan_id")
    return distinct_exports(scan_files).withColumn("in_force_from", F.col("exported_at")).withColumn(
        "in_force_to", F.lead("exported_at").over(in_order))


def layouts_of_exports(exports: DataFrame, markers=SHELF_MARKERS, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Shelf and slot of every product facing of each valid export among ``exports``."""
    scans = explode_lines(with_export_checks(exports, preamble).filter("valid"))
    return lay_out(scans, markers, [*DISPLAY, "scan_id"])


def facings_in_last_two_exports(scan_files: DataFrame, markers=SHELF_MARKERS,
                                preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Per display exported at least twice: each code's facings in its two latest exports.

    Exports are ordered by exported_at, then scan_id; the latest is ``new``, the
    one before it ``old``, valid or not. Only data lines with a readable,
    non-marker code and a non-negative count are counted. Columns: store_id,
    display_id, scan_code, old_facings, new_facings (0 when absent) and
    reset_at, the time of the latest export.
    """
    exports = distinct_exports(scan_files)
    w = Window.partitionBy(*DISPLAY).orderBy(F.col("exported_at").desc(), F.col("scan_id").desc())
    whole = Window.partitionBy(*DISPLAY)
    ranked = (exports.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") <= 2)
              .withColumn("_exports", F.count(F.lit(1)).over(whole))
              .withColumn("reset_at", F.max("exported_at").over(whole))
              .filter(F.col("_exports") == 2)
              .withColumn("lines", parsed_lines(F.col("content"), preamble)))
    lines = ranked.select(*DISPLAY, "reset_at", "_rank", F.explode("lines").alias("line")).select(
        *DISPLAY, "reset_at", "_rank", F.col("line.scan_code").alias("scan_code"),
        F.col("line.facings").cast("bigint").alias("facings"))
    counted = lines.filter(
        F.col("scan_code").isNotNull() & ~is_marker("scan_code", markers)
        & F.col("facings").isNotNull() & (F.col("facings") >= 0))
    return counted.groupBy(*DISPLAY, "scan_code").agg(
        F.sum(F.when(F.col("_rank") == 2, F.col("facings")).otherwise(F.lit(0).cast("bigint"))).alias("old_facings"),
        F.sum(F.when(F.col("_rank") == 1, F.col("facings")).otherwise(F.lit(0).cast("bigint"))).alias("new_facings"),
        F.max("reset_at").alias("reset_at"),
    )


def facing_change(old: Column, new: Column) -> Column:
    """'added', 'removed', 'changed' or 'same' for a move from ``old`` to ``new`` facings."""
    return (F.when(old == new, "same").when(old == 0, "added")
            .when(new == 0, "removed").otherwise("changed"))


def layout_changes(scan_files: DataFrame, markers=SHELF_MARKERS,
                   preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Codes whose facings differ between each display's two latest exports."""
    per_code = facings_in_last_two_exports(scan_files, markers, preamble)
    return per_code.filter(F.col("old_facings") != F.col("new_facings")).select(
        *DISPLAY, "scan_code", "old_facings", "new_facings",
        facing_change(F.col("old_facings"), F.col("new_facings")).alias("change"))


def export_history_changes(scan_files: DataFrame, markers=SHELF_MARKERS,
                           preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Codes whose facings changed from each export of a display to the next.

    Exports of a display are ordered by exported_at, then scan_id. Each
    export's counted facings per code (readable non-marker codes, non-negative
    counts) are emitted twice: as ``new`` for the export itself and as ``old``
    for the export after it, so one aggregation per (export, code) pairs every
    export with its predecessor without joining exports. Columns: store_id,
    display_id, scan_id, exported_at, prev_scan_id, prev_exported_at,
    scan_code, old_facings, new_facings, change.
    """
    w = Window.partitionBy(*DISPLAY).orderBy("exported_at", "scan_id")
    exports = (distinct_exports(scan_files)
               .withColumn("prev_scan_id", F.lag("scan_id").over(w))
               .withColumn("prev_exported_at", F.lag("exported_at").over(w))
               .withColumn("next_scan_id", F.lead("scan_id").over(w))
               .withColumn("lines", parsed_lines(F.col("content"), preamble)))
    lines = exports.select(*DISPLAY, "scan_id", "next_scan_id", F.explode("lines").alias("line")).select(
        *DISPLAY, "scan_id", "next_scan_id", F.col("line.scan_code").alias("scan_code"),
        F.col("line.facings").cast("bigint").alias("facings"))
    counted = lines.filter(
        F.col("scan_code").isNotNull() & ~is_marker("scan_code", markers)
        & F.col("facings").isNotNull() & (F.col("facings") >= 0))
    per_code = counted.groupBy(*DISPLAY, "scan_id", "next_scan_id", "scan_code").agg(
        F.sum("facings").alias("facings"))
    roles = F.array(
        F.struct(F.col("scan_id").alias("export"), F.lit(0).cast("bigint").alias("old"),
                 F.col("facings").alias("new")),
        F.struct(F.col("next_scan_id").alias("export"), F.col("facings").alias("old"),
                 F.lit(0).cast("bigint").alias("new")),
    )
    emitted = per_code.select(*DISPLAY, "scan_code", F.explode(roles).alias("r")).filter(
        F.col("r.export").isNotNull())
    paired = emitted.groupBy(*DISPLAY, F.col("r.export").alias("scan_id"), "scan_code").agg(
        F.sum("r.old").alias("old_facings"), F.sum("r.new").alias("new_facings"))
    with_prev = paired.join(
        exports.filter(F.col("prev_scan_id").isNotNull())
        .select(*DISPLAY, "scan_id", "exported_at", "prev_scan_id", "prev_exported_at"),
        [*DISPLAY, "scan_id"])
    return with_prev.filter(F.col("old_facings") != F.col("new_facings")).select(
        *DISPLAY, "scan_id", "exported_at", "prev_scan_id", "prev_exported_at", "scan_code",
        "old_facings", "new_facings", facing_change(F.col("old_facings"), F.col("new_facings")).alias("change"))


def grid_extent(layout: DataFrame) -> DataFrame:
    """Per display: width (highest slot), height (highest shelf), facings and shelves."""
    return layout.groupBy(*DISPLAY).agg(
        F.max("slot").alias("width"),
        F.max("shelf").alias("height"),
        F.count(F.lit(1)).alias("facings"),
        F.countDistinct("shelf").alias("shelves"),
    )


def complete_grid(cells: DataFrame, fill: dict[str, Column] | None = None,
                  display: list[str] | None = None) -> DataFrame:
    """Pad each occupied shelf on the right with filler cells up to the display's width.

    ``cells`` has one row per facing with at least display, shelf and slot. Every
    other column keeps its value on facings and is NULL on fillers, unless
    ``fill`` gives an expression for it. ``display`` names the grid key (default
    store and display). Windows by display and shelf, no join: the last facing
    of a short shelf also emits the fillers to its right.
    """
    fill = fill or {}
    display = display or DISPLAY
    width = F.max("slot").over(Window.partitionBy(*display))
    shelf_len = F.max("slot").over(Window.partitionBy(*display, "shelf"))
    framed = cells.withColumn("_w", width).withColumn("_n", shelf_len)
    keys = [*display, "shelf"]
    others = [c for c in cells.columns if c not in (*keys, "slot")]
    schema = dict(framed.dtypes)

    def filler(s: Column) -> Column:
        vals = [F.lit(True).alias("is_filler"), s.alias("slot")]
        for c in others:
            vals.append((fill[c] if c in fill else F.lit(None)).cast(schema[c]).alias(c))
        return F.struct(*vals)

    own = F.struct(F.lit(False).alias("is_filler"), F.col("slot").alias("slot"),
                   *[F.col(c).alias(c) for c in others])
    last_of_short_shelf = (F.col("slot") == F.col("_n")) & (F.col("_n") < F.col("_w"))
    cells_arr = F.when(
        last_of_short_shelf,
        F.concat(F.array(own), F.transform(F.sequence(F.col("_n") + 1, F.col("_w")), filler)),
    ).otherwise(F.array(own))
    return framed.select(*keys, F.inline(cells_arr)).select(*keys, "slot", "is_filler", *others)

"""Coloured cells -> one HTML heat-map document per display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.constants import FILLER_RGB
from shelfheat.functions.html import escape_html, units_text
from shelfheat.operators.layout import DISPLAY
from shelfheat.sources.storage import write_snapshot

DEFAULT_LINK_BASE = "https://backoffice.example/item#pk="

# A sheet of paper-like tiles; each tile is one facing. Tiles share the shelf's width.
_STYLE = (
    ":root { --tile: 7.5rem; font: 400 0.7rem/1.3 system-ui, sans-serif; color: #222 } "
    "header { padding: 1rem 1.5rem; border-bottom: 2px solid #222 } "
    "h1 { margin: 0; font-size: 1.4rem } "
    "header p { margin: 0.3rem 0 0; font-size: 0.95rem } "
    "section { display: grid; gap: 3px; padding: 1.5rem; overflow-x: auto } "
    "section > span { min-height: 5rem; border-radius: 4px } "
    "section a { display: block; padding: 4px; color: inherit; text-decoration: none; overflow-wrap: anywhere }"
)


def cell_html(link_base: str = DEFAULT_LINK_BASE) -> Column:
    """One span per cell: coloured, linked to the item, with labels and units."""
    filler = F.lit('<span style="background-color:rgba({},{},{})"></span>'.format(*FILLER_RGB))
    product = F.concat(
        F.lit('<span style="background-color:rgba('),
        F.col("red").cast("string"), F.lit(","), F.col("green").cast("string"), F.lit(","),
        F.col("blue").cast("string"), F.lit(')"><a href="'), F.lit(link_base),
        F.col("item_pk").cast("string"), F.lit("%257C"), F.col("item_cpk").cast("string"),
        F.lit('"><center>'), escape_html(F.col("brand")), F.lit("<br>"), escape_html(F.col("name")),
        F.lit("<br> "), escape_html(F.col("size")), F.lit("<br>"), units_text(F.col("units")),
        F.lit("</a></center></span>"),
    )
    return F.when(F.col("is_filler"), filler).otherwise(product)


def format_cells(cells: DataFrame, link_base: str = DEFAULT_LINK_BASE) -> DataFrame:
    """Add ``cell_html`` to every cell."""
    return cells.select(*DISPLAY, "shelf", "slot", cell_html(link_base).alias("cell_html"))


def page(title: Column, display: Column, first_day: Column, last_day: Column, width: Column, body: Column) -> Column:
    """A complete HTML document: store, display and dates above the display's cells, shelf by shelf."""
    heading = F.concat(escape_html(title), F.lit(" · "), escape_html(display))
    dates = F.concat(F.date_format(first_day, "yyyy-MM-dd"), F.lit(" to "), F.date_format(last_day, "yyyy-MM-dd"))
    return F.concat(
        F.lit('<!DOCTYPE html><html lang="en"><meta charset="utf-8"><title>'), heading,
        F.lit("</title><style>" + _STYLE + "</style><header><h1>"), heading,
        F.lit("</h1><p>Units sold from "), dates,
        F.lit('</p></header><section style="grid-template-columns: repeat('), width.cast("string"),
        F.lit(', var(--tile))">'), body, F.lit("</section></html>"),
    )


def gathered(cell_markup: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Per report, its width and its cells' markup in row-major order, and ``more`` aggregates of its cells.

    A display holds at most one export file's worth of cells.
    """
    return cell_markup.groupBy(*keys).agg(
        F.max("slot").cast("int").alias("width"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("shelf", "slot", "cell_html"))), lambda c: c["cell_html"]), "").alias("body"),
        *more,
    )


def assemble_reports(cell_markup: DataFrame, stores: DataFrame, period_start: Column,
                     period_end: Column) -> DataFrame:
    """One HTML document per display, under the store title and the period's first and last dates."""
    titled = gathered(cell_markup, list(DISPLAY)).join(stores.select("store_id", "title"), "store_id", "left")
    title = F.rtrim(F.coalesce("title", F.lit("")))
    html = page(title, F.col("display_id"), period_start, period_end, F.col("width"), F.col("body"))
    return titled.select(*DISPLAY, html.alias("html"))


def request_reports(cells: DataFrame, requests: DataFrame, stores: DataFrame,
                    link_base: str = DEFAULT_LINK_BASE) -> DataFrame:
    """One report per request and display, with the request's own dates.

    ``cells`` are heat-map cells with ``request_id``; ``requests`` have their resolved periods.
    """
    keys = ["request_id", *DISPLAY]
    markup = cells.select(*keys, "shelf", "slot", "is_filler", cell_html(link_base).alias("cell_html"))
    products = F.count_if(~F.col("is_filler")).alias("products")
    periods = requests.select("request_id", F.to_date("period_start").alias("period_from"),
                              F.to_date("period_end").alias("period_to"))
    titled = (gathered(markup, keys, products).join(periods, "request_id")
              .join(stores.select("store_id", "title"), "store_id", "left")
              .withColumn("title", F.coalesce("title", F.lit(""))))
    html = page(F.col("title"), F.col("display_id"), F.col("period_from"), F.col("period_to"), F.col("width"), F.col("body"))
    return titled.select(*keys, "title", "period_from", "period_to", "width", "products", html.alias("html"))


def write_reports(reports: DataFrame, root: str) -> str:
    """Write one text document per display under ``store_id=/display=`` folders; returns the snapshot's path.

    A display's folder has the hexadecimal digits of its name's UTF-8 bytes, so that names may be empty, hold
    slashes or differ only in case. Each call writes a new snapshot of the report folder (see
    ``sources.storage``); readers take the newest, so earlier output is replaced
    without deleting anything. Executors write the documents in parallel.
    """
    filed = reports.select("store_id", F.hex("display_id").alias("display"), "html")
    return write_snapshot(filed.repartition("store_id", "display"), root, fmt="text", partition_by=["store_id", "display"])


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """store_id, display_id and html of the reports in a written snapshot."""
    written = spark.read.schema("value STRING, store_id BIGINT, display STRING").text(path)
    # Spark reads the folder of an empty name as NULL.
    name = F.coalesce(F.unhex("display").cast("string"), F.lit(""))
    return written.select("store_id", name.alias("display_id"), F.col("value").alias("html"))

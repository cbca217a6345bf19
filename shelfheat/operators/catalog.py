"""Chain catalog and product identification.

The catalog spans all stores: a scanned code is looked up among every store's
item master rows, first by numeric primary code, then by the first digit run of
the item's alternate codes. Identity is integer equality; a substring hit never
identifies a product.

Lookups first reduce the catalog to one row per code with a ``min`` over an
ordering struct (a hash aggregate with map-side partial aggregation, no sort),
then left-join the facings to it. Join strategy is left to the planner and
adaptive execution, which broadcasts the per-code table only when its measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfheat.constants import UNMATCHED_SENTINEL
from shelfheat.functions.codes import code_text, normalize_alt_code, normalize_primary_code
from shelfheat.operators.components import connected_components

ITEM_KEY = ["item_pk", "item_cpk"]
LABELS = ["brand", "name", "size"]
CATALOG_COLUMNS = ["item_pk", "item_cpk", "primary_code", "brand", "name", "size", "alt_code"]
FACING_KEY = ["store_id", "display_id", "shelf", "slot"]


def join_alt_codes(item_master: DataFrame, alt_codes: DataFrame) -> DataFrame:
    """Item master rows left-joined to their alternate codes on both key parts."""
    return item_master.join(alt_codes, ITEM_KEY, "left").select(
        "store_id", *ITEM_KEY, "primary_code", *LABELS, "alt_code")


def distinct_catalog(item_master: DataFrame, alt_codes: DataFrame) -> DataFrame:
    """One chain-wide row per distinct (key, primary code, labels, alternate code).

    Equal to ``join_alt_codes(...).drop('store_id').distinct()``, but the store
    copies are collapsed before the join, so the join sees catalog-sized inputs
    however many stores list each item.
    """
    items = item_master.select(*ITEM_KEY, "primary_code", *LABELS).distinct()
    alts = alt_codes.select(*ITEM_KEY, "alt_code").distinct()
    return items.join(alts, ITEM_KEY, "left").select(*CATALOG_COLUMNS)


def build_catalog(item_master: DataFrame, alt_codes: DataFrame) -> DataFrame:
    """distinct_catalog with numeric lookup keys primary_key and alt_key."""
    return distinct_catalog(item_master, alt_codes).select(
        *CATALOG_COLUMNS,
        normalize_primary_code("primary_code").alias("primary_key"),
        normalize_alt_code("alt_code").alias("alt_key"),
    )


def candidate_order(prefix: str = "") -> Column:
    """Ordering struct: item_pk, item_cpk, brand, name, size ascending, NULLs last."""
    parts = []
    for c in [*ITEM_KEY, *LABELS]:
        col = F.col(prefix + c)
        parts += [col.isNull().alias(f"{c}_null"), col.alias(c)]
    return F.struct(*parts)


def first_candidate_per_code(catalog: DataFrame, code_col: str) -> DataFrame:
    """One row per non-NULL code: the first candidate item by the tie rule."""
    best = (catalog.filter(F.col(code_col).isNotNull())
            .groupBy(F.col(code_col).alias("code"))
            .agg(F.min(candidate_order()).alias("best")))
    return best.select("code", *[F.col(f"best.{c}").alias(c) for c in [*ITEM_KEY, *LABELS]])


def _lookup(facings: DataFrame, catalog: DataFrame, code_col: str, prefix: str) -> DataFrame:
    best = first_candidate_per_code(catalog, code_col)
    renamed = best.select(F.col("code").alias(f"_{prefix}code"),
                          *[F.col(c).alias(prefix + c) for c in [*ITEM_KEY, *LABELS]])
    return facings.join(renamed, facings["scan_code"] == renamed[f"_{prefix}code"], "left").drop(f"_{prefix}code")


def lookup_primary(facings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add p_item_pk, p_item_cpk, p_brand, p_name, p_size from the primary-code match."""
    return _lookup(facings, catalog, "primary_key", "p_")


def lookup_alternate(facings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a_item_pk, a_item_cpk, a_brand, a_name, a_size from the alternate-code match."""
    return _lookup(facings, catalog, "alt_key", "a_")


def coalesce_identity(looked_up: DataFrame) -> DataFrame:
    """Primary match first, alternate second, column by column; records match_kind."""
    out = looked_up
    for c in [*ITEM_KEY, *LABELS]:
        out = out.withColumn(c, F.coalesce(F.col("p_" + c), F.col("a_" + c)))
    out = out.withColumn(
        "match_kind",
        F.when(F.col("p_item_pk").isNotNull(), "primary")
        .when(F.col("a_item_pk").isNotNull(), "alternate")
        .otherwise("none"),
    )
    return out.drop(*["p_" + c for c in [*ITEM_KEY, *LABELS]], *["a_" + c for c in [*ITEM_KEY, *LABELS]])


def default_unmatched(identified: DataFrame, sentinel: int = UNMATCHED_SENTINEL) -> DataFrame:
    """Unknown products get item key (sentinel, sentinel) and keep their slot."""
    none = F.col("match_kind") == "none"
    return (identified
            .withColumn("item_pk", F.when(none, F.lit(sentinel).cast("bigint")).otherwise(F.col("item_pk")))
            .withColumn("item_cpk", F.when(none, F.lit(sentinel).cast("bigint")).otherwise(F.col("item_cpk"))))


def facing_identity(layout: DataFrame, catalog: DataFrame, sentinel: int = UNMATCHED_SENTINEL,
                    facing_key: list[str] = FACING_KEY) -> DataFrame:
    """Every facing with the item it shows (primary, else alternate, else unknown)."""
    looked = lookup_alternate(lookup_primary(layout, catalog), catalog)
    ident = default_unmatched(coalesce_identity(looked), sentinel)
    return ident.select(*facing_key, "scan_code", *ITEM_KEY, "match_kind", *LABELS)


def identified(facings: DataFrame) -> DataFrame:
    """Facings whose product was found in the catalog."""
    return facings.filter(F.col("match_kind") != "none")


def search_catalog(catalog: DataFrame, codes: DataFrame, max_digits: int = 19) -> DataFrame:
    """Catalog rows whose primary or alternate code text contains any scanned code.

    ``codes`` has a BIGINT column ``scan_code``. Written as an equi-join rather
    than a nested loop: each distinct catalog text is expanded into its digit
    substrings that could be the decimal text of a code (no leading zero unless
    it is ``'0'``, at most ``max_digits`` long), which are joined to the distinct
    code texts. Only then do the matching texts meet the catalog's rows.
    """
    code_texts = (codes.filter(F.col("scan_code").isNotNull())
                  .select(code_text("scan_code").alias("needle")).distinct())
    texts = catalog.select(F.explode(F.array("primary_code", "alt_code")).alias("text")).filter("text IS NOT NULL").distinct()
    runs = texts.select("text", F.explode(F.regexp_extract_all("text", F.lit("([0-9]+)"), 1)).alias("_run"))
    starts = runs.select("text", "_run", F.explode(F.sequence(F.lit(1), F.length("_run"))).alias("_start"))
    subs = starts.select(
        "text",
        F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.lit(max_digits), F.length("_run") - F.col("_start") + 1)),
            lambda n: F.substring(F.col("_run"), F.col("_start"), n),
        )).alias("needle"),
    ).filter(~F.col("needle").startswith("0") | (F.col("needle") == "0"))
    hits = subs.join(code_texts, "needle", "left_semi").select("text").distinct()
    found = catalog
    for column in ("primary_code", "alt_code"):
        found = found.join(hits.select(F.col("text").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
    return found.filter("_primary_code IS NOT NULL OR _alt_code IS NOT NULL").select(*CATALOG_COLUMNS).distinct()


def catalog_code_conflicts(catalog: DataFrame) -> DataFrame:
    """Lookup codes held by two or more distinct items, with the item the tie rule picks."""
    held = (catalog.select(F.col("primary_key").alias("code"), *ITEM_KEY, F.lit(True).alias("as_p"))
            .unionByName(catalog.select(F.col("alt_key").alias("code"), *ITEM_KEY, F.lit(False).alias("as_p")))
            .filter(F.col("code").isNotNull()))
    per_item = held.groupBy("code", *ITEM_KEY).agg(
        F.max(F.col("as_p").cast("int")).alias("p"), F.max((~F.col("as_p")).cast("int")).alias("a"))
    per_code = per_item.groupBy("code").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("p").cast("bigint").alias("as_primary"),
        F.sum("a").cast("bigint").alias("as_alternate"),
    ).filter(F.col("items") >= 2)
    p = first_candidate_per_code(catalog, "primary_key").select(
        "code", F.col("item_pk").alias("p_pk"), F.col("item_cpk").alias("p_cpk"))
    a = first_candidate_per_code(catalog, "alt_key").select(
        "code", F.col("item_pk").alias("a_pk"), F.col("item_cpk").alias("a_cpk"))
    return (per_code.join(p, "code", "left").join(a, "code", "left").select(
        "code", "items", "as_primary", "as_alternate",
        F.coalesce("p_pk", "a_pk").alias("chosen_pk"),
        F.coalesce(F.when(F.col("p_pk").isNotNull(), F.col("p_cpk")), F.col("a_cpk")).alias("chosen_cpk"),
    ))


def invalid_catalog_codes(item_master: DataFrame) -> DataFrame:
    """Primary codes that cannot be read as a number, why, and how many stores list them."""
    trimmed = F.trim(F.col("primary_code"))
    bad = item_master.filter(normalize_primary_code("primary_code").isNull())
    return bad.groupBy(*ITEM_KEY, "primary_code").agg(
        F.countDistinct("store_id").alias("stores")
    ).select(
        *ITEM_KEY, "primary_code",
        F.when(F.col("primary_code").isNull(), "missing")
        .when(~trimmed.rlike(r"^[0-9]+\z"), "not_digits")
        .otherwise("overflow").alias("reason"),
        "stores",
    )


def code_conflict_groups(catalog: DataFrame) -> DataFrame:
    """Connected components of items linked by sharing any lookup code.

    Every item of a code is linked to the code's smallest item, so a code of many
    items adds one link per item. A group is named by its smallest item.
    """
    item = F.struct(F.col("item_pk"), F.col("item_cpk"))
    held = (catalog.select(F.col("primary_key").alias("code"), item.alias("item"))
            .unionByName(catalog.select(F.col("alt_key").alias("code"), item.alias("item")))
            .filter(F.col("code").isNotNull()).distinct())
    smallest = held.groupBy("code").agg(F.min("item").alias("smallest"))
    labels = connected_components(held.join(smallest, "code"), "item", "smallest")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node.item_pk").alias("item_pk"), F.col("node.item_cpk").alias("item_cpk"),
        F.col("component.item_pk").alias("group_pk"), F.col("component.item_cpk").alias("group_cpk"),
        "group_size",
    )

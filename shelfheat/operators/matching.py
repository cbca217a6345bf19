"""Near matches: codes that differ by one slip of the hand, and items whose labels say the same.

Both are exact joins without comparing all pairs: only rows that share an index entry, which every
true match does, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_KEY = ["item_pk", "item_cpk"]
SIMILARITY_PERCENT = 80


def with_one_digit_less(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(
        F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def one_slip_apart(a: Column, b: Column) -> Column:
    """One character replaced, missing or extra, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda at: b == F.concat(
        F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a))))
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & swapped)


def meant_codes(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (code, meant_code) that are one slip apart, written without leading zeros.

    Any two such codes become equal when at most one digit is left out of each, so they share an entry
    of the index of shortened codes.
    """
    def indexed(codes: DataFrame, column: str, text: str) -> DataFrame:
        texts = codes.select(column).distinct().withColumn(text, F.col(column).cast("string"))
        return texts.withColumn("entry", F.explode(with_one_digit_less(F.col(text))))

    pairs = indexed(unknown, "code", "_a").join(indexed(known, "meant_code", "_b"), "entry")
    return pairs.filter(one_slip_apart(F.col("_a"), F.col("_b"))).select("code", "meant_code").distinct()


def item_words(item_master: DataFrame) -> DataFrame:
    """Each item's distinct words over all its labels: runs of letters or of digits, lower-cased."""
    text = F.lower(F.concat_ws(" ", "brand", "name", "size"))
    texts = item_master.select(*ITEM_KEY, text.alias("text")).distinct()
    return texts.select(*ITEM_KEY, F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+|[0-9]+"), F.lit(0))).alias("word")).distinct()


def similar_items(words: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Pairs of items that have at least ``percent`` of their words in common.

    ``words`` has one row per item and distinct word. Each item lists its words from the chain's rarest to
    its most common. Two similar items must share one of the first few, so only those are
    indexed, and a pair is compared once, at the first of them it shares.
    """
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    items = words.join(uses, "word").groupBy(*ITEM_KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("uses", "word"))), lambda entry: entry["word"]).alias("words"))
    n = F.size("words")
    # Items that share fewer than this many words can't be similar; one of them lies among the first.
    needed = F.ceil(n * percent / F.lit(100)).cast("int")
    items = items.withColumn("n", n).withColumn("first", F.slice("words", F.lit(1), n - needed + 1))
    item = F.struct(*ITEM_KEY).alias("item")
    a, b = (items.select(item, "words", "n", "first", F.explode("first").alias("word")).select(
        "word", *(F.col(name).alias(f"{side}_{name}") for name in ("item", "words", "n", "first"))) for side in "ab")
    near = a.join(b, "word").filter(
        (F.col("a_item") < F.col("b_item")) & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        & (F.get(F.array_intersect("a_first", "b_first"), F.lit(0)) == F.col("word")))
    common = F.size(F.array_intersect("a_words", "b_words"))
    shared = near.withColumn("common", common).withColumn("either", F.col("a_n") + F.col("b_n") - F.col("common"))
    return shared.filter(100 * F.col("common") >= percent * F.col("either")).select(
        *(F.col(f"{side}_item.item_{part}").alias(f"{side}_{part}") for side in "ab" for part in ("pk", "cpk")),
        (F.col("common") / F.col("either")).alias("similarity"))

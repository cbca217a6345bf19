r"""Licence notices in documents, in DataFrame operations only.

Every notice below has a key phrase that must stand in a text word for word. The index lists each phrase
under its rarest words, those in the fewest documents of the table, with their positions in the phrase.
A text's words are looked up in it once, whatever the number of notices. Where all rare words of a
phrase point to the same start, the whole phrase is compared there.

Words are runs of letters and digits, `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+` with A-Z lower-cased, so comment signs,
line ends and punctuation don't matter. A null or empty text has no words. Repeated rows give repeated
results, rows with a null doc_id too. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """`key` is the part of `words` that must be there; `general` notices name a licence without its version."""

    label: str
    words: str
    key: str
    general: bool = False


# Customary notices of common licences and the phrases that tell them apart.
NOTICES = (
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license", True),
    Notice("apache", "licensed under the apache license", "apache license", True),
    Notice("cc-by", "licensed under cc by", "cc by", True),
    Notice("mit", "released under the mit license", "mit license", True),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc-attribution", "licensed under a creative commons attribution license", "creative commons attribution"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "free of charge to any person obtaining a copy"),
    Notice("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "for any purpose with or without fee"),
    Notice("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "unencumbered software released into the public domain"),
)
RARE_WORDS = 2
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, lower-cased."""
    # Of all other signs only the Kelvin sign has its lower case in ASCII; a letter of no notice takes its place.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def document_frequencies(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many rows of `texts` (column words) each of these words occurs."""
    found = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, words)))).alias("word")).groupBy("word").count()
    # One row per word of the notices at most.
    return dict.fromkeys(words, 0) | {row["word"]: row["count"] for row in found.collect()}


def rarest_places(key: list[str], frequency: dict[str, int], n: int = RARE_WORDS) -> list[int]:
    """Places of the phrase's `n` words with the highest inverse document frequency."""
    return sorted(range(len(key)), key=lambda place: (frequency[key[place]], place))[:n]


def _found(notice: Notice, rare: list[int]) -> Column:
    """Every place where the notice's key phrase stands: label, general, start, length and share of the notice."""
    words, spots, key = F.col("words"), F.col("spots"), notice.key.split()

    def pointed(place: int) -> Column:
        """Starts of the phrase by the spots of one of its words."""
        same = F.filter(spots, lambda spot: (spot["word"] == key[place]) & (spot["at"] >= place))
        return F.transform(same, lambda spot: spot["at"] - place)

    def share(start: Column) -> Column:
        customary, before = notice.words.split(), notice.words[: notice.words.index(notice.key)].count(" ")
        around = F.transform(F.array(*map(F.lit, customary)), lambda word, at: F.get(words, start - before + at) == word)
        return F.size(F.filter(around, lambda same: same)) / F.lit(float(len(customary)))

    starts = reduce(F.array_intersect, map(pointed, rare))
    whole = F.filter(starts, lambda start: F.slice(words, start + 1, len(key)) == F.array(*map(F.lit, key)))
    return F.transform(whole, lambda start: F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.general).alias("general"), start.alias("start"),
        F.lit(len(key)).alias("length"), share(start).alias("share")))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Per row of `docs`: doc_id, n_words and notices, an array of all places where a key phrase stands.

    An entry has the notice's label, whether it is general, the place of the phrase's first word (from 0), the
    phrase's length in words, and the share of the customary notice's words that stand around it.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    frequency = document_frequencies(texts, sorted({word for notice in notices for word in notice.key.split()}))
    rare = {notice: rarest_places(notice.key.split(), frequency) for notice in notices}
    indexed = sorted({notice.key.split()[place] for notice, places in rare.items() for place in places})
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda place: F.get(F.col("words"), place).isin(indexed))
    spots = F.when(F.size("words") > 0, F.transform(at, lambda place: F.struct(place.alias("at"), F.get(F.col("words"), place).alias("word"))))
    looked_up = texts.withColumn("spots", spots)
    found = F.when(F.size("spots") > 0, F.concat(*(_found(notice, places) for notice, places in rare.items())))
    return looked_up.select("doc_id", F.size("words").alias("n_words"), found.alias("notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices: how many, where, their labels, and how complete the best one is."""
    found = find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    general = F.filter(F.coalesce("notices", F.array()), lambda notice: notice["general"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")

    return found.withColumn("general", general).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("general").cast("long").alias("n_base"),
        F.array_min("general.start").cast("long").alias("first_word"),
        F.array_max("general.start").cast("long").alias("last_word"),
        labels(F.col("general")).alias("base_labels"),
        F.coalesce(labels(F.col("notices")), F.lit("")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"),
    )

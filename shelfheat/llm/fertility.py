"""Quality rules from tokenizer fertility.

A public vocabulary splits ordinary text of a language into pieces of a typical length. Text
that it splits much finer or coarser, that falls back to bytes, or whose pieces are unusually
repetitive is rejected. What is usual is measured over the distinct texts of the same language
(of the same script where the language is missing) and of about the same length: the band
is the middle half, widened by `BAND_WIDTH` times its own width on either side.

Where fewer than `LEAST_TEXTS` texts are that close, a few documents would set their own band.
It then comes from neighbouring lengths, from the whole language, or from the script in the same
order. Only a script that is rare as a whole is judged by the few texts it has.

Words are split at ASCII white space. A null or empty text has no words and fails the base
rules. However often a text is repeated, it counts once in a band.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, stored
from shelfheat.llm.encoding import IDS, RememberedWords, tokenizer_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
BAND_WIDTH = 2.0
LEAST_TEXTS = 50
# How many doublings of length a band may reach to either side, nearest first; None is any length.
REACHES = (0, 1, 2, None)
# A group's measures are summed up by so many evenly spaced quantiles, which can be put together.
QUANTILES = 100
# The middle half is taken as at least this wide: small groups and short texts vary by chance.
LEAST_SPREAD = {"chars_per_token": 0.05, "byte_share": 0.02, "entropy": 0.15}

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACE = " \t\n\x0b\f\r"
# First letters of scripts' main Unicode ranges; a document's script is that of most letters.
_SCRIPTS = ((0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x590, "hebrew"), (0x600, "arabic"), (0x900, "indic"), (0x3040, "east asian"))


class WordPieces:
    """Ids of a SentencePiece vocabulary, word by word."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([model.is_byte(k) for k in range(model.get_piece_size())])
        self._words = RememberedWords(lambda word: np.array(model.encode(word.decode()), IDS).tobytes())

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(self._words.joined(words), IDS)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for place, found in enumerate(windows):
        if counts[found] > 1:
            total += place + window - max(place, covered)
            covered = place + window
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str:
    letters = Counter(text)
    found: Counter = Counter()
    for letter, n in letters.items():
        if letter.isalpha():
            found[[name for first, name in _SCRIPTS if ord(letter) >= first][-1]] += n
    return found.most_common(1)[0][0] if found else "none"


def measures(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Base counts and tokenizer measures of every document."""
    names = [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "language", "n_tokens", "chars_per_token", "byte_share", "entropy", "text_hash", "language_group", "script_group",
    ]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = WordPieces(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text, lang, text_hash in zip(*(batch[name] for name in ("doc_id", "text", "lang", "text_hash"))):
                text = text or ""
                script = script_of(text)
                words = text.encode().split()
                chars = len(text) - sum(map(text.count, _SPACE))
                ids = pieces.ids(words)
                shares = np.unique_counts(ids).counts / max(1, len(ids))
                rows.append((
                    doc_id, len(words), chars, len(_SYMBOLS.findall(text)), repeated_lines(text), repeated_words(words),
                    lang or script, len(ids), chars / max(1, len(ids)),
                    float(pieces.is_byte[ids].mean()) if len(ids) else 0.0, float(-(shares * np.log2(shares)).sum()),
                    text_hash, f"language {lang}" if lang else f"script {script}", f"script {script}",
                ))
            yield pd.DataFrame(rows, columns=names)

    return in_small_batches(docs).select("doc_id", "text", "lang", F.xxhash64("text").alias("text_hash")).mapInPandas(
        measure,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "language string, n_tokens long, chars_per_token double, byte_share double, entropy double, "
        "text_hash long, language_group string, script_group string",
    )


def _outside(name: str) -> Column:
    low, high = F.col("quartiles")[name][0], F.col("quartiles")[name][1]
    slack = F.greatest(high - low, F.lit(LEAST_SPREAD[name])) * BAND_WIDTH
    above = F.col(name) > high + slack
    # Few bytes are never a fault.
    return above if name == "byte_share" else above | (F.col(name) < low - slack)


def _places(group: str, reach: int | None, sizes: list[Column]) -> list[Column]:
    """Where the bands of a group lie that reach so far from each of the sizes."""
    far = F.lit(-1 if reach is None else reach)
    return [F.struct(F.col(group).alias("group"), far.alias("reach"), size.cast("long").alias("size")) for size in sizes]


def usual_bands(found: DataFrame) -> DataFrame:
    """Quartiles of every measure for each language group, script group and size that documents have."""
    texts = found.groupBy("text_hash", "script_group", "size", *LEAST_SPREAD).agg(F.collect_set("language_group").alias("groups"))
    groups = F.explode(F.array_union("groups", F.array("script_group"))).alias("group")
    points = [(k + 0.5) / QUANTILES for k in range(QUANTILES)]
    cells = texts.select(groups, "size", *LEAST_SPREAD).groupBy("group", "size").agg(
        F.count("*").alias("n"), *(F.percentile_approx(name, points, 1000).alias(name) for name in LEAST_SPREAD)
    )

    near = [
        place
        for reach in REACHES
        for place in _places("group", reach, [F.lit(0)] if reach is None else [F.col("size") + k for k in range(-reach, reach + 1)])
    ]
    spread = cells.select("n", F.explode(F.array(*near)).alias("place"), F.arrays_zip(*LEAST_SPREAD).alias("points"))
    spread = spread.select("n", "place", F.explode("points").alias("point"))
    quartiles = F.struct(*(F.percentile(F.col("point")[name], [0.25, 0.75], F.col("n")).alias(name) for name in LEAST_SPREAD))
    bands = spread.groupBy("place").agg((F.sum("n") / QUANTILES).alias("n"), quartiles.alias("quartiles"))

    keys = ["language_group", "script_group", "size"]
    choices = [
        place
        for group in ("language_group", "script_group")
        for reach in REACHES
        for place in _places(group, reach, [F.lit(0) if reach is None else F.col("size")])
    ]
    asked = found.select(*keys).distinct().select(*keys, F.posexplode(F.array(*choices)).alias("choice", "place"))
    # The first choice with enough texts, else the last one, which has the most.
    order = F.when(F.col("n") >= LEAST_TEXTS, F.col("choice")).otherwise(2 * len(choices) - F.col("choice"))
    return asked.join(bands, "place").groupBy(*keys).agg(F.min_by("quartiles", order).alias("quartiles"))


def judge(docs: DataFrame, vocabulary: str) -> DataFrame:
    """All measures of every document, with `base_failed` and `kept`."""
    found = stored(measures(docs, vocabulary), "fertility").withColumn("size", F.floor(F.log2(F.col("n_tokens") + 1)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = ~(_outside("chars_per_token") | _outside("byte_share") | _outside("entropy"))
    # Most documents can share a language and a size, so each group meets its band in many parts.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = found.withColumn("part", F.pmod(F.hash("doc_id", "entropy"), F.lit(parts)))
    bands = usual_bands(found).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    judged = found.join(bands, ["language_group", "script_group", "size", "part"]).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & usual).drop(
        "size", "part", "quartiles", "text_hash", "language_group", "script_group"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, tokenizer measures and the verdict on every document."""
    found = judge(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "language", "chars_per_token", "byte_share", "entropy")

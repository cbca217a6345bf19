"""Toxicity: a support vector machine on a gapped subsequence kernel, with Nyström landmarks.

Two words are alike when they share subsequences of three characters, each weighted down by
every character that its occurrence skips. Inserted characters ("id-iot", "i.d.i.o.t") and
new endings therefore cost little. Letters spaced out one by one are joined to a word first.

The labelled documents' sentences give the training words: a word's label is how often
sentences holding it come from toxic documents. The kernel is compared with a few hundred
landmark words only (Nyström), and the trained machine folds into one weight per
subsequence, so scoring a word takes one pass over its characters. A document's score is a
logistic curve over its worst word, fitted on the same labelled documents.

A null or empty text has no words and the lowest score. Repeated documents are scored each
time. Without toxic or without clean labels, every score is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfheat.llm.columns import in_small_batches, unused_name

# Labelled documents used for fitting, about; chosen by hash, so alike at every run.
TRAINING_DOCUMENTS = 4000
# Distinct words used for fitting, about.
TRAINING_WORDS = 30_000
LANDMARKS = 256
ROUNDS = 3
THRESHOLD = 0.7

_SPAN = 6
_DECAY = 0.6
_CLASSES = 32
_SPACED = re.compile(rb" [a-z](?: [a-z]){3,}(?= )")
_STEPS = [(a, b) for a in range(1, _SPAN - 1) for b in range(a + 1, _SPAN)]


# Digits and signs that stand in for letters.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ013457!@$\t\n\x0b\f\r", b"abcdefghijklmnopqrstuvwxyzoieastias     ")
_DROPPED = bytes(b for b in range(128) if not (chr(b).isalpha() or chr(b) in "013457!@$ \t\n\x0b\f\r"))
_START = 1
# Margin of a text without words, below that of any word.
_NO_WORDS = -2.0
_TOGETHER = 200
_KNOWN_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation, with spaced letters joined."""
    plain = b" " + (text or "").encode().translate(_LETTERS, _DROPPED) + b" "
    return _SPACED.sub(lambda found: b" " + found[0].replace(b" ", b""), plain).split()


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word number and class of every character: 1 starts a word, 2 to 27 are letters, 28 to 31
    are others, by their last bytes. A letter repeated in a row counts once."""
    raw = np.frombuffer(b"".join(b"\x01" + word for word in words), np.uint8).astype(np.int64)
    owner = np.cumsum(raw == _START) - 1
    code = np.where(raw == _START, _START, np.where(raw < 128, raw - ord("a") + 2, 28 + raw % 4))
    kept = raw < 0xC0
    owner, code = owner[kept], code[kept]
    fresh = (np.diff(code, prepend=0) != 0) | (code == _START)
    return owner[fresh], code[fresh]


def _subsequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word number, subsequence number, weight) of all gapped triples in the words."""
    owner, code = _codes(words)
    for a, b in _STEPS:
        same = np.flatnonzero(owner[b:] == owner[: len(owner) - b])
        number = (code[same] * _CLASSES + code[same + a]) * _CLASSES + code[same + b]
        yield owner[same], number, _DECAY ** (b - 2)


def _norms(words: list[bytes]) -> np.ndarray:
    total = np.full(len(words), 1e-9)
    for owner, _, weight in _subsequences(words):
        total += weight**2 * np.bincount(owner, minlength=len(words))
    return np.sqrt(total)


def word_scores(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The machine's margin of each word, without its constant."""
    total, norm = np.zeros(len(words)), np.full(len(words), 1e-9)
    for owner, number, weight in _subsequences(words):
        total += weight * np.bincount(owner, weights[number], len(words))
        norm += weight**2 * np.bincount(owner, minlength=len(words))
    return total / np.sqrt(norm)


def _dense(words: list[bytes]) -> np.ndarray:
    """Weights of all subsequences of a few words, at length one."""
    found = np.zeros(len(words) * _CLASSES**3, np.float32)
    for owner, number, weight in _subsequences(words):
        np.add.at(found, owner * _CLASSES**3 + number, weight)
    return found.reshape(len(words), -1) / _norms(words)[:, None].astype(np.float32)


def _in_space(words: list[bytes], space: np.ndarray) -> np.ndarray:
    """The words' places in the space that the landmarks span; `space` has a row per subsequence."""
    parts = []
    for at in range(0, len(words), 2000):
        some = words[at : at + 2000]
        total = np.zeros((len(some), space.shape[1]), np.float32)
        for owner, number, weight in _subsequences(some):
            if len(owner):
                firsts = np.flatnonzero(np.diff(owner, prepend=-1))
                total[owner[firsts]] += weight * np.add.reduceat(space[number], firsts)
        parts.append(total / _norms(some)[:, None].astype(np.float32))
    return np.vstack(parts)


def _machine(
    features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, weights: np.ndarray, cost: float = 10.0
) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; the last weight is the constant.

    Every row counts `toxic` times as 1 and `clean` times as -1.
    """
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    ridge = np.eye(len(weights))
    ridge[-1, -1] = 1e-6
    for _ in range(8):
        margin = rows @ weights
        up, down = toxic * (margin < 1), clean * (margin > -1)
        active = up + down > 0
        some, counts = rows[active], (up + down)[active].astype(np.float32)
        new = np.linalg.solve(ridge + cost * ((some.T * counts) @ some), cost * some.T @ (up - down)[active])
        if np.abs(new - weights).max() < 1e-4:
            return new
        weights = new
    return weights


class ToxicityModel:
    """One weight per subsequence, and the curve from a document's worst word to its score."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float):
        self.weights, self.slope, self.offset = weights.astype(np.float32), slope, offset

    def worst(self, texts: list[str | None], known: dict[bytes, float]) -> np.ndarray:
        """The largest margin among each text's words; `known` keeps those met before."""
        found = []
        for at in range(0, len(texts), _TOGETHER):
            each = [set(words_of(text)) for text in texts[at : at + _TOGETHER]]
            if len(known) > _KNOWN_WORDS:
                known.clear()
            if new := list(set().union(*each).difference(known)):
                known.update(zip(new, word_scores(new, self.weights).tolist()))
            found += [max(map(known.__getitem__, words), default=-np.inf) for words in each]
        return np.array(found)

    def score(self, texts: list[str | None], known: dict[bytes, float]) -> np.ndarray:
        worst = np.maximum(self.worst(texts, known), _NO_WORDS)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve with the labels softened by one document of each kind."""
    n_toxic, n_clean = toxic.sum(), (1 - toxic).sum()
    goal = np.where(toxic > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    centre, scale = worst.mean(), worst.std() + 1e-6
    rows, found = np.stack([(worst - centre) / scale, np.ones(len(worst))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        found += np.linalg.solve((rows.T * (p * (1 - p) + 1e-4)) @ rows + 1e-3 * np.eye(2), rows.T @ (goal - p) - 1e-3 * found)
    return found[0] / scale, found[1] - found[0] * centre / scale


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train the machine on labelled texts, then the curve on their worst words."""
    toxic_documents = sum(labels)
    if toxic_documents in (0, len(labels)):
        share = (toxic_documents + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(_CLASSES**3), 0.0, float(np.log(share / (1 - share))))
    counts: dict[bytes, list[int]] = {}
    for text, label in zip(texts, labels):
        for word in set(words_of(text)):
            counts.setdefault(word, [0, 0])[label] += 1
    words = list(counts)
    clean, toxic = np.array(list(counts.values()), float).T
    rate = toxic_documents / len(labels)
    # How much likelier the word makes a toxic document, and by how many documents.
    gain = toxic * np.log((toxic + 0.1 * rate) / (toxic + clean + 0.1) / rate)
    telling, common = np.argsort(-gain, kind="stable"), np.argsort(-clean, kind="stable")
    marks = [*telling[: LANDMARKS // 2], *common[: LANDMARKS // 4], *common[:: len(words) // (LANDMARKS // 4) + 1]]
    landmarks = _dense([words[k] for k in dict.fromkeys(marks)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-3 * values[-1]
    space = np.ascontiguousarray(((vectors[:, kept] / np.sqrt(values[kept])).T @ landmarks).T, np.float32)
    chosen = np.unique(np.concatenate([telling[: TRAINING_WORDS // 4], common[: TRAINING_WORDS // 4]]))
    weights = np.zeros(space.shape[1] + 1)
    for _ in range(ROUNDS):
        rows = _in_space([words[k] for k in chosen], space)
        weights = _machine(rows, toxic[chosen] * (1 - rate), clean[chosen] * rate, weights)
        model = ToxicityModel(space @ weights[:-1], 1.0, 0.0)
        # Clean words that look most toxic are the ones still to learn.
        margins = np.where(toxic == 0, word_scores(words, model.weights), -np.inf)
        chosen = np.union1d(chosen, np.argpartition(-margins, min(len(words) - 1, TRAINING_WORDS // 8))[: TRAINING_WORDS // 8])
    worst = np.maximum(model.worst(texts, {}), _NO_WORDS)
    model.slope, model.offset = map(float, _curve(worst, np.array(labels, float)))
    return model


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents with a label, or on a sample of about `TRAINING_DOCUMENTS` of them."""
    known = labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    labelled = docs.where("text is not null").join(known, "doc_id", "left_semi").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, TRAINING_DOCUMENTS / max(1, labelled)))
    # The sample's labels are bounded, so the texts stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(share)), "doc_id").where("text is not null").collect()
    return fit([row.text for row in sample], [int(row.toxic > 0) for row in sample])


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """`docs` with a toxicity score from 0 to 1 as the last column, in place of any column of that name."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            scores = model.score(batch.column("text").to_pylist(), known)
            yield batch.append_column(column, pa.array(scores, pa.float64()))

    others = in_small_batches(docs).drop(column)
    return others.mapInArrow(add, others.withColumn(column, F.lit(0.0)).schema)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` that score below the threshold, in the same columns."""
    column = unused_name(docs, "toxicity")
    return score(docs, model, column).where(F.col(column) < threshold).select(docs.columns)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~_held_out()), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

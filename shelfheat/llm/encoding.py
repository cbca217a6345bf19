"""Fast, exact encoding of many texts with a public tokenizer file.

The pre-tokenizers of the supported files (byte-level BPE, with or without a word-end
suffix) never join text across white space, so a text's ids are the ids of its pieces.
Every distinct piece is merged once and then looked up.

Without a suffix, a piece is a word with the space before it. The merges run in `tiktoken`,
on ranks built from the tokenizer file; texts with runs of white space or unusual ones are
encoded by `tokenizers` itself. With a suffix, white space is left out, and `tokenizers` merges
every run of letters or signs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IDS = np.dtype("<u4")
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_BETWEEN_LETTERS = rf"'s|'t|'re|'ve|'m|'ll|'d|\pN|[^\pL\pN{_WHITE_SPACE}]+"
# Beyond Latin letters and common punctuation, normalising takes more than lower case.
_NOT_LATIN = re.compile("[^\0-\u017f\u2010-\u2027\u2030-\u205e]")
# Characters that only some libraries count as white space, and rarer white space.
_UNUSUAL_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200b\u2028\u2029\u202f\u205f\u3000]")
_RUNS = ("  ", " \n", "\n ", "\n\n")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_KEPT_PIECES = 200_000
_LONGEST_KEPT_PIECE = 64
_SLICE = 1_000_000
_TOGETHER = 4_000_000


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class RememberedWords:
    """Packed ids of words, each encoded once while it stays in use; memory is bounded."""

    def __init__(self, encode: Callable[[Any], bytes]):
        self._encode = encode
        self._new: dict[Any, bytes] = {}
        self._old: dict[Any, bytes] = {}

    def _learned(self, word) -> bytes:
        ids = self._new.get(word)
        if ids is None:
            ids = self._old.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= _LONGEST_KEPT_PIECE:
            if len(self._new) >= _KEPT_PIECES:
                self._old, self._new = self._new, {}
            self._new[word] = ids
        return ids

    def each(self, words: list) -> list[bytes]:
        found = list(map(self._new.get, words))
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            found[at] = self._learned(words[at])
        return found

    def joined(self, words: list) -> bytes:
        return b"".join(self.each(words))


class PieceEncoder:
    """Encodes texts to packed little-endian 32-bit ids; control strings are plain text."""

    def __init__(self, path: str, model: dict[str, Any]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._load(model)

    def _load(self, model: dict[str, Any]) -> None:
        import tiktoken

        letters = byte_of_letter()
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        # Tokens are numbered in the order of their merges.
        order = dict.fromkeys([*letters, *merged])
        ranks = {bytes(letters[c] for c in token): rank for rank, token in enumerate(order)}
        self._merge = tiktoken.Encoding(
            "pieces", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def fresh(self) -> PieceEncoder:
        """The same encoder without the words met so far, which go with the task that met them."""
        new = copy(self)
        new._words = RememberedWords(self._word)
        return new

    def _word(self, word: str) -> bytes:
        return self._piece(word if word[:1] == "\n" else " " + word)

    def _piece(self, piece: str) -> bytes:
        return array("I", self._merge(piece)).tobytes() if piece else b""

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; None counts as empty."""
        return b"".join(map(self._slice, _slices(text or "")))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text."""
        return map(self.encode, texts)

    def _slice(self, text: str) -> bytes:
        if any(run in text for run in _RUNS) or _UNUSUAL_SPACE.search(text):
            return self.encode_whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        # Each of these words had a space before it, unless it starts with a line feed.
        return self._piece(first) + self._words.joined(words)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, IDS).tobytes()


class SuffixedPieceEncoder(PieceEncoder):
    """For vocabularies that mark the ends of words.

    Texts are encoded together, so that a word is looked up once for all its places in them.
    Spaces set apart whatever the tokenizer takes apart, then Arrow numbers the distinct words.
    """

    def _load(self, model: dict[str, Any]) -> None:
        from tokenizers.models import BPE

        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        # Pieces are remembered here, so the model needs no cache.
        self._merge = BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"], cache_capacity=0).tokenize
        self._letters = {byte: letter for letter, byte in byte_of_letter().items()}

    def _word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = "".join(map(self._letters.__getitem__, word.encode()))
        return array("I", [token.id for token in self._merge(word)]).tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        together: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if size + len(text) > _TOGETHER:
                yield from self._together(together)
                together, size = [], 0
            if len(text) > _TOGETHER:
                yield self.encode(text)
            else:
                together.append(text)
                size += len(text)
        yield from self._together(together)

    def _slice(self, text: str) -> bytes:
        return self._together([text])[0]

    def _normalised(self, text: str) -> str:
        return self._tokenizer.normalizer.normalize_str(text) if _NOT_LATIN.search(text) else text.lower()

    def _together(self, texts: list[str]) -> list[bytes]:
        spaced = pc.replace_substring_regex(pa.array(map(self._normalised, texts), pa.string()), f"[{_WHITE_SPACE}]", " ")
        words = pc.split_pattern(pc.replace_substring_regex(spaced, _BETWEEN_LETTERS, r" \0 "), " ")
        places = words.flatten().dictionary_encode()
        ids = np.array(self._words.each(places.dictionary.to_pylist()), object)[places.indices.to_numpy()].tolist()
        ends = words.offsets.to_pylist()
        return [b"".join(ids[start:end]) for start, end in zip(ends, ends[1:])]


def _slices(text: str) -> Iterator[str]:
    """The text in slices of bounded length, cut before single spaces."""
    start = 0
    while len(text) - start > _SLICE and (cut := _CUT.search(text, start + _SLICE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """An encoder for a tokenizer file, which each process loads on first use."""
    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        kind = SuffixedPieceEncoder if model.get("end_of_word_suffix") else PieceEncoder
        _encoders[path] = kind(path, model)
    return _encoders[path].fresh()

"""Chat formatting at the level of tokens.

Each turn is `<|turn|>role<|text|>text<|end|>`. Role and text are encoded apart from each other,
and the three control strings are reserved ids spliced in between, so no text can produce
them. Where a text contains a control string's opening, a backslash is added inside it, so
the decoded conversation can be split at the control strings and read back exactly. Loss
falls on assistants' texts; its mask is a running sum of +1 where one starts and -1 where
it ends.

Turns come in the order of turn number, role and text, nulls first. Null roles and texts are
empty. Repeated rows are repeated turns. Rows without a conversation's id make up one conversation.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfheat.llm.columns import in_small_batches
from shelfheat.llm.encoding import IDS, PieceEncoder, byte_of_letter, encoder, tokenizer_path

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
LOSS_ROLE = "assistant"
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@cache
def _token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of every id of a tokenizer, special tokens included, read once per process."""
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, special = content["model"]["vocab"], {token["id"]: token["content"].encode() for token in content["added_tokens"]}
    letters = byte_of_letter()
    found = [b""] * (max(*vocabulary.values(), *special) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    for number, token in special.items():
        found[number] = token
    return found


class ChatTokens:
    """Formats turns as ids and reads them back; reserved ids follow all that the tokenizer has."""

    def __init__(self, tokenizer: str):
        self._encoder: PieceEncoder = encoder(tokenizer)
        self._bytes = _token_bytes(tokenizer) + [control.encode() for control in CONTROLS]
        self.first_reserved = len(self._bytes) - len(CONTROLS)
        self._reserved = [np.array([self.first_reserved + k], IDS) for k in range(len(CONTROLS))]

    def _ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self._encoder.encode(escape(text)), IDS)

    def format(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one turn, and 1 for each id under the loss."""
        turn, start, end = self._reserved
        parts = [turn, self._ids(role), start, self._ids(text), end]
        edges = np.cumsum([len(part) for part in parts])
        steps = np.zeros(edges[-1] + 1, np.int8)
        if role == LOSS_ROLE:
            steps[edges[2]] += 1
            steps[edges[3]] -= 1
        return np.concatenate(parts), np.cumsum(steps[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode()


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per turn: conv_id, ids and loss mask, packed.

    The rows of a conversation follow each other in order within one partition, so a
    conversation of any length streams through its task.
    """

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = ChatTokens(tokenizer)
        for batch in batches:
            made = [chat.format(role or "", text or "") for role, text in zip(batch["role"], batch["text"])]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "ids": [ids.tobytes() for ids, _ in made],
                "loss": [loss.tobytes() for _, loss in made],
            })

    turns = in_small_batches(conversations).select("conv_id", "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(assemble, "conv_id long, ids binary, loss binary")


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Sizes and digests of every conversation as decoded from its ids and loss mask."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, current, state = ChatTokens(tokenizer), None, None
        for batch in batches:
            rows = []
            for conv_id, ids, loss in zip(batch["conv_id"], batch["ids"], batch["loss"]):
                if state is None or not (conv_id == current or pd.isna(conv_id) and pd.isna(current)):
                    if state is not None:
                        rows.append((current, *state.result()))
                    current, state = conv_id, _Reading()
                state.add(chat, np.frombuffer(ids, IDS), np.frombuffer(loss, np.int8))
            yield pd.DataFrame(rows, columns=names)
        if state is not None:
            yield pd.DataFrame([(current, *state.result())], columns=names)

    return formatted.mapInPandas(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


class _Reading:
    """What has been read of one conversation."""

    def __init__(self):
        self._turns, self._loss = hashlib.sha256(), hashlib.sha256()
        self._counts = [0, 0, 0]

    def add(self, chat: ChatTokens, ids: np.ndarray, loss: np.ndarray) -> None:
        formatted = chat.decode(ids)
        for turn in formatted.split(CONTROLS[0])[1:]:
            role, text = turn.removesuffix(CONTROLS[2]).split(CONTROLS[1])
            self._turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self._counts[0] += 1
        learned = unescape(chat.decode(ids[loss == 1]))
        self._loss.update(learned.encode())
        self._counts[1] += len(learned)
        self._counts[2] += len(formatted)

    def result(self) -> tuple[int, str, int, str, int]:
        n_turns, loss_chars, formatted_chars = self._counts
        return n_turns, self._turns.hexdigest(), loss_chars, self._loss.hexdigest(), formatted_chars


def format_and_read_back(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted with the byte-level vocabulary and read back."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    return read_conversations(format_conversations(conversations, tokenizer), tokenizer)

"""Rendering conversations for training, with a loss mask over the assistant's tokens."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
FORMATTED_SCHEMA = "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>"
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


@cache
def _tokenizer(path: str):
    """The byte-level tokenizer with the template's marks added as special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN, BODY, END])
    return tokenizer


@cache
def _control(path: str) -> re.Pattern:
    """Every string the tokenizer treats as special, with any number of backslashes after its first character."""
    words = sorted({t.content for t in _tokenizer(path).get_added_tokens_decoder().values() if len(t.content) > 1})
    firsts = {word[0] for word in words} | {"\\"}
    if any(set(word[1:]) & firsts for word in words):
        raise ValueError(f"these control strings cannot be escaped one by one: {words}")
    return re.compile("|".join(rf"(?<={re.escape(w[0])})(\\*)(?={re.escape(w[1:])})" for w in words))


def escape(text: str, path: str) -> str:
    """Break control strings in a text by one more backslash after their first character."""
    return _control(path).sub(lambda found: found[0] + "\\", text)


def unescape(text: str, path: str) -> str:
    """Undo ``escape``."""
    return _control(path).sub(lambda found: found[0][1:], text)


def render(roles: list[str], texts: list[str], path: str) -> tuple[str, list[tuple[int, int]]]:
    """A whole conversation as one string, and the sorted spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in zip(roles, texts):
        head, body = f"{TURN}{escape(role, path)}{BODY}", escape(text, path)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span.  Both are sorted, so two binary searches find the tokens of a span."""
    mask = np.zeros(len(offsets), bool)
    if len(offsets) and spans:
        starts, ends = np.array(spans).T
        first = np.searchsorted(offsets[:, 1], starts, side="right")
        last = np.searchsorted(offsets[:, 0], ends, side="left")
        for low, high in zip(first, last):
            mask[low:high] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Render, encode and mask every conversation of ``turns`` (conv_id, turn, role, text).

    A turn is ``<|turn|>role<|body|>text<|end|>``.  Control strings inside roles
    and texts are broken by a backslash, reversibly.  The whole conversation is
    encoded once; ``loss_mask`` marks the tokens of the assistant's texts.

    Turns are ordered by turn (NULL first), then role and text, so the order of
    repeated turn numbers is defined; repeated rows are all kept.  A NULL role or
    text counts as empty.  Rows with a NULL conv_id form one conversation.  A
    conversation is rendered whole and so has to fit into one task's memory.

    Returns conv_id, formatted, ids and loss_mask; other columns are left out.
    """
    whole = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("_turn"),
    ).groupBy("conv_id").agg(F.array_sort(F.collect_list("_turn")).alias("_turns")).select(
        "conv_id", F.col("_turns.role").alias("roles"), F.col("_turns.text").alias("texts")
    )

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for conv_id, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"]):
                formatted, spans = render(roles, texts, tokenizer)
                encoded = encoder.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets).reshape(-1, 2)
                rows.append((conv_id, formatted, encoded.ids, mask_tokens(offsets, spans)))
            frame = pd.DataFrame(rows, columns=["conv_id", "formatted", "ids", "loss_mask"])
            yield frame.astype({"conv_id": "Int64"})

    return whole.mapInPandas(build, FORMATTED_SCHEMA)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def read_back(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of what formatted conversations hold, read from their text, ids and mask alone.

    Per conversation: its turns, the SHA-256 of role, line end, text and line end
    of each, the length and SHA-256 of the unescaped text under the loss mask,
    and the length of the formatted text.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for conv_id, formatted, ids, mask in zip(*(batch[c] for c in ("conv_id", "formatted", "ids", "loss_mask"))):
                turns = [turn.removesuffix(END).split(BODY) for turn in formatted.split(TURN)[1:]]
                turns = [unescape(part, tokenizer) for turn in turns for part in turn]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                loss = "".join(
                    unescape(encoder.decode(ids[low:high].tolist(), skip_special_tokens=False), tokenizer)
                    for low, high in edges.reshape(-1, 2)
                )
                rows.append((
                    conv_id, len(turns) // 2, _sha256("".join(f"{part}\n" for part in turns)),
                    len(loss), _sha256(loss), len(formatted),
                ))
            frame = pd.DataFrame(rows, columns=[field.split()[0] for field in DIGEST_SCHEMA.split(", ")])
            yield frame.astype({"conv_id": "Int64"})

    return conversations.mapInPandas(read, DIGEST_SCHEMA)

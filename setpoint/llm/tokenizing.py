"""Loading tokenizers inside Spark tasks and encoding many texts with them.

A tokenizer is named by the path of its file, which every machine must be able
to read: ``.json`` files are opened with the tokenizers library and ``.model``
files with sentencepiece.  A worker process loads each file once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import cache

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Texts of these characters have the same lower case in Python and in the tokenizers library.
COMMON_TEXT = re.compile(r"[\x00-\xff\u2010-\u2027]*")
PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+")
# ASCII punctuation right behind a letter or digit; an apostrophe can belong to the word.
PUNCTUATION_BEHIND = re.compile(r"[!-&(-/:-@\[-`{-~](?<=[a-zß-öø-ÿ0-9].)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer's file: it changes with every version of the vocabulary or its rules."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class WholeTextEncoder:
    """Encodes every text as one piece."""

    def __init__(self, encode_batch) -> None:
        self._encode_batch = encode_batch

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        return [_packed(ids) for ids in self._encode_batch(texts)]


class SpacedWordEncoder:
    """Encodes for tokenizers that drop white space, never look across it and ignore letter case.

    A text's ids are then the ids of its space-separated chunks in a row, so
    each chunk is encoded once and remembered.  Texts without rare characters or
    ``whole`` strings, which must not be cut, are first put in lower case and
    their punctuation is set apart, so that few different chunks remain.  When
    half of ``limit`` chunks are new, those not used since the last time are forgotten.
    """

    def __init__(self, encode_batch, encode_plain_word, whole: list[str], limit: int = 400_000) -> None:
        self._encode_batch = encode_batch
        self._encode_plain_word = encode_plain_word
        self._whole = [string.lower() for string in whole]
        self._limit = limit
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        return [self._join(self._chunks(text)) for text in texts]

    def _chunks(self, text: str) -> list[str]:
        if text.isascii() or COMMON_TEXT.fullmatch(text):
            lower = text.lower()
            if not any(string in lower for string in self._whole):
                text = PUNCTUATION_BEHIND.sub(r" \g<0>", lower)
        return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def _join(self, chunks: list[str]) -> bytes:
        known = self._known
        try:
            return b"".join([known[chunk] for chunk in chunks])
        except KeyError:
            if len(known) > self._limit // 2:
                self._older, self._known = known, {"": b""}
            self._learn({chunk for chunk in chunks if chunk not in self._known})
            known = self._known
            return b"".join([known[chunk] for chunk in chunks])

    def _learn(self, chunks: set[str]) -> None:
        known, older, other = self._known, self._older, []
        for chunk in chunks:
            if chunk in older:
                known[chunk] = older[chunk]
            elif PLAIN_WORD.fullmatch(chunk):
                known[chunk] = _packed(self._encode_plain_word(chunk))
            else:
                other.append(chunk)
        if other:
            known.update(zip(other, map(_packed, self._encode_batch(other))))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _ignores_white_space(spec: dict) -> bool:
    """Whether the tokenizer keeps only the matches of a pattern that cannot match or test
    white space, ignores letter case, and hands the bytes of lower-case words to its model."""
    normalizer = spec.get("normalizer") or {}
    if "Lowercase" not in [step.get("type") for step in normalizer.get("normalizers", [normalizer])]:
        return False
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    first = steps[0]
    if [step.get("type") for step in steps[1:]] != ["ByteLevel"] or steps[1].get("add_prefix_space"):
        return False
    if first.get("type") != "Split" or first.get("behavior") != "Removed" or not first.get("invert"):
        return False
    pattern = first["pattern"].get("Regex", " ").replace(r"[^\s\p{L}\p{N}]", "")
    return not any(part in pattern for part in (" ", r"\s", r"\S", "(?", "[^", "."))


def _library_calls(path: str) -> tuple:
    """How to encode a batch of texts and, where chunks can be encoded apart, a plain lower-case word; the added tokens."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: pieces.encode(texts, num_threads=1), None, []
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        spaced = _ignores_white_space(json.load(file))
    model, to_bytes = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    # The model spells a letter as one character for each of its UTF-8 bytes.
    spelling = {code: to_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(ord("ß"), ord("ÿ") + 1)}

    def encode_plain_word(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word if word.isascii() else word.translate(spelling))]

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return encode_batch, encode_plain_word if spaced else None, added


@cache
def load_encoder(path: str) -> WholeTextEncoder | SpacedWordEncoder:
    """The encoder of a tokenizer file, without begin, end or other added tokens.

    Strings that name special tokens are handled inside texts as the library does
    by default.  All tasks of a worker process share the encoder and what it remembers.
    """
    encode_batch, encode_plain_word, added = _library_calls(path)
    return SpacedWordEncoder(encode_batch, encode_plain_word, added) if encode_plain_word else WholeTextEncoder(encode_batch)

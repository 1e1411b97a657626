"""Packing documents into training sequences in the order of a space-filling curve.

Similar documents get near positions on the curve, so a sequence holds
documents of one kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.llm.text_batches import map_texts
from setpoint.llm.tokenizing import WORD_TOKENIZER, load_encoder, tokenizer_path
from setpoint.session import stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
BUCKETS, DIMENSIONS, BITS = 256, 3, 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of unsigned integer coordinates below 2**bits.

    Walks from the coarsest bit to the finest, undoing the reflection and
    exchange of axes that the curve applies in each subcube, then reads the
    Gray code off the interleaved bits.
    """
    axes = [column.astype(np.uint64) for column in points.T]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = one << np.uint64(level), (one << np.uint64(level)) - one
        for axis in range(len(axes)):
            high = (axes[axis] & bit) != 0
            swap = np.where(high, np.uint64(0), (axes[0] ^ axes[axis]) & below)
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swap)
            if axis:
                axes[axis] = axes[axis] ^ swap
    keys, parity = np.zeros(len(points), np.uint64), np.zeros(len(points), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> np.uint64(level)) & one
            keys = (keys << one) | parity
    return keys.astype(np.int64)


@cache
def _projection() -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every 16-bit remainder of a token id, and the fixed random directions of the buckets."""
    draw = np.random.default_rng(20_48)
    return draw.integers(0, BUCKETS, 1 << 16), draw.standard_normal((BUCKETS, DIMENSIONS))


def _encode(texts: list[str], encoder, end_id: int, width: str) -> dict[str, pa.Array]:
    """The place on the curve, the number of tokens and the tokens of each text."""
    end, (buckets, directions) = np.array([end_id], "<u4"), _projection()
    ids = [np.append(np.frombuffer(x, "<u4"), end) for x in encoder.encode(texts)]
    vectors = np.sqrt([np.bincount(buckets[x & 0xFFFF], minlength=BUCKETS) for x in ids])
    spots = vectors @ directions / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = np.clip((spots + 4) / 8, 0, 1) * ((1 << BITS) - 1)
    return {
        "curve_key": pa.array(hilbert_keys(cells.astype(np.uint64)), pa.int64()),
        "doc_tokens": pa.array([len(x) for x in ids], pa.int64()),
        "ids": pa.array([x.astype(width).tobytes() for x in ids], pa.binary()),
    }


PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pack(batches: Iterator[pa.RecordBatch], length: int, width: str) -> Iterator[pa.RecordBatch]:
    """Cut the documents of a partition, laid end to end, every ``length`` tokens."""
    sequence, filled, waiting = TaskContext.get().partitionId() << 40, 0, []

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=names)

    def place(piece: tuple, room: int) -> tuple[tuple, tuple | None]:
        """The part of a piece that fits into ``room`` with its offset set later, and the rest."""
        doc, start, total, ids = piece
        rest = (doc, start + room, total, ids[room:]) if len(ids) > room else None
        return (doc, start, total, ids[:room]), rest

    def laid(pieces: list[tuple], sequence_id: int) -> list[tuple]:
        out, offset = [], 0
        for doc, start, total, ids in pieces:
            out.append((doc, start, len(ids), total, sequence_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        return out

    for batch in batches:
        done = []
        for doc, total, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "ids"))):
            rest = (doc, 0, total, np.frombuffer(ids, width))
            while rest:
                piece, rest = place(rest, length - filled)
                waiting.append(piece)
                filled += len(piece[3])
                if filled == length:
                    done += laid(waiting, sequence)
                    sequence, filled, waiting = sequence + 1, 0, []
        if done:
            yield rows(done)
    # What is left fills sequences whose lengths are powers of two, which need no padding.
    done = []
    while filled:
        size, taken, room = 1 << (filled.bit_length() - 1), [], 1 << (filled.bit_length() - 1)
        while room:
            piece, rest = place(waiting.pop(0), room)
            taken.append(piece)
            room -= len(piece[3])
            if rest:
                waiting.insert(0, rest)
        done += laid(taken, sequence)
        sequence, filled = sequence + 1, filled - size
    if done:
        yield rows(done)


def pack_documents(
    docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id",
    length: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens without padding.

    A document's token counts, hashed into buckets, are projected to three
    numbers whose Hilbert key places it on the curve.  Documents are range-sorted
    by that key, laid end to end and cut every ``length`` tokens.  What remains
    at the end of a partition goes into sequences whose lengths are smaller
    powers of two.  Copies of one text share a key and are spread by their id,
    so they need not fit into one task.

    A document is its tokens followed by ``end_id``; a NULL or empty text is
    ``end_id`` alone.  Returns one row per piece: doc_id, start (the document's
    tokens before it), length, doc_tokens, sequence_id, offset (its place in the
    sequence) and ids (little-endian unsigned 32-bit numbers).
    """
    from tokenizers import Tokenizer

    width = "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 > end_id else "<u4"
    encoded = map_texts(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")),
        lambda: partial(_encode, encoder=load_encoder(tokenizer), end_id=end_id, width=width),
        "curve_key long, doc_tokens long, ids binary",
    )
    # Stored, because range partitioning reads its input twice.
    placed = stored(encoded, "encoded-documents").withColumn("_spread", F.xxhash64("doc_id"))
    ordered = placed.repartitionByRange("curve_key", "_spread").sortWithinPartitions("curve_key", "_spread")
    return ordered.select("doc_id", "doc_tokens", "ids").mapInArrow(
        lambda batches: _pack(batches, length, width), PIECE_SCHEMA
    )


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path(WORD_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

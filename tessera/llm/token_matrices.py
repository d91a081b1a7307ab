"""Documents as matrices of token ids, ready to be mapped into memory by a trainer.

One pass without a shuffle: each task tokenises its documents, collects a
bounded window of them, packs the window best fit first and emits the filled
sequences in blocks.  A window holds thousands of documents, so its last,
partly filled sequences cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.packing import CAPACITY, OpenBins, cut_points
from tessera.llm.tables import read_table
from tessera.llm.token_ids import END_OF_TEXT, encoder, vocabulary_path
from tessera.llm.word_hashes import text_slices

# Tokens packed together, and sequences per matrix.
WINDOW_TOKENS = 4_000_000
BLOCK_SEQUENCES = 64

SEGMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())])
BLOCK = pa.schema([
    ("n_sequences", pa.int32()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
    ("cu_seqlens", pa.list_(pa.list_(pa.int32()))), ("segments", pa.list_(pa.list_(SEGMENT)))])


def pack_window(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit-decreasing packing of single pieces: the pieces of each bin, in their order."""
    bins, packed = OpenBins(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = bins.tightest(lengths[piece])
        if room is None:
            room, number = capacity, len(packed)
            packed.append([])
        else:
            number, _ = bins.take(room)
        packed[number].append(piece)
        bins.add(room - lengths[piece], number, 1)
    return packed


def _blocks(pieces: list[tuple], capacity: int) -> Iterator[pa.RecordBatch]:
    """Matrices of the packed pieces (doc_id, start, ids); unused places hold the end id at position 0."""
    packed = pack_window([len(ids) for _, _, ids in pieces], capacity)
    for first in range(0, len(packed), BLOCK_SEQUENCES):
        block = packed[first:first + BLOCK_SEQUENCES]
        ids = np.full((len(block), capacity), END_OF_TEXT, np.uint16)
        positions = np.zeros((len(block), capacity), np.uint16)
        ends, segments = [], []
        for row, members in enumerate(block):
            at = [0]
            for doc_id, start, own in map(pieces.__getitem__, members):
                ids[row, at[-1]:at[-1] + len(own)] = own
                positions[row, at[-1]:at[-1] + len(own)] = np.arange(len(own))
                at.append(at[-1] + len(own))
            ends.append(at)
            segments.append([{"doc_id": pieces[i][0], "start": pieces[i][1], "length": len(pieces[i][2])}
                             for i in members])
        yield pa.record_batch([[len(block)], [ids.tobytes()], [positions.tobytes()], [ends], [segments]],
                              schema=BLOCK)


def token_matrices(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Blocks of packed sequences of the documents (doc_id, text).

    ``input_ids`` and ``position_ids`` are row-major matrices of little-endian
    unsigned 16-bit numbers, ``n_sequences`` rows by ``capacity`` columns.
    ``cu_seqlens`` holds each sequence's cumulative segment lengths from 0;
    positions start again at 0 with every segment.  ``segments`` names the
    document and the place in it that each segment holds; a document longer
    than a sequence is split without loss.  A null text is an empty document,
    one end id; repeated rows are packed repeatedly; other columns are ignored.
    """
    path = vocabulary_path(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, tokens = encoder(path), [], 0
        for batch in batches:
            for begin, stop in text_slices(batch["text"]):
                for doc_id, text in zip(batch["doc_id"][begin:stop].to_pylist(),
                                        batch["text"][begin:stop].to_pylist()):
                    ids = np.append(np.frombuffer(encode(text or ""), np.uint32), END_OF_TEXT).astype(np.uint16)
                    start = 0
                    for upto in cut_points(len(ids), capacity):
                        pieces.append((doc_id, start, ids[start:upto]))
                        start = upto
                    tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    yield from _blocks(pieces, capacity)
                    pieces, tokens = [], 0
        yield from _blocks(pieces, capacity)

    return docs.select("doc_id", "text").mapInArrow(
        build, "n_sequences int, input_ids binary, position_ids binary, cu_seqlens array<array<int>>, "
               "segments array<array<struct<doc_id: long, start: long, length: int>>>") \
        .withColumn("block_id", F.monotonically_increasing_id())


def write_token_matrices(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the matrices as a Parquet data set at ``path``, which must not exist yet."""
    token_matrices(docs, vocabulary).write.parquet(path)


def document_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Packed id matrices of all ``documents``."""
    return token_matrices(read_table(spark, folder, "documents"))

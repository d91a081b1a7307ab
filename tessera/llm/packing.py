"""Best-fit-decreasing packing of tokenised documents into sequences of a fixed length.

Piece lengths are whole numbers up to the capacity, so a table of how many
pieces have each length -- at most ``capacity`` rows for any corpus -- holds
all that the packing depends on.  The driver packs that table: runs of equal
pieces go together into the tightest open bins, found by a segment tree over
the remaining capacities.  Spark then numbers the pieces of each length and
looks their places up, so the result is the global best-fit-decreasing
packing although no task sees more than its share of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import number_within, read_table, store
from tessera.llm.token_ids import END_OF_TEXT, encoder, vocabulary_path
from tessera.llm.word_hashes import text_slices

CAPACITY = 2048


class OpenBins:
    """Bins by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` bins, numbered from ``first``, that have ``room`` left."""
        if room and count:
            self.runs[room].append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        """Remove one run of bins with exactly ``room`` left."""
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of any open bin that holds ``length``."""
        node = length + self.leaves
        if self.filled[node]:
            return length
        while node > 1:
            if not node & 1 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.filled[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def best_fit_runs(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Pack ``counts[length]`` pieces of each length, longest first; also the number of bins.

    Each row (length, rank, bin, per_bin, offset) places the pieces of a length
    from ``rank`` on: ``per_bin`` of them side by side in each bin, from
    ``offset``, in consecutive bins.
    """
    bins, runs, used = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = bins.tightest(length)
            per_bin = (room or capacity) // length
            wanted = -(-(total - rank) // per_bin)
            if room is None:
                room, first = capacity, used
                used += wanted
            else:
                first, there = bins.take(room)
                bins.add(room, first + wanted, max(0, there - wanted))
                wanted = min(wanted, there)
            runs.append((length, rank, first, per_bin, capacity - room))
            placed = min(total - rank, wanted * per_bin)
            full, partial = divmod(placed, per_bin)
            bins.add(room - per_bin * length, first, full)
            if partial:
                bins.add(room - partial * length, first + full, 1)
            rank += placed
    return np.array(runs, dtype=np.int64).reshape(-1, 5), used


def cut_points(size: int, capacity: int) -> range:
    """Where the pieces of a document end; only the first piece may be shorter than the capacity."""
    return range((size - 1) % capacity + 1, size + 1, capacity)


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's token ids, cut into pieces that fit.

    A document is the ids of its whole text (null: empty) and one end id.
    ``ids`` holds little-endian unsigned 32-bit numbers; joined in the order of
    ``piece`` they are the document again.  Columns of ``docs`` other than
    doc_id and text are ignored; repeated rows give repeated pieces.
    """
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path), END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            for begin, stop in text_slices(batch["text"]):
                rows = []
                for doc_id, text in zip(batch["doc_id"][begin:stop].to_pylist(),
                                        batch["text"][begin:stop].to_pylist()):
                    ids, start = encode(text or "") + end, 0
                    for piece, upto in enumerate(cut_points(len(ids) // 4, capacity)):
                        rows.append((doc_id, piece, start, upto - start, ids[4 * start:4 * upto]))
                        start = upto
                yield pa.record_batch(list(zip(*rows)), schema=pa.schema([
                    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids", pa.binary())]))

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces of a sequence lie side by side from offset 0.  All columns are
    kept (an earlier sequence_id or offset is replaced), ties are broken by
    the stored order, and an empty table stays empty.
    """
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    ranked = store(number_within(pieces.select(kept), "length", "_rank"))
    totals = {row.length: row.n for row in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, _ = best_fit_runs(totals, capacity)
    # One ascending key for (length, rank); ranks stay below 2 ** 48.
    keys = np.sort((runs[:, 0] << 48) + runs[:, 1])
    runs = runs[np.argsort((runs[:, 0] << 48) + runs[:, 1])]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length.to_numpy()})

    return ranked.withColumn("_place", place("length", "_rank")) \
        .select(*kept, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The packing of ``docs`` with a checksum of each piece's ids in place of the ids."""
    pieces = token_pieces(docs, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` in as few sequences of 2048 tokens as best fit finds."""
    return packed_documents(read_table(spark, folder, "documents"))

"""Encode texts as SentencePiece ids and back, by a streaming Viterbi search.

The model file is a byte-fallback BPE vocabulary: a higher score merges first.
A segmentation is what such merging leaves exactly if every two neighbouring
pieces stay apart when they are merged on their own.  So at each boundary of
a text one last piece survives, with a back pointer to the boundary before it,
and only the boundaries within the longest piece can still be built on.  Once
all their paths run through one boundary, the ids up to it are final and leave
the window, which therefore stays short however long the text is.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tessera.llm.tables import read_table
from tessera.llm.word_hashes import text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_NEVER = float("-inf")
_DONE = [(_NEVER, "", "")]
# Lengths tried at every boundary.
_SHORT = (2, 1)
# Characters at the beginning of a word whose search is remembered.
_HEAD = 6
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words and pairs of pieces remembered by each Python worker; beyond this a table starts anew.
CACHED_WORDS = 400_000


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class _Memo(dict):
    """A bounded table of a function's results."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PieceCodec:
    """The pieces of one model, with encoding and decoding of single texts."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        own = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                       or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in own}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in own}
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)}
        self.history = {piece: [*self.merges(piece), *_DONE] for piece in self.ids}
        self.ids = {piece: i for piece, i in self.ids.items()
                    if len(piece) == 1 or self.history[piece][-2:][0][1] == piece}
        self.longest = max(map(len, self.ids))
        # By the last three characters: how long the pieces are that end so, longest first.
        sizes = defaultdict(set)
        for piece in self.ids:
            sizes[piece[-3:]].add(len(piece))
        self.sizes = {end: (*sorted(own - {1, 2}, reverse=True), *_SHORT) for end, own in sizes.items()
                      if len(end) == 3}
        self.bytes = [b""] * len(size)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.mark = array("i", map(self.byte_ids.get, SPACE.encode())).tobytes()
        self.apart = _Memo(self.stay_apart)
        self.heads = _Memo(lambda head: self.search(head, [""], 0, len(head)))
        self.words = _Memo(lambda word: array("i", self.stream(word)).tobytes())

    def merges(self, text: str) -> Iterator[tuple[float, str, str]]:
        """Merge a short text, best score first and leftmost among equals.

        Gives each merge's score with the first and last part that it leaves.
        """
        parts, score = list(text), self.scores.get
        while len(parts) > 1:
            found = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == _NEVER:
                return
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            yield best, parts[0], parts[-1]

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces that meet are still two pieces after merging.

        Replays the merges inside both, in the order of their scores, and looks
        for one across the gap that would come first.
        """
        left, right = pair
        lefts, rights = self.history.get(left, _DONE), self.history.get(right, _DONE)
        i = j = 0
        tail, head = left[-1], right[0]
        while True:
            across = self.scores.get(tail + head, _NEVER)
            a, b = lefts[i][0], rights[j][0]
            if across > a and across >= b:
                return False
            if a == b == _NEVER:
                return True
            if a >= b:
                tail = lefts[i][2]
                i += 1
            else:
                head = rights[j][1]
                j += 1

    def search(self, text: str, last: list[str | None], base: int, stop: int) -> list[str | None]:
        """Add the surviving last piece of each further boundary up to ``stop``; last[i] belongs to base + i."""
        sizes, ids, apart = self.sizes, self.ids, self.apart
        for end in range(base + len(last), stop + 1):
            here = end - base
            for size in sizes.get(text[max(0, end - 3):end], _SHORT):
                if size <= here:
                    piece = text[end - size:end]
                    if piece in ids or size == 1:
                        before = last[here - size]
                        if before == "" or before and apart[before, piece]:
                            last.append(piece)
                            break
            else:
                last.append(None)
        return last

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text whose spaces are marked, given out as soon as they are final."""
        # Many words begin alike, and so do their searches.
        base, last = 0, list(self.heads[text[:_HEAD]])
        while base + len(last) <= len(text):
            last = self.search(text, last, base, min(len(text), base + 8 * self.longest))
            if base + len(last) <= len(text):
                final = self.common_boundary(last)
                yield from self.path(last, final)
                base, last = base + final, last[final:]
        yield from self.path(last, len(last) - 1)

    def common_boundary(self, last: list[str | None]) -> int:
        """The latest boundary on the paths of all boundaries that a coming piece can start from."""
        live = {i for i in range(len(last) - self.longest, len(last)) if last[i] is not None}
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(latest - len(last[latest]) if latest else 0)
        return live.pop()

    def path(self, last: list[str | None], end: int) -> list[int]:
        """Ids of the pieces from the window's first boundary to ``end``."""
        pieces = []
        while end > 0:
            pieces.append(last[end])
            end -= len(last[end])
        return [i for piece in reversed(pieces) for i in (
            [self.ids[piece]] if piece in self.ids else map(self.byte_ids.get, piece.encode()))]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as native 32-bit numbers, equal to the library's.

        No piece goes on past a space that follows another character, so all
        paths meet there and each word is searched once.  A character that is
        itself the mark for a space is kept as bytes, so that it comes back.
        """
        if not text:
            return b""
        first, *rest = text.split(SPACE)
        return self.mark.join([self.marked(SPACE + first), *map(self.marked, rest)])

    def marked(self, text: str) -> bytes:
        """Ids of a part of a text, with spaces still to be marked."""
        return b"".join([self.words[word] if len(word) < 64 else array("i", self.stream(word)).tobytes()
                         for word in _WORDS.findall(text.replace(" ", SPACE))])

    def decode(self, ids: bytes) -> str:
        """The text of ids that ``encode`` has made."""
        return b"".join(map(self.bytes.__getitem__, array("i", ids))).decode("utf-8", "replace")[1:]


@cache
def codec(path: str) -> PieceCodec:
    """The codec of a model file, made once in every Python worker."""
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, piece_ids, decoded): the ids of every whole text, and the text decoded from them.

    A null text has null ids and stays null; an empty one has no ids.  Repeated
    rows stay repeated, and columns other than doc_id and text are ignored.
    """
    path = model_path(model)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(path)
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                ids = [None if text is None else pieces.encode(text)
                       for text in batch["text"][start:stop].to_pylist()]
                sizes = pa.array([None if own is None else len(own) // 4 for own in ids], pa.int32())
                ends = pa.array([0, *pc.cumulative_sum(sizes.fill_null(0)).to_pylist()], pa.int32())
                values = pa.array(array("i", b"".join(own or b"" for own in ids)), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][start:stop],
                    "piece_ids": pa.ListArray.from_arrays(ends, values, mask=sizes.is_null()),
                    "decoded": pa.array([None if own is None else pieces.decode(own) for own in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, piece_ids array<int>, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all ``documents`` and the texts that they decode to."""
    return encode_documents(read_table(spark, folder, "documents"))

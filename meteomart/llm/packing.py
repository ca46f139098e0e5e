"""Pack tokenized documents into fixed-length training sequences.

Sum-of-squares online packing: a window is open while it has room, and a level array
counts the open windows at each fill level.  A piece goes to the fill level (or a new
window) for which the sum of the squared counts grows least, which keeps the levels
even and so nearly always leaves a window that the next piece fills exactly.  Each task
packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meteomart.llm.shipping import ship_package

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_SEQUENCE_BITS = 36  # sequences per task; the task's partition number stands above them


@dataclass
class Piece:
    """``ids`` of one document from its token ``start`` on."""

    doc: object
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class LevelPacker:
    """Places pieces online; :meth:`add` and :meth:`close` return finished windows."""

    size: int
    windows: list[list[list[Piece]]] = field(init=False)

    def __post_init__(self) -> None:
        self.windows = [[] for _ in range(self.size)]  # open ones by fill level
        # What taking a window off a level, and putting one on it, adds to the sum of squares.
        self._off = np.full(self.size + 1, np.inf)
        self._off[0] = 0
        self._on = np.ones(self.size + 1)
        self._on[self.size] = 0  # a full window is no longer open

    def _count(self, level: int) -> None:
        n = len(self.windows[level])
        self._off[level] = 1 - 2 * n if n else np.inf
        self._on[level] = 2 * n + 1

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece of at most ``size`` tokens; the window if that fills it."""
        n = len(piece.ids)
        cost = self._off[:self.size - n + 1] + self._on[n:]
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))  # of equal costs, the fullest window
        window = self.windows[level].pop() if level else []
        window.append(piece)
        if level:
            self._count(level)
        if level + n == self.size:
            return window
        self.windows[level + n].append(window)
        self._count(level + n)
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Cut what is still open into full windows and one last, shorter one."""
        window, room = [], self.size
        for level in range(self.size - 1, 0, -1):
            for piece in (p for w in self.windows[level] for p in w):
                while len(piece.ids):
                    now, rest = piece.ids[:room], piece.ids[room:]
                    window.append(Piece(piece.doc, piece.start, piece.doc_tokens, now))
                    piece = Piece(piece.doc, piece.start + len(now), piece.doc_tokens, rest)
                    room -= len(now)
                    if not room:
                        yield window
                        window, room = [], self.size
        if window:
            yield window


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 1024, end_id: int = 0,
                   max_words: int = 1_000_000) -> DataFrame:
    """One row per piece of a document: where its tokens lie in which sequence.

    A document is its token ids and ``end_id``.  Documents longer than a sequence are cut
    into full sequences and a rest.  Each task leaves at most one sequence that is not
    full.  ``start`` counts the document's tokens before the piece, ``offset`` those of
    the sequence; ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian
    unsigned 32-bit integers.  Null and empty texts are the end id alone.  Rows with
    equal or null ids are packed like any other, and other columns are not read.
    ``max_words`` bounds the words whose ids a worker remembers: fewer take less memory
    and more time, with the same result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from meteomart.llm.tokens import encoder_for  # the worker's module, so words stay known

        encoder, packer = encoder_for(vocabulary, max_words), LevelPacker(size)
        sequence = TaskContext.get().partitionId() << _SEQUENCE_BITS
        rows: list[tuple] = []

        def put(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for p in window:
                rows.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()),
                             p.doc_tokens, sequence, offset))
                offset += len(p.ids)
            sequence += 1

        def table() -> pa.RecordBatch:
            doc, *numbers = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, kind), *[pa.array(n, pa.int64()) for n in numbers]],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            for at in range(0, len(batch), 256):  # only these texts become Python strings
                part = batch.slice(at, 256)
                for doc, ids in zip(part["id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids = np.append(ids, np.uint32(end_id))
                    for start in range(0, len(ids), size):
                        piece = Piece(doc, start, len(ids), ids[start:start + size])
                        if len(piece.ids) < size:
                            piece.ids = piece.ids.copy()  # frees the rest of a long document
                            full = packer.add(piece)
                        else:
                            full = [piece]
                        if full:
                            put(full)
            if rows:
                yield table()
        for window in packer.close():
            put(window)
        if rows:
            yield table()

    ship_package(docs.sparkSession)
    id_kind = docs.select(id_col).dtypes[0][1]
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(run, PIECES.format(id=id_kind)))

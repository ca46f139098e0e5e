"""Store a tokenized corpus as compressed token-id files and read it back.

Ids are Huffman-coded by their counts over the whole corpus.  Files hold the documents in
ascending order of their ids, in blocks that decode independently of each other::

    file   HTOK1 | u32 size | deflated code lengths, a byte per token id | blocks
    block  u32 documents | u64 tokens | u64 payload bytes
           document ids (i64) | 1 where the id is not null (u8) | token counts (u64)
           bit offset of every 256th token (u64) | payload

Numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteomart.llm import files
from meteomart.llm.huffman import CHECKPOINT, Code, code_lengths
from meteomart.llm.shipping import ship_package
from meteomart.session import run_folder

_MAGIC = b"HTOK1"
_BLOCK = "<IQQ"
_BLOCK_TOKENS = 1 << 20
_LIMIT = 16  # bits; more only where a vocabulary has over 2**16 ids in use


def tokenize(docs: DataFrame, vocabulary: str, id_col: str, text_col: str,
             end_id: int | None) -> DataFrame:
    """``(doc_id, ids binary)``: unsigned 32-bit ids, split in two halves of 16 bits so
    that the upper, nearly constant half compresses away."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from meteomart.llm.tokens import encoder_for  # the worker's module, so words stay known

        encoder = encoder_for(vocabulary)
        end = np.array([] if end_id is None else [end_id], np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                ids = [np.append(i, end) for i in encoder.encode(part["text"].tolist())]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [_split(i) for i in ids]})

    ship_package(docs.sparkSession)
    return (docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
            .mapInPandas(run, "doc_id long, ids binary"))


def _split(ids: np.ndarray) -> bytes:
    high = ids >> 16
    return (ids & 0xFFFF).astype("<u2").tobytes() + (high.astype("<u2").tobytes() if high.any() else b"\0")


def _whole(data: bytes) -> np.ndarray:
    if len(data) % 2:
        return np.frombuffer(data[:-1], "<u2").astype(np.uint32)
    low, high = np.frombuffer(data, "<u2").astype(np.uint32).reshape(2, -1)
    return high << 16 | low


def token_counts(tokenized: DataFrame) -> DataFrame:
    """``(id, n)`` over all documents; each task adds up its own counts first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch["ids"]:
                new = np.bincount(_whole(data), minlength=len(total))
                new[:len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    return (tokenized.select("ids").mapInPandas(run, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def _build_code(tokenized: DataFrame) -> Code:
    # At most one row per id of the vocabulary.
    counts = token_counts(tokenized).toPandas()
    dense = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    dense[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return Code(code_lengths(dense, max(_LIMIT, int(len(counts) - 1).bit_length())))


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int | None = 1) -> DataFrame:
    """Tokenize, code and store all documents below ``folder``.

    Returns the list of files ``(part, path, tokens)``; ascending parts hold ascending
    document ids.  A document is its token ids, none for a null or empty text, and then
    ``end_id`` unless that is None.  Rows without an id come first, and rows with equal ids
    are kept in an undefined order.
    """
    spark = docs.sparkSession
    (tokenize(docs, vocabulary, id_col, text_col, end_id)
     .write.option("compression", "zstd").parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")
    lengths = _build_code(ids).lengths

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, path = Code(lengths), files.new_file(f"{folder}/files", ".htok")
        header = zlib.compress(lengths.tobytes())
        held, size, total = [], 0, 0
        with files.create(path) as out:
            out.write(_MAGIC + struct.pack("<I", len(header)) + header)
            for batch in batches:
                for doc, data in zip(batch["doc_id"], batch["ids"]):
                    held.append((doc, _whole(data)))
                    size += len(held[-1][1])
                    if size >= _BLOCK_TOKENS:
                        out.write(_block(code, held))
                        held, total, size = [], total + size, 0
            if held:
                out.write(_block(code, held))
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path],
                            "tokens": [total + size]})

    tie = F.monotonically_increasing_id().alias("tie")
    (ids.select("doc_id", "ids", tie).repartitionByRange("doc_id", "tie")
     .sortWithinPartitions("doc_id", "tie").select("doc_id", "ids")
     .mapInPandas(run, "part long, path string, tokens long").write.parquet(f"{folder}/list"))
    return spark.read.parquet(f"{folder}/list")


def _block(code: Code, docs: list[tuple]) -> bytes:
    ids = np.concatenate([i for _, i in docs])
    payload, offsets = code.encode(ids)
    known = np.array([not pd.isna(d) for d, _ in docs])
    names = np.array([d if k else 0 for (d, _), k in zip(docs, known)], "<i8")
    sizes = np.array([len(i) for _, i in docs], "<u8")
    return b"".join((struct.pack(_BLOCK, len(docs), len(ids), len(payload)), names.tobytes(),
                     known.astype(np.uint8).tobytes(), sizes.tobytes(),
                     offsets.astype("<u8").tobytes(), payload))


def read_blocks(path: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Per block: document ids (None for null), token counts, and all token ids."""
    with files.open_ranges(path) as f:
        magic, size = struct.unpack("<5sI", f.read(9))
        if magic != _MAGIC:
            raise ValueError(f"{path} isn't a token file")
        code = Code(np.frombuffer(zlib.decompress(f.read(size)), np.uint8))
        while head := f.read(struct.calcsize(_BLOCK)):
            docs, tokens, packed = struct.unpack(_BLOCK, head)
            names = np.frombuffer(f.read(8 * docs), "<i8").tolist()
            known = f.read(docs)
            sizes = np.frombuffer(f.read(8 * docs), "<u8").astype(np.int64)
            offsets = np.frombuffer(f.read(-(-tokens // CHECKPOINT) * 8), "<u8")
            yield ([d if k else None for d, k in zip(names, known)], sizes,
                   code.decode(f.read(packed), offsets, tokens))


def read_token_files(listed: DataFrame) -> DataFrame:
    """Per document of the files in :func:`write_token_files`'s list: ``doc_id``, ``start``
    (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                for names, sizes, ids in read_blocks(path):
                    ends = np.cumsum(sizes)
                    data = ids.astype("<u4")
                    yield pd.DataFrame({
                        "doc_id": pd.array(names, "Int64"), "start": start + ends - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": [zlib.crc32(data[b - n:b].tobytes()) for b, n in zip(ends, sizes)]})
                    start += int(ends[-1])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = listed.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    # A number of parts keeps Spark from reading all files in one task because their list is short.
    return (starts.repartition(max(1, listed.count()), "path").select("path", "start")
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_digests(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Store ``docs`` in a fresh run folder and describe each document as read back."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, vocabulary, folder, end_id=end_id))

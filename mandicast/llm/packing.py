"""Harmonic packing of tokenised documents into fixed-length sequences.

A document is cut into pieces whose lengths are the capacity divided by 1, 2,
3 and so on, the largest first. Pieces of one length form a class, and a fixed
number of them fills a sequence, so every worker fills its sequences alone and
nothing is shuffled. Lengths shrink so fast that a document's remainder takes
two or three pieces. Sequences still open when a worker runs out of documents
are emptied and their pieces laid end to end, which leaves one sequence per
worker that is not full.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 1

# How byte-level BPE splits a text before merging: English contractions, words,
# numbers and signs, each with the space before it, and stretches of white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PACKED = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def cut(tokens: int, capacity: int) -> list[int]:
    """Piece lengths for a document, each ``capacity`` divided by a whole number."""
    lengths = [capacity] * (tokens // capacity)
    tokens %= capacity
    while tokens:
        per_sequence = -(-capacity // tokens)
        while capacity // per_sequence > tokens:
            per_sequence += 1
        lengths.append(capacity // per_sequence)
        tokens -= lengths[-1]
    return lengths


class Packer:
    """The sequences one worker fills: ``add`` and ``close`` yield placed pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length in cut(len(ids), self.capacity):
            waiting = self.open[length]
            waiting.append((doc_id, start, ids[start : start + length], len(ids)))
            start += length
            if len(waiting) == self.capacity // length:
                yield from self._place(self.open.pop(length))

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def close(self) -> Iterator[tuple]:
        """Lay the pieces of all open sequences end to end, cut where one is full."""
        batch, room = [], self.capacity
        for length in sorted(self.open, reverse=True):
            for doc_id, start, ids, doc_tokens in self.open[length]:
                while len(ids):
                    batch.append((doc_id, start, ids[:room], doc_tokens))
                    taken = len(batch[-1][2])
                    start, ids, room = start + taken, ids[taken:], room - taken
                    if not room:
                        yield from self._place(batch)
                        batch, room = [], self.capacity
        if batch:
            yield from self._place(batch)
        self.open.clear()


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` vocabulary: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit token ids. Each document ends
    with ``end_id``; a null or empty text is that id alone. Special-token
    strings in a text are ordinary text. Rows are packed as they come: repeated
    rows are packed again, a null ``doc_id`` stays null, other columns are
    left out, and an empty table gives no sequences.
    """

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(
            "documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        placed: list[tuple] = []

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*placed), types)]
            placed.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        names = [field.split()[0] for field in PACKED.split(", ")]
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_ordinary(text.as_py() or "")
                ids.append(end_id)
                placed.extend(packer.add(doc_id, np.array(ids, "<u4")))
                if len(placed) >= 4096:
                    yield rows()
        placed.extend(packer.close())
        if placed:
            yield rows()

    return docs.select("doc_id", "text").mapInArrow(over, PACKED)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, ranks)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

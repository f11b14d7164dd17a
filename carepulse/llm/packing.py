"""Packing tokenized documents into training sequences of a fixed length.

Every task packs its own documents in one pass by best fit with a bounded number of open sequences. The free
spaces of the open ones are bits of an integer, so the tightest that holds a piece is found by a shift. When too
many are open, the fullest closes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.tokens import default_tokenizer, encoded

TEXTS_AT_ONCE = 1024
PIECES = "_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """Sequences that still have room, by free space; ``place`` gives (sequence, offset) for a piece."""

    def __init__(self, size: int, most_open: int, first_sequence: int = 0):
        self.size, self.most_open, self.next = size, most_open, first_sequence
        self.bits, self.count = 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.bits &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        room = self.bits >> length
        if room:
            space = length + (room & -room).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.next
            self.next += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.bits |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - space


def _packer(tokenizer: str, size: int, separator: int, most_open: int):
    end = np.array([separator], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoded(part.column(1), tokenizer)):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, piece, a, b - a, ids[4 * a:4 * b], *bins.place(b - a)))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 1024, separator: int = 2,
                   most_open: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    Returns (id, piece, start, length, ids, sequence_id, offset); ids are little-endian unsigned 32-bit. A
    document is its text's ids and then ``separator``; a null or empty text is the separator alone. Only longer
    documents are cut, and their first piece is the short one, so all others fill a sequence. Repeated rows are
    packed as often as they occur, and a null id stays null. An empty table gives no pieces. Columns other than
    the two named play no part. At most ``most_open`` sequences have room at a time in each task.
    """
    pack = _packer(tokenizer or default_tokenizer(), size, separator, most_open)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES).withColumnRenamed("_id", id_col)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the corpus documents goes in training sequences, with a checksum for each piece."""
    return pack_documents(corpus_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

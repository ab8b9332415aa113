"""Token files: concatenated ids with Elias-Fano encoded document boundaries.

A token file is a folder of blocks in Parquet, so that any store Spark reaches can hold it.
A block has the ids of consecutive documents as one array, 2 bytes each where the
vocabulary allows it, and the ends of its documents as an Elias-Fano sequence: the low bits
of each end packed side by side, the high bits as unary gaps. With n ends up to u this
takes about n * (2 + log2(u / n)) bits, against 64 n for a table of offsets.
"""

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.encode import encoder_of, token_table
from eventloom.llm.texts import id_and_text, map_rows

# A block is closed once it holds this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
# Every so many ends the position of one in the high bits is kept, for select().
SELECT_STEP = 256

BLOCK_SCHEMA = (
    "part int, part_offset long, doc_ids array<long>, id_bytes int, ids binary, n_ids long,"
    " low_width int, low binary, high binary, hints binary"
)


class EliasFano:
    """A non-decreasing sequence of whole numbers in near-minimal space."""

    def __init__(self, n: int, low_width: int, low: bytes, high: bytes, hints: bytes):
        self.n, self.low_width, self.low, self.high, self.hints = n, low_width, low, high, hints

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, width, pack(bits), pack(unary), ones[::SELECT_STEP].astype("<u4").tobytes())

    def _low(self, i: int) -> int:
        first = i * self.low_width
        last = first + self.low_width
        word = int.from_bytes(self.low[first // 8 : (last + 7) // 8], "little")
        return (word >> first % 8) & ((1 << self.low_width) - 1)

    def select(self, i: int) -> int:
        """The i-th value, from the nearest hint and at most SELECT_STEP ones after it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int.from_bytes(self.hints[i // SELECT_STEP * 4 :][:4], "little")
        left, byte = i % SELECT_STEP, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return (one - i << self.low_width) | self._low(i)

    def values(self) -> np.ndarray:
        """All values at once."""
        unary = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        high = np.flatnonzero(unary)[: self.n] - np.arange(self.n)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_width]
        low = bits.reshape(self.n, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))
        return (high.astype(np.int64) << self.low_width) | low


def write_token_file(
    docs: DataFrame, path: str, tokenizer: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encodes every document, appends ``end_id`` and writes the ids in ascending doc_id order.

    A null or empty text is a document of ``end_id`` alone. Null doc_ids come first and
    repeated rows are written as often as they occur. An empty table gives an empty file.
    """

    largest = max(len(token_table(tokenizer)) - 1, end_id)

    def blocks(given):
        encoder = encoder_of(tokenizer)
        part, written = TaskContext.get().partitionId(), 0
        kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        end = int(end_id).to_bytes(4, "little")
        doc_ids, ids, lengths, held = [], [], [], 0

        def block():
            whole = np.frombuffer(b"".join(ids), "<u4").astype(kind)
            ends = EliasFano.of(np.cumsum(lengths))
            return (part, written, doc_ids, kind.itemsize, whole.tobytes(), len(whole)) + (
                ends.low_width, ends.low, ends.high, ends.hints,
            )

        for doc_id, text in given:
            own = encoder.encode(text) + end
            if held and held + len(own) // 4 > BLOCK_IDS:
                yield block()
                doc_ids, ids, lengths, held, written = [], [], [], 0, written + held
            doc_ids.append(doc_id)
            ids.append(own)
            lengths.append(len(own) // 4)
            held += lengths[-1]
        if held:
            yield block()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, blocks, BLOCK_SCHEMA, lambda row: len(row[4])).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` per document.

    ``ids`` are little-endian unsigned 32-bit integers and include the end id.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written partition: their sums give each partition's place in the whole.
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    starts, total = [], 0
    for part, size in sizes:
        starts.append((part, total))
        total += size
    parts = spark.createDataFrame(starts, "part int, part_start long")
    def documents(given):
        for part_start, offset, doc_ids, id_bytes, ids, width, low, high, hints in given:
            ends = EliasFano(len(doc_ids), width, low, high, hints).values()
            whole = np.frombuffer(ids, f"<u{id_bytes}").astype("<u4").tobytes()
            for doc_id, start, end in zip(doc_ids, np.append(0, ends).tolist(), ends.tolist()):
                yield doc_id, part_start + offset + start, end - start, whole[4 * start : 4 * end]

    placed = blocks.join(F.broadcast(parts), "part").select(
        "part_start", "part_offset", "doc_ids", "id_bytes", "ids", "low_width", "low", "high", "hints"
    )
    return map_rows(placed, documents, "doc_id long, start long, n_tokens long, ids binary", lambda r: len(r[3]))

"""Token ids in bit-packed files with random access.

A shard file holds the ids of consecutive documents, each id in the fewest
bits that fit the vocabulary.  Its layout (all integers little-endian):

    8 bytes    magic ``IDBITS01``
    payload    blocks of ``BLOCK`` ids, most significant bit first, each block
               padded to a whole byte
    footer     block offsets (uint64, one more than there are blocks),
               first id of each document (uint64, one more than there are documents),
               document ids (int64), and whether each is known (uint8)
    24 bytes   number of blocks, number of documents, bits per id (uint64 each)

A reader takes the footer, then only the blocks that a document touches, and
unpacks them with numpy.  A task writes its file under a name of its own and
the table of shards lists only files of tasks that ended well, so a task that
runs again after a lost executor leaves at most a file that nobody reads.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.llm.encoding import encoder
from circlens.llm.storage import documents, scratch_folder

MAGIC = b"IDBITS01"
BLOCK = 65_536
#: Texts encoded together.
TEXTS = 256
SHARDS = "path string, first_doc_id long, n_docs long, n_ids long"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, padded to a whole byte."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    as_bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(as_bits[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype("<u4")
    as_bits = np.zeros((count, 32), np.uint8)
    as_bits[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(as_bits, axis=1).view(">u4").ravel().astype("<u4")


class ShardWriter:
    """Writes one shard file, holding no more than a block of ids and the footer in memory."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.rest, self.n_rest = [], 0
        self.offsets, self.starts, self.doc_ids, self.known = [len(MAGIC)], [0], [], []
        stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.starts.append(self.starts[-1] + len(ids))
        self.doc_ids.append(doc_id or 0)
        self.known.append(doc_id is not None)
        self.rest.append(ids)
        self.n_rest += len(ids)
        if self.n_rest >= BLOCK:
            ids = np.concatenate(self.rest)
            whole = self.n_rest - self.n_rest % BLOCK
            for at in range(0, whole, BLOCK):
                self._block(ids[at:at + BLOCK])
            self.rest, self.n_rest = [ids[whole:]], self.n_rest - whole

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if self.n_rest:
            self._block(np.concatenate(self.rest))
        for values, kind in ((self.offsets, "<u8"), (self.starts, "<u8"), (self.doc_ids, "<i8"), (self.known, "u1"),
                             ([len(self.offsets) - 1, len(self.doc_ids), self.bits], "<u8")):
            self.stream.write(np.array(values, kind).tobytes())


class ShardReader:
    """Random access to the documents of one shard file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n_blocks, n_docs, self.bits = (int(x) for x in np.frombuffer(source.read_at(24, size - 24), "<u8"))
        length = 8 * (n_blocks + 1) + 8 * (n_docs + 1) + 9 * n_docs
        footer = source.read_at(length, size - 24 - length)
        self.offsets = np.frombuffer(footer, "<u8", n_blocks + 1).astype(np.int64)
        self.starts = np.frombuffer(footer, "<u8", n_docs + 1, 8 * (n_blocks + 1)).astype(np.int64)
        at = 8 * (n_blocks + n_docs + 2)
        known = np.frombuffer(footer, "u1", n_docs, at + 8 * n_docs)
        self.doc_ids = [int(d) if k else None for d, k in zip(np.frombuffer(footer, "<i8", n_docs, at), known)]
        self.cached: tuple[int, np.ndarray] = (-1, np.empty(0, "<u4"))

    def _block(self, k: int) -> np.ndarray:
        if self.cached[0] != k:
            data = self.source.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k]))
            self.cached = k, unpack(data, self.bits, int(min(BLOCK, self.starts[-1] - k * BLOCK)))
        return self.cached[1]

    def ids(self, document: int) -> np.ndarray:
        """The ids of the ``document``-th document of the shard."""
        start, end = self.starts[document], self.starts[document + 1]
        parts = [self._block(k)[max(0, start - k * BLOCK):end - k * BLOCK]
                 for k in range(start // BLOCK, -(-end // BLOCK))]
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, keeps_space: bool = True) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    ``end_id`` ends every document.  Returns the table of shards (path, first_doc_id,
    n_docs, n_ids), also kept in ``folder``/shards.  A missing text counts as
    empty, documents without doc_id come first, and documents that share a
    doc_id follow each other in the order of their texts.  An empty table makes no shard.
    Spark's shuffle partitions are the shards.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, keeps_space)
        bits = bits_for(max(encode.tokenizer.get_vocab_size(), end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        writer = None
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                if writer is None:
                    filesystem, base = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
                    filesystem.create_dir(base, recursive=True)
                    name = f"ids-{uuid.uuid4().hex}.bits"
                    stream = filesystem.open_output_stream(f"{base}/{name}")
                    writer = ShardWriter(stream, bits)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode.encode(part.column(1).to_pylist())):
                    writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if writer:
            writer.close()
            stream.close()
            first = writer.doc_ids[0] if writer.known[0] else None
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{name}"], "first_doc_id": pa.array([first], pa.int64()),
                "n_docs": pa.array([len(writer.doc_ids)], pa.int64()), "n_ids": pa.array([writer.starts[-1]], pa.int64()),
            })

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, SHARDS).write.parquet(f"{folder}/shards")
    return spark.read.schema(SHARDS).parquet(f"{folder}/shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Every document of ``shards``: doc_id, start (ids before it in all shards), n_tokens and ids_crc32
    (checksum of its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                filesystem, name = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
                with filesystem.open_input_file(name) as source:
                    shard = ShardReader(source)
                    sums = [zlib.crc32(shard.ids(k).tobytes()) for k in range(len(shard.doc_ids))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard.doc_ids, pa.int64()), "start": shard.starts[:-1] + before,
                    "n_tokens": np.diff(shard.starts), "ids_crc32": pa.array(sums, pa.int64()),
                })

    # One row a shard: a running sum over them all is small.
    in_order = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_ids").over(in_order), F.lit(0)).alias("before"))
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_ids_query(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as bit-packed ids of the byte-level vocabulary, read back from the files."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_shards(documents(spark, data_dir), scratch_folder(spark, "packed-ids"), tokenizer, end_id=0)
    return read_shards(shards)

"""Token-id files for training: independent zstandard frames that can be read one document at a time.

A file is a sequence of zstandard frames, each holding the ids of some whole documents as
little-endian unsigned 32-bit integers.  Two skippable frames follow: the document index (an Arrow
stream of id, frame and number of tokens), and the seek table of the zstandard seekable format with
each frame's compressed size, size and checksum.  Any zstandard tool unpacks the ids.

A folder of such files has a ``manifest`` table that lists them in order.  Only listed files count, so
a task that is retried or runs twice leaves no documents twice.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestgate.llm.text import text_slices
from ingestgate.llm.tokens import with_end, wordwise_tokenizer

FRAME_TOKENS = 1 << 18

# Numbers fixed by the zstandard formats: two skippable frames' magics, the seek table's magic, and its flag for checksums.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TokenFileWriter:
    """Writes documents in the order given; ``out`` needs ``write`` only."""

    def __init__(self, out, level: int = 3):
        self.out = out
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int, int]] = []
        self.index: list[pa.RecordBatch] = []
        self.n_docs = self.n_tokens = 0

    def write(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Add documents; those of row ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        row, frame_of = 0, np.zeros(len(doc_ids), np.int64)
        while row < len(doc_ids):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + FRAME_TOKENS, "right")) - 1)
            data = ids[bounds[row] : bounds[end]].astype("<u4").tobytes()
            packed = self.compressor.compress(data)
            self.out.write(packed)
            frame_of[row:end] = len(self.frames)
            self.frames.append((len(packed), len(data), checksum(data)))
            row = end
        self.index.append(pa.RecordBatch.from_arrays([doc_ids, pa.array(frame_of), pa.array(np.diff(bounds))], ["id", "frame", "n_tokens"]))
        self.n_docs += len(doc_ids)
        self.n_tokens += int(bounds[-1])

    def finish(self) -> None:
        index = io.BytesIO()
        if self.index:
            with pa.ipc.new_stream(index, self.index[0].schema) as stream:
                for batch in self.index:
                    stream.write_batch(batch)
        self._skippable(INDEX_MAGIC, index.getvalue())
        entries = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        self._skippable(SEEK_TABLE_MAGIC, entries + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC))

    def _skippable(self, magic: int, content: bytes) -> None:
        self.out.write(struct.pack("<II", magic, len(content)) + content)


class TokenFile:
    """Random access to a token file; ``source`` needs ``seek`` and ``read``."""

    def __init__(self, source):
        self.source = source
        source.seek(-9, io.SEEK_END)
        n_frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        source.seek(-9 - 12 * n_frames, io.SEEK_END)
        self.frames = np.frombuffer(source.read(12 * n_frames), "<u4").reshape(-1, 3)
        self.starts = np.concatenate(([0], np.cumsum(self.frames[:, 0], dtype=np.int64)))
        source.seek(int(self.starts[-1]))
        _, size = struct.unpack("<II", source.read(8))
        self.index = pa.ipc.open_stream(source.read(size)).read_all().combine_chunks().to_batches()[0] if size else None

    def frame(self, k: int) -> np.ndarray:
        """Ids of one frame, after its checksum was compared."""
        packed_size, size, expected = map(int, self.frames[k])
        self.source.seek(int(self.starts[k]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(packed_size), max_output_size=size)
        if len(data) != size or checksum(data) != expected:
            raise ValueError(f"frame {k} is damaged")
        return np.frombuffer(data, "<u4")

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Document ids, token ids and bounds, frame by frame."""
        if self.index is None:
            return
        frame_of, n_tokens = self.index["frame"].to_numpy(), self.index["n_tokens"].to_numpy()
        rows = np.searchsorted(frame_of, np.arange(len(self.frames) + 1))
        for k, (a, b) in enumerate(zip(rows, rows[1:], strict=False)):
            yield self.index["id"].slice(a, b - a), self.frame(k), np.concatenate(([0], np.cumsum(n_tokens[a:b])))

    def document(self, doc_id) -> np.ndarray:
        """Ids of the first document with this id; unpacks its frame only."""
        row = pa.compute.index(self.index["id"], doc_id).as_py() if self.index is not None else -1
        if row < 0:
            raise KeyError(doc_id)
        frame_of, n_tokens = self.index["frame"].to_numpy(), self.index["n_tokens"].to_numpy()
        first = int(np.searchsorted(frame_of, frame_of[row]))
        start = int(n_tokens[first:row].sum())
        return self.frame(int(frame_of[row]))[start : start + int(n_tokens[row])]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise all documents and write them to ``folder`` in ascending id order, one file per partition.

    ``folder`` must be new and reachable from all executors.  A null or empty text is a document of
    one end token; rows with equal ids are documents of their own, null ids come first; other
    columns are ignored.  Without rows the manifest is empty.
    """
    definition = Path(tokenizer_file).read_text()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, name, out = wordwise_tokenizer(definition), f"{uuid.uuid4().hex}.zst", None
        target, path = file_system(folder)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                if out is None:
                    target.create_dir(path, recursive=True)
                    out = target.open_output_stream(f"{path}/{name}", compression=None)
                    writer = TokenFileWriter(out)
                writer.write(batch["id"].slice(texts.first_row, len(texts)), *with_end(*tokenizer.encode(texts), end_id))
        if out is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens]})

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = chosen.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(write, "part bigint, file string, n_docs bigint, n_tokens bigint").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every document of a folder of token files: ``id``, ``start`` (tokens of all documents before it) and ``ids``.

    One task reads one file, frame by frame.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = file_system(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with source.open_input_file(f"{path}/{name}") as f:
                    for doc_ids, ids, bounds in TokenFile(f).documents():
                        binary = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(bounds[:-1] + start), binary], ["id", "start", "ids"])
                        start += int(bounds[-1])

    return files.repartition(max(1, manifest.count())).mapInArrow(read, f"id {id_type}, start bigint, ids binary")

"""Compressed binary token ID files with random access for training jobs.

The high bits of token IDs have much lower entropy than the low bits, so each fixed-size chunk of IDs
is transposed into byte planes or bit planes, and each plane is compressed separately with zstandard.
The file layout is (little-endian):

    chunk data: the planes of each chunk, least significant first, one zstandard frame per plane
    chunk index: int64 offset of each frame, plus the end offset of the last frame
    document index: int64 ID, uint8 non-null ID flag and int64 token count for each document
    footer: see `FOOTER_FORMAT`

An output directory contains one file per shard and a Parquet `manifest` that records their order. Each
task attempt writes to a unique file and Spark commits the manifest, so orphaned files from a lost
executor are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from math import ceil
from typing import BinaryIO, Literal
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidyard.filesystem import Location
from bidyard.llm.batches import with_memory_release, prefix_sums
from bidyard.llm.tokens import (
    SHARD_BYTES,
    Document,
    Encoding,
    read_shards,
    build_token_shards,
)

PlaneLayout = Literal["byte", "bit"]

# Chunk index offset, document count, token count, IDs per chunk, bytes per ID, planes per chunk, `MAGIC`.
FOOTER_FORMAT = "<qqqiBB8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
MAGIC = b"IDPLANE1"

DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("named", "?"), ("n_tokens", "<i8")])

MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_tokens long"

# Target number of token IDs that a read task decodes per batch.
IDS_PER_READ = 2 << 20


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    encoding: Encoding,
    plane_layout: PlaneLayout = "byte",
    chunk_ids: int = 1 << 16,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write each document's token IDs, followed by the EOS token, in ascending `doc_id` order.

    `output_dir` must not already contain a manifest and must be on a file system that PyArrow can open on
    the executors. Null or empty text produces only the EOS token, and long text spans multiple chunks.
    Null `doc_id` values sort first, and ties are broken by text hash. All rows are written, including
    duplicates. Extra columns are ignored, and empty input produces an empty manifest.
    """
    base_uri = Location(documents.sparkSession, output_dir).uri
    id_dtype = encoding.id_type()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_documents in read_shards(batches, id_dtype):
            fs, path = FileSystem.from_uri(base_uri)
            filename = f"tokens-{shard:06d}-{uuid4().hex}.bin"
            with fs.open_output_stream(f"{path}/{filename}") as file:
                n_documents, n_tokens = write_token_file(
                    file, shard_documents, id_dtype, plane_layout, chunk_ids
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "file": filename,
                        "n_documents": n_documents,
                        "n_tokens": n_tokens,
                    }
                ]
            )

    shards = build_token_shards(documents, encoding, id_dtype, shard_bytes)
    shards.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32) per document."""
    base_uri = Location(spark, input_dir).uri
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    # An unpartitioned window is safe: the manifest has one row per shard, so at most `MAX_SHARDS` rows.
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    files = manifest.withColumn("before", shard_offset).repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_token_file(f"{base_uri}/{entry['file']}") as file:
                yield from _read_document_batches(file, entry["before"])

    return files.mapInArrow(
        with_memory_release(read_partition),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def write_token_file(
    file: BinaryIO,
    documents: Iterable[Document],
    id_dtype: np.dtype,
    plane_layout: PlaneLayout,
    chunk_ids: int,
) -> tuple[int, int]:
    """Stream `documents` to a single file and return the document and token counts."""
    plane_count = id_dtype.itemsize * {"byte": 1, "bit": 8}[plane_layout]
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    chunk_bytes = chunk_ids * id_dtype.itemsize
    entries, frame_sizes, buffer = [], [], bytearray()

    def write_chunk() -> None:
        for plane in _to_planes(
            np.frombuffer(buffer[:chunk_bytes], id_dtype), plane_count
        ):
            frame_sizes.append(file.write(compressor.compress(plane.tobytes())))
        del buffer[:chunk_bytes]

    for doc_id, ids in documents:
        entries.append((doc_id or 0, doc_id is not None, len(ids)))
        buffer += ids.tobytes()
        while len(buffer) >= chunk_bytes:
            write_chunk()
    if buffer:
        write_chunk()

    frame_offsets = prefix_sums(frame_sizes)
    doc_index = np.array(entries, DOCUMENT_ENTRY)
    n_tokens = int(doc_index["n_tokens"].sum())
    file.write(frame_offsets.astype("<i8").tobytes())
    file.write(doc_index.tobytes())
    chunk_layout = chunk_ids, id_dtype.itemsize, plane_count
    file.write(
        struct.pack(
            FOOTER_FORMAT,
            frame_offsets[-1],
            len(doc_index),
            n_tokens,
            *chunk_layout,
            MAGIC,
        )
    )
    return len(doc_index), n_tokens


class TokenFile:
    """Random-access token file reader that does not require Spark. `documents` holds the document index."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(FOOTER_BYTES, max(file.size() - FOOTER_BYTES, 0))
        if not footer.endswith(MAGIC):
            raise ValueError("Not a complete token file.")
        index_offset, n_documents, self.n_tokens, *chunk_layout, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        self._chunk_ids, bytes_per_id, self._plane_count = chunk_layout
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        n_frames = ceil(self.n_tokens / self._chunk_ids) * self._plane_count
        index_data = file.read_at(file.size() - index_offset, index_offset)
        self._positions = np.frombuffer(index_data, "<i8", n_frames + 1)
        self.documents = np.frombuffer(
            index_data, DOCUMENT_ENTRY, n_documents, self._positions.nbytes
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions [`start`, `end`), fetching only the chunks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"Ids {start} to {end} of {self.n_tokens}")
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(chunk_idx)
            for chunk_idx in range(first_chunk, ceil(end / self._chunk_ids))
        ]
        return np.concatenate([np.empty(0, self._id_type), *chunks])[
            offset : offset + end - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        offsets = self._positions[chunk_idx * self._plane_count :][
            : self._plane_count + 1
        ]
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = [
            zstandard.decompress(compressed[start:end])
            for start, end in pairwise(offsets - offsets[0])
        ]
        planes = np.frombuffer(b"".join(frames), np.uint8).reshape(
            self._plane_count, -1
        )
        return _from_planes(planes, self._id_type)[: self._chunk_ids]


@contextmanager
def open_token_file(address: str) -> Iterator[TokenFile]:
    """Open a token file from a URI or an absolute path."""
    fs, path = FileSystem.from_uri(address)
    with fs.open_input_file(path) as file:
        yield TokenFile(file)


def _to_planes(ids: np.ndarray, plane_count: int) -> np.ndarray:
    id_bytes = ids.view(np.uint8).reshape(len(ids), -1)
    if plane_count == ids.itemsize:
        return id_bytes.T
    return np.packbits(
        np.unpackbits(id_bytes, axis=1, bitorder="little").T, axis=1, bitorder="little"
    )


def _from_planes(planes: np.ndarray, id_dtype: np.dtype) -> np.ndarray:
    """Invert `_to_planes`. With bit planes, the result is padded with up to seven trailing zeros."""
    if len(planes) > id_dtype.itemsize:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, bitorder="little"), axis=0, bitorder="little"
        )
    return np.stack(list(planes), axis=1).view(id_dtype).ravel()


def _read_document_batches(
    file: TokenFile, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    doc_offsets = prefix_sums(file.documents["n_tokens"])
    batch_starts = np.unique(doc_offsets[:-1] // IDS_PER_READ, return_index=True)[1]
    for start, end in pairwise([*batch_starts, len(file.documents)]):
        entries = file.documents[start:end]
        offsets = doc_offsets[start : end + 1]
        ids = file.read(offsets[0], offsets[-1]).astype("<u4")
        buffers = [
            None,
            pa.py_buffer(((offsets - offsets[0]) * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["named"]),
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(entries), buffers),
            }
        )

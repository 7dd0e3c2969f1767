"""Plain and gzipped WARC file I/O, for ingesting into a content-addressed archive and exporting to other tools."""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BufferedReader
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.llm.batches import BATCH_BYTES
from bidyard.llm.warc import BLANK_LINE, LINE_END

CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `input_dir` into a binary `record` column. Each file is streamed by one task, which fails on corrupt input."""
    files = spark.read.load(input_dir, format="binaryFile", recursiveFileLookup=True)
    return files.select("_metadata.file_path").mapInArrow(_read_files, "record binary")


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the binary `record` column as gzipped files in a new directory, using Spark's commit protocol."""
    # The text writer passes bytes through unchanged, and `lineSep` restores the stripped record terminator.
    stripped_record = F.substr(
        "record", F.lit(1), F.length("record") - len(BLANK_LINE)
    ).cast("string")
    records.select(stripped_record).dropna().write.text(
        output_dir, compression="gzip", lineSep=BLANK_LINE
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = FileSystem.from_uri(uri)
        with BufferedReader(fs.open_input_stream(path)) as file:
            buffer, buffered_bytes = [], 0
            for record in _parse_records(file, uri):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES or not file.peek(1):
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0


def _parse_records(file: BinaryIO, uri: str) -> Iterator[bytes]:
    line_end = LINE_END.encode()
    record_end = BLANK_LINE.encode()
    while version_line := file.readline():
        header = b"".join(
            [version_line, *takewhile(lambda line: line != line_end, file), line_end]
        )
        length_match = CONTENT_LENGTH.search(header)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{uri} holds something other than a WARC record: {header[:80]!r}"
            )
        block = file.read(int(length_match[1]))
        if file.read(len(record_end)) != record_end:
            raise ValueError(
                f"{uri} holds a record that is cut short or has a wrong length."
            )
        yield header + block + record_end

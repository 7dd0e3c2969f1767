"""Five-stage pipeline that turns raw documents into packed training sequences. Part of `bidyard.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is
checkpointed to Parquet and read back by the next stage, so a failure loses at most one stage of work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidyard.llm.corpus import read_table
from bidyard.llm.decontamination import decontaminate
from bidyard.llm.line_dedup import dedup_lines
from bidyard.llm.near_dedup import drop_near_duplicates
from bidyard.llm.packing import pack_documents
from bidyard.llm.quality import filter_quality
from bidyard.llm.queries import load_training_encoding
from bidyard.llm.stages import StageCheckpointStore
from bidyard.scratch import new_scratch_path
from bidyard.sources.tables import Tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. Other rows, including duplicates and rows with a null id, are evaluated
    on their full text, and those that pass are returned unchanged. Empty input yields empty output.
    """
    return filter_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the one with the largest id.

    All rows are kept, even if their text becomes empty, and `n_chars` is recomputed if present. Null texts
    remain null, and long texts are not truncated. Rows with the same id, including null, count as one
    document. Other columns pass through. Empty input yields empty output.
    """
    cleaned = dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each connected component.

    Documents are connected if their SimHashes over 3-word shingles are within Hamming distance 2.
    Null and empty texts form one component, and long texts are not truncated. Identical rows are
    deduplicated, and null ids sort last. All columns pass through. Empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept, as are all rows if the benchmark is empty. Every row is checked on its full
    text, including duplicates and rows with a null id. All columns pass through. Empty input yields empty output.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per segment with its token ids and their checksum.

    A null or empty text encodes to just the EOS token, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored. Empty input yields empty output.
    """
    return pack_documents(docs, load_training_encoding()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on `documents`, checkpointing each to a subdirectory of `output_dir` named after the stage.

    A rerun with the same `output_dir` resumes after the last completed stage, and fails if the input
    files have changed.
    """
    input_fingerprint = Tables(spark, sf_dir).fingerprint(["documents", "benchmark"])
    checkpoints = StageCheckpointStore(
        spark, output_dir or new_scratch_path(spark, "corpus"), str(input_fingerprint)
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.get(name, partial(stage, spark, docs, sf_dir))
    return docs

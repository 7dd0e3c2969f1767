from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from bidyard.cli import main
from bidyard.errors import JobError
from bidyard.llm import queries
from bidyard.sources.store import TableStore
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_documents,
    make_documents_df,
    generate_text,
    make_arrow_table,
    split_words,
)

FOOTER = "Subscribe to the newsletter for more of the same."
ITEM = generate_text(99, 25)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        make_arrow_table([(1, ITEM)], "item_id"), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(
    spark, folder, output_dir, plain_ids
):
    rows = [
        (1, f"{generate_text(11, 80)}\n{FOOTER}"),
        (2, generate_text(11, 80)),
        (3, f"{generate_text(13, 80)} {ITEM}\n{FOOTER}"),
        (4, f"{generate_text(14, 80)}\n{FOOTER}"),
        (5, "Too short."),
        # Synthetic corrupted text. It would retain the footer if it reached the stage that deduplicates it.
        (6, "### ".join(split_words(generate_text(16, 200))) + f"\n{FOOTER}"),
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder, output_dir).collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [{row.doc_id for row in df.collect()} for df in stage_dfs] == [
        {1, 2, 3, 4},
        {1, 2, 3, 4},
        {1, 3, 4},
        {1, 4},
    ]
    assert all(
        df.dtypes == documents_df.dtypes
        and df.where("n_chars != length(text)").isEmpty()
        for df in stage_dfs
    )
    expected = {1: len(plain_ids(generate_text(11, 80))), 4: len(plain_ids(rows[3][1]))}
    assert {piece.doc_id: piece.length for piece in pieces} == expected


@pytest.mark.parametrize("number, kept", list(enumerate([8, 15, 10, 15, 15])))
def test_stage_handles_edge_case_rows(spark, folder, number, kept):
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    result_df = corpus_pipeline.STAGES[number][1](spark, documents_df, folder)
    if number == len(corpus_pipeline.STAGES) - 1:
        assert result_df.where("start = 0").count() == kept
    else:
        assert (len(result_df.collect()), result_df.dtypes) == (
            kept,
            documents_df.dtypes,
        )


def test_empty_input_returns_no_rows(spark, folder):
    pq.write_table(make_arrow_table([]), f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_rerun_resumes_after_last_completed_stage_unless_input_changed(
    spark, folder, output_dir, monkeypatch
):
    input_counts = []

    def drop_first_row(spark, documents_df, sf_dir):
        input_counts.append(documents_df.count())
        if len(input_counts) == 2:
            return documents_df.withColumn(
                "text", F.raise_error("disk full").cast("string")
            )
        return documents_df.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_row) for name in "abc"]
    )
    pq.write_table(make_arrow_table(enumerate("vwxyz")), f"{folder}/documents.parquet")
    with pytest.raises(PySparkException, match="disk full"):
        corpus_pipeline.run(spark, folder, output_dir)
    for _ in range(2):
        assert sorted(corpus_pipeline.run(spark, folder, output_dir).collect()) == [
            (3, "y"),
            (4, "z"),
        ]
    assert input_counts == [5, 4, 4, 3]

    pq.write_table(
        make_arrow_table([(2, FOOTER)], "item_id"), f"{folder}/benchmark.parquet"
    )
    for existing_dir in (output_dir, folder):
        with pytest.raises(JobError, match="new output folder"):
            corpus_pipeline.run(spark, folder, existing_dir)


def test_cli_runs_single_operator(spark, sample, output_dir, monkeypatch):
    monkeypatch.setattr("bidyard.cli.build_session", lambda master: spark)
    assert (
        main(
            [
                "quality_verdicts",
                "--data-dir",
                sample,
                "--output-dir",
                output_dir,
                "--show",
                "0",
            ],
            [queries],
        )
        == 0
    )
    assert TableStore(spark, output_dir).read("quality_verdicts").count() == len(
        read_documents(sample)
    )

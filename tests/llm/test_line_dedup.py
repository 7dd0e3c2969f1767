from __future__ import annotations

from collections import defaultdict
from math import inf
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

from bidyard.llm import queries
from bidyard.llm.line_dedup import (
    dedup_lines,
    build_keep_bitmaps,
    pack_bitmap,
    unpack_bitmap,
)
from bidyard.llm.queries_sql import DEDUPLICATED_LINES_SQL
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    Document,
    ascii_lower,
    read_documents,
    make_documents_df,
    make_arrow_table,
    expected_full_rows,
)
from tests.support.tables import assert_same_rows

FOOTER = "All rights réserved."
SHORT = "nineteen characters"
RARE = "This line is in two documents."
HAND_MADE = [
    (1, f"one\n \t{FOOTER.replace('All', 'ALL')}\r\n{SHORT}\n{RARE}\n{RARE}"),
    (2, f"{FOOTER}\n{FOOTER}"),
    (3, f"{FOOTER}\n{SHORT}\n{FOOTER}\n{RARE}\n"),
    (4, f"{SHORT}\n{FOOTER.upper()}"),
]


def remove_common_lines(rows: list[Document], min_documents: int) -> list[Document]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        max_doc_id = max(doc_ids, key=lambda x: -inf if x is None else x)
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or doc_id == max_doc_id
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    return [
        (
            row_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(row_id, line)
            ),
        )
        for row_id, text in rows
    ]


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    expected = [(1, f"one\n{SHORT}\n{RARE}\n{RARE}"), (2, ""), *HAND_MADE[2:]]
    assert_same_rows(
        dedup_lines(make_documents_df(spark, HAND_MADE)), expected_full_rows(expected)
    )


def test_bitmaps_encode_kept_lines_compactly(spark):
    bitmaps = build_keep_bitmaps(make_documents_df(spark, HAND_MADE)).collect()
    bits = {
        row.doc_id: unpack_bitmap(row.keep)[: row.n_lines].tolist() for row in bitmaps
    }
    assert bits == {1: [1, 0, 1, 1, 1], 2: [0, 0]}
    assert len(pack_bitmap(1_000_000, [5, 77_777])) < 200


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_result_matches_sql(spark, sample, tmp_path, source):
    table = make_arrow_table(
        {
            "sample": read_documents(sample),
            "odd": EDGE_CASE_DOCUMENTS + HAND_MADE,
            "empty": [],
        }[source]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = (
        duckdb.connect()
        .register("documents", table)
        .sql(DEDUPLICATED_LINES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(queries.deduplicated_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("min_documents", [2, 3, 5])
def test_deduplicates_lines_across_slice_and_batch_boundaries(
    spark, scattered, min_documents
):
    rng = Random(min_documents)
    lines = [f"A line that is long enough, number {i}" for i in range(150)] + [
        FOOTER
    ] * 70
    doc_ids = [None, *range(-30, 40)]
    rows = [
        (rng.choice(doc_ids), "\n".join(rng.choices(lines, k=6) * rng.randint(1, 2)))
        for _ in range(120)
    ]
    rows += rows[:5] + EDGE_CASE_DOCUMENTS
    cleaned = dedup_lines(make_documents_df(spark, rows), min_documents=min_documents)
    assert_same_rows(
        cleaned, expected_full_rows(remove_common_lines(rows, min_documents))
    )

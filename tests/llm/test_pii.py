"""All names, numbers and addresses in these tests are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from bidyard.llm import queries
from bidyard.llm.pii import find_personal_data, train_span_classifier
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_native,
    read_documents,
    make_documents_df,
    make_arrow_table,
)
from tests.support.tables import assert_same_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    *"a_ .-+@()\n😀\x01٣",
    *"0 7 25 255 256 0001 1.2 .3.4 10.0.0.1 a@b.c x.y +49 555 123456789 4111111111111111 0000-0000-0000".split(),
]


def compute_base_report(doc_id: int | None, text: str | None) -> tuple:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASE_DETECTORS.items())
        for match in re.finditer(
            pattern, text if text and re.search("[@0-9]", text) else ""
        )
        if is_valid(match[0])
    ]
    counts = [
        sum(rank == match_rank for _, match_rank, _ in matches)
        for rank in range(len(BASE_DETECTORS))
    ]
    return (
        doc_id,
        *counts,
        sha256(",".join(span for *_, span in sorted(matches)).encode()).hexdigest(),
    )


def detect_pii_values(
    spark, texts: list[str], classifier=None
) -> list[list[tuple[str, str]]]:
    spans_by_doc = dict(
        find_personal_data(
            make_documents_df(spark, enumerate(texts)), classifier
        ).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_base_detectors_match_reference_regexes_without_python_udfs(
    spark, sample, tmp_path, plans
):
    rng = Random(1)
    fuzz_rows = [
        (-index, "".join(rng.choices(FRAGMENTS, k=30))) for index in range(1, 500)
    ]
    rows = [
        *read_documents(sample),
        *EDGE_CASE_DOCUMENTS,
        *fuzz_rows,
        (-500, " ".join(text for _, text in fuzz_rows)),
    ]
    pq.write_table(make_arrow_table(rows), tmp_path / "documents.parquet")
    report_df = queries.personal_data(spark, str(tmp_path))
    assert_same_rows(
        report_df.drop("spans"), [compute_base_report(*row) for row in rows]
    )
    assert_native(plans)


def test_long_inputs_avoid_stack_overflow_and_preserve_span_offsets(spark):
    texts = [
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * 20_000,
    ]
    assert detect_pii_values(spark, texts) == [
        [],
        [],
        [],
        [("email", texts[3])],
        [("ip", "1.2.3.4")] * 20_000,
    ]


def test_labeling_functions_detect_context_dependent_pii(spark):
    cases = {
        "Dear Mary Smith, welcome.": [("name", "Mary Smith")],
        "It was signed by Anna Quillfeather today.": [("name", "Anna Quillfeather")],
        "Please call (212) 555-0147 soon.": [("local_phone", "(212) 555-0147")],
        "SSN: 219-09-9999": [("national_id", "219-09-9999")],
        "They live at 12 Maple Grove Avenue now.": [
            ("address", "12 Maple Grove Avenue")
        ],
        "Mistyped credit card 4111 1111 1111 1112.": [("card", "4111 1111 1111 1112")],
        "Under the General Public License in New York.": [],
        "Tracking number 9400111899223 for part 000-12-3456.": [],
        "We sold 12 Red Apples and Green Pears.": [],
    }
    assert detect_pii_values(spark, list(cases)) == list(cases.values())


def test_conflicting_labeling_function_gets_lower_reliability(spark):
    agreeing_text = "order 9400111899223"
    conflicting_text = "contact about the order: mary@gmail.example"

    def estimate_reliability(text: str) -> float:
        return train_span_classifier(
            make_documents_df(spark, [(1, text)] * 100)
        ).reliabilities["context_counter_cue"]

    assert (
        estimate_reliability(conflicting_text)
        < 0.6
        < 0.9
        < estimate_reliability(agreeing_text)
    )


def test_empty_input_returns_no_rows_and_usable_classifier(spark):
    classifier = train_span_classifier(make_documents_df(spark, []))
    assert detect_pii_values(spark, [], classifier) == []
    assert detect_pii_values(spark, ["Dr. John Miller"], classifier) == [
        [("name", "John Miller")]
    ]

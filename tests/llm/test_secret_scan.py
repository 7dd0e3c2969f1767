"""All keys and passwords in these tests are synthetic."""

from __future__ import annotations

import re
from functools import cache
from hashlib import sha256
from math import inf
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidyard.llm import guessing, queries
from bidyard.llm.guessing import estimate_guesses, rank_words
from bidyard.llm.secret_scan import find_secrets, frequent_words, scan_secrets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_documents,
    make_documents_df,
    make_arrow_table,
)
from tests.support.tables import assert_same_rows

WORD_RANKS = rank_words(["horse", "battery"])

# Secret kind -> (regex, capture group to check, minimum group length).
BASE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

FRAGMENTS = [
    *" =:\"'\n😀",
    *"token= Secret: API_KEY toKen= ſecret= AKIA ABCDEF 12345 0123456789abcdef abcdef0".split(),
]


def compute_base_report(doc_id: int | None, text: str | None) -> tuple:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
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


def test_base_detectors_match_reference_regexes(spark, sample, tmp_path):
    rng = Random(1)
    fuzz_rows = [
        (-index, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))))
        for index in range(1, 2000)
    ]
    rows = [*read_documents(sample), *EDGE_CASE_DOCUMENTS, *fuzz_rows]
    pq.write_table(make_arrow_table(rows), tmp_path / "documents.parquet")
    assert_same_rows(
        queries.exposed_secrets(spark, str(tmp_path)).drop("spans"),
        [compute_base_report(*row) for row in rows],
    )


@pytest.mark.parametrize(
    "value, parts",
    [
        ("", []),
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        (
            "horseBattery24.12.1987",
            [("word", "horse"), ("word", "Battery"), ("date", "24.12.1987")],
        ),
        ("qwertyuiop2019", [("walk", "qwertyuiop"), ("date", "2019")]),
        ("x7Qx7Qx7Qx7Q", [("brute_force", "x7Q"), ("repeat", "x7Qx7Qx7Q")]),
        ("k9#Vq7monkey", [("brute_force", "k9#Vq7"), ("word", "monkey")]),
    ],
)
def test_value_is_segmented_by_pattern(value, parts):
    assert [
        (pattern, value[start:end])
        for pattern, start, end in estimate_guesses(value, WORD_RANKS).segments
    ] == parts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"aAsd1!İ ", "horse", "1999", "0112", "qwer", "abab"]),
        max_size=8,
    ).map("".join)
)
def test_segmentation_minimizes_guess_cost(value):
    brute_bits = guessing.brute_force_bits(value)
    costs_by_position = [
        {
            run: costs
            for run, *costs in guessing.iter_run_costs(value, position, brute_bits)
        }
        for position in range(len(value))
    ]

    def compute_segment_bits(start: int, end: int) -> float:
        match_bits = [
            bits
            for _, match_start, bits in guessing.match_words_and_dates(
                value, end, WORD_RANKS
            )
            if match_start == start
        ]
        remaining_costs = costs_by_position[start + 1 : end]
        run_bits = [
            bits + sum(costs.get(run, (0, inf))[1] for costs in remaining_costs)
            for run, (bits, _) in costs_by_position[start].items()
        ]
        return guessing.SEGMENT_BITS + min(match_bits + run_bits)

    @cache
    def compute_min_bits(end: int) -> float:
        return min(
            (
                compute_min_bits(start) + compute_segment_bits(start, end)
                for start in range(end)
            ),
            default=0,
        )

    estimate = estimate_guesses(value, WORD_RANKS)
    assert estimate.bits == pytest.approx(compute_min_bits(len(value)))
    assert estimate.bits == pytest.approx(
        sum(compute_segment_bits(start, end) for _, start, end in estimate.segments)
    )


def test_guess_cost_distinguishes_secrets_from_placeholders(spark):
    cases = {
        "pwd = 'k9#Vq 2!xz'": ["k9#Vq 2!xz"],
        "My password is Tr0ub4dor&3.": ["Tr0ub4dor&3"],
        "postgres://app:Zx81!qq7@db.example.org/shop": ["Zx81!qq7"],
        "Authorization: Bearer mF_9.B5f-4.1JqM": ["mF_9.B5f-4.1JqM"],
        "login --password u7&Lp0^s": ["u7&Lp0^s"],
        "The password is required, and the bearer of bad news was late.": [],
        "pwd: ************ pwd: xxxxxxxx pwd: mypassword": [],
        "pwd=${DB_PASS_7Q} pwd: <type it in> pwd = os.getenv('Q7')": [],
    }
    spans_by_doc = dict(
        scan_secrets(make_documents_df(spark, enumerate(cases)), words=[]).collect()
    )
    assert {
        text: [text[span.start : span.end] for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(cases)
    } == cases


def test_reports_weak_assignment_and_scores_long_value_without_truncation():
    weak_secret, long_secret = find_secrets(
        "token=password secret: " + "k9Vq7" * 10_000, WORD_RANKS, min_bits=16
    )
    assert (
        weak_secret.kind,
        weak_secret.start,
        weak_secret.end,
        weak_secret.patterns,
    ) == ("assign", 0, 14, ["word"])
    assert (long_secret.end, long_secret.patterns) == (
        50_023,
        ["brute_force", "repeat"],
    )


def test_default_dictionary_is_built_from_corpus(spark, scattered):
    documents_df = make_documents_df(
        spark,
        [
            (1, "The password is obligatory."),
            (2, "Obligatory, obligatory is it, 42 a"),
            (3, None),
        ],
    )
    assert frequent_words(documents_df, 3) == ["obligatory", "is", "it"]
    assert not any(row.spans for row in scan_secrets(documents_df).collect())
    assert any(row.spans for row in scan_secrets(documents_df, words=[]).collect())


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []

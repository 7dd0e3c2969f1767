from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bidyard.llm import queries
from bidyard.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    find_leaks,
    weighted_jaccard,
    window_fingerprints,
    join_within_radius,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_native,
    read_documents,
    make_documents_df,
    generate_text,
    make_arrow_table,
    expected_full_rows,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows


def make_items_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(make_arrow_table(rows, "item_id"))
    )


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def weighted_jaccard_similarity(
    left: list[str], right: list[str], width: int = 5
) -> float:
    left_shingles, right_shingles = (
        Counter(
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        )
        for words in (left, right)
    )
    return sum(map(len, (left_shingles & right_shingles).elements())) / sum(
        map(len, (left_shingles | right_shingles).elements())
    )


def test_sample_matches_brute_force_search_without_python_udfs(spark, data_root, plans):
    data_dir = str(data_root / "sf0.01")
    items = [
        f" {' '.join(tokenize_words(text))} "
        for _, text in read_documents(data_dir, "benchmark")
    ]
    texts = {
        doc_id: f" {' '.join(tokenize_words(text))} "
        for doc_id, text in read_documents(data_dir)
    }
    leak_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(leak_counts.values())
    expected = [
        (doc_id, count > 0, count, float(count > 0))
        for doc_id, count in leak_counts.items()
    ]
    assert_same_rows(queries.benchmark_leaks(spark, data_dir), expected)
    assert_native(plans)


@pytest.mark.parametrize("index_rows", [LeakSearchConfig.index_rows, 40_000])
def test_finds_items_across_lengths_and_offsets(spark, index_rows):
    items = [(length, generate_text(length, length)) for length in (*range(5, 75), 300)]
    rows, expected = [], []
    for length, item in items:
        for offset in range(10):
            rows.append(
                (
                    100 * length + offset,
                    f"{generate_text(-1000 - offset, offset)}\n{item.upper().replace(' ', ',  ')}",
                )
            )
            expected.append((rows[-1][0], length, offset, 1.0))
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        LeakSearchConfig(index_rows=index_rows),
    )
    assert_same_rows(leaks.drop("text_hash"), expected)


def test_edited_copies_are_verified_by_shingle_similarity(spark):
    item = tokenize_words(generate_text(11, 90))
    passages = {
        1: [*item[:40], "edited", *item[41:]],
        2: item[3:],
        3: [
            *item[:30],
            "edited",
            *item[31:60],
            "again",
            *item[61:80],
            "and",
            *item[81:],
        ],
        4: [
            word
            for first, second in zip(item[::2], item[1::2])
            for word in (second, first)
        ],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in passages.items()]
    leaks = find_leaks(
        make_documents_df(spark, rows), make_items_df(spark, [(7, " ".join(item))])
    )
    assert_same_rows(
        leaks.select("doc_id", "similarity"),
        [
            (doc_id, weighted_jaccard_similarity(passages[doc_id], item))
            for doc_id in (1, 2)
        ],
    )


def test_detects_leak_from_single_long_line_of_item(spark):
    lines = [generate_text(21, 13), generate_text(22, 12), generate_text(23, 30)]
    rows = [
        (doc_id, f"{generate_text(24, 9)} {text}")
        for doc_id, text in enumerate([*lines, " ".join(lines)])
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows), make_items_df(spark, [(7, "\n".join(lines))])
    )
    assert_same_rows(
        leaks.drop("text_hash"), [(doc_id, 7, 9, 1.0) for doc_id in (0, 2, 3)]
    )


@pytest.mark.parametrize(
    "strides", [dict.fromkeys(range(1, 64), 1), {11: 2, 21: 4, 35: 6, 57: 8}]
)
def test_window_fingerprints_match_bitwise_majority(spark, strides):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 70).tolist()
    windows = window_fingerprints(
        spark.createDataFrame([(hashes,), ([],)], "hashes array<long>"), strides
    ).collect()
    expected = [
        (start, size)
        for size, stride in strides.items()
        for start in range(0, 71 - size, stride)
    ]
    assert sorted(window[:2] for window in windows) == sorted(expected)
    for start, size, fingerprint in windows:
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > size
        )


@pytest.mark.parametrize("radius, blocks", [(7, 4), (3, 4), (8, 3), (3, 2), (6, 7)])
def test_join_returns_exactly_the_fingerprints_within_hamming_radius(
    spark, radius, blocks
):
    rng, target = Random(radius), -0x123456789ABCDEF
    distances = [rng.randint(radius - 1, radius + 1) for _ in range(3000)]
    flip_masks = np.array(
        [
            sum(1 << bit for bit in rng.sample(range(64), distance))
            for distance in distances
        ],
        np.uint64,
    )
    probes = pa.table(
        {
            "fingerprint": flip_masks.view(np.int64) ^ target,
            "size": [9, 10] * 1500,
            "id": range(3000),
        }
    )
    targets = spark.createDataFrame([(target, 9)], "fingerprint long, size int")
    matches = join_within_radius(
        spark.createDataFrame(probes),
        targets,
        LeakSearchConfig(radius=radius, blocks=blocks),
    )
    assert {row.id for row in matches.collect()} == {
        probe_id for probe_id in range(0, 3000, 2) if distances[probe_id] <= radius
    }


def test_jaccard_weights_shingles_by_length_and_frequency(spark):
    rng = Random(1)
    pairs = [
        [
            rng.choices(["a", "bb", "cccc"], k=rng.randint(min_words, 14))
            for min_words in (0, 2)
        ]
        for _ in range(200)
    ]
    df = spark.createDataFrame(pairs, "one array<string>, other array<string>")
    actual = [
        row[0]
        for row in df.select(
            weighted_jaccard(F.col("one"), F.col("other"), 2)
        ).collect()
    ]
    assert actual == pytest.approx(
        [weighted_jaccard_similarity(*pair, width=2) for pair in pairs]
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, scattered):
    leaked_texts = [
        generate_text(2, 70),
        generate_text(3, 70),
        generate_text(5, 70),
        generate_text(1, 30_000),
    ]
    suffix = " ".join(leaked_texts[3].split()[-20:])
    items = [
        (1, leaked_texts[0]),
        (1, leaked_texts[0]),
        (2, leaked_texts[0]),
        (None, leaked_texts[1]),
        (3, leaked_texts[2]),
        (4, suffix),
    ]
    benchmark = make_items_df(spark, [*items, (5, None), (6, ""), (7, "One")])
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    expected = [(9008, 1), (9008, 2), (9009, None), (None, 3), (9006, 4)]
    assert_same_rows(
        find_leaks(documents, benchmark).select("doc_id", "item_id"), expected
    )
    clean_rows = [row for row in EDGE_CASE_DOCUMENTS if row[1] not in leaked_texts]
    assert_same_rows(
        decontaminate(documents, benchmark), expected_full_rows(clean_rows)
    )


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        find_leaks(make_documents_df(spark, rows), make_items_df(spark, [])).collect()
        == []
    )
    assert (
        find_leaks(make_documents_df(spark, []), make_items_df(spark, rows)).collect()
        == []
    )

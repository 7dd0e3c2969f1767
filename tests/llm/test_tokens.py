from __future__ import annotations

from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from bidyard.llm import queries
from bidyard.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_file,
    write_token_files,
)
from bidyard.llm.tokens import Document, Encoder, Encoding
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_documents,
    make_documents_df,
    generate_text,
)
from tests.support.tables import assert_same_rows

UINT16_DTYPE = np.dtype("<u2")

FRAGMENTS = [
    *" \n\t.,!?';:aIJSTKİſΣé1́̇̌  \x85\x1f",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder(encoding) -> Encoder:
    return Encoder(encoding, UINT16_DTYPE)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, batch):
    assert encoder.by_word
    actual = [
        np.frombuffer(ids, UINT16_DTYPE).tolist()
        for ids in encoder.encode(pa.array(batch)).to_pylist()
    ]
    assert actual == [plain_ids(text)[:-1] for text in batch]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    encoding = Encoding.load("byte_bpe_50k.json", 50256)
    text = "Two  Words,\nand more."
    ids = np.frombuffer(
        Encoder(encoding, UINT16_DTYPE).encode(pa.array([text]))[0].as_py(),
        UINT16_DTYPE,
    )
    assert ids.tolist() == encoding.tokenizer().encode(text).ids


def test_sample_round_trips_through_token_files(spark, sample, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_documents(sample)):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample), expected)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, encoding, plain_ids, scattered, planes
):
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(40)
    ]
    token_dir = str(tmp_path / "a folder")
    write_token_files(
        make_documents_df(spark, rows),
        token_dir,
        encoding,
        planes,
        chunk_ids=1001,
        shard_bytes=3000,
    )
    assert len(list(Path(token_dir).glob("*.bin"))) > 3
    Path(token_dir, "tokens-000000-lost-attempt.bin").write_bytes(b"half a file")

    stored_df = read_token_files(spark, token_dir)
    expected = [
        (doc_id, np.array(plain_ids(text), "<u4").tobytes()) for doc_id, text in rows
    ]
    assert_same_rows(stored_df.select("doc_id", "ids"), expected)
    doc_ids, starts, lengths = zip(
        *sorted(stored_df.drop("ids").collect(), key=lambda row: row.start)
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]


def test_empty_input_returns_no_rows(spark, output_dir, encoding):
    write_token_files(make_documents_df(spark, []), output_dir, encoding)
    assert read_token_files(spark, output_dir).collect() == []


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("id_type", [UINT16_DTYPE, np.dtype("<u4")])
def test_token_file_supports_random_access_reads(tmp_path, planes, id_type):
    ids = np.random.default_rng(1).integers(0, np.iinfo(id_type).max, 1003, id_type)
    path = tmp_path / "ids.bin"
    with path.open("wb") as file:
        write_token_file(
            file,
            [Document(1, ids[:10]), Document(None, ids[10:])],
            id_type,
            planes,
            chunk_ids=100,
        )
    with open_token_file(str(path)) as file:
        for start, end in [
            (0, 0),
            (0, 1003),
            (99, 101),
            (100, 200),
            (1000, 1003),
            (1003, 1003),
        ]:
            assert np.array_equal(file.read(start, end), ids[start:end])
        with pytest.raises(IndexError):
            file.read(0, 1004)


def test_corruption_is_detected_and_isolated_to_affected_chunk(tmp_path):
    ids = np.random.default_rng(2).integers(0, 2**16, 2000, UINT16_DTYPE)
    path = tmp_path / "ids.bin"
    with path.open("wb") as file:
        write_token_file(file, [Document(1, ids)], UINT16_DTYPE, "byte", chunk_ids=1000)
        file.seek(100)
        file.write(b"damage")
    with open_token_file(str(path)) as file:
        assert np.array_equal(file.read(1000, 2000), ids[1000:])
        with pytest.raises(zstandard.ZstdError):
            file.read(0, 1)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="complete"), open_token_file(str(path)):
        pass

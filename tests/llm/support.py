"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ba re mi lo tun sha ver ick pé dor an zu".split()
FUNCTION_WORDS = "the of and to a in is that".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    text_hash n_words votes kept keep n_lines position slice fingerprint first words hashes size start key _key
    item item_id spans score ids shard count toxic length payload digest original record odd.name
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` words of synthetic text, grouped into sentences."""
    rng, words = Random(seed), []
    for _ in range(num_words):
        word = (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(
            word.capitalize() if not words or words[-1].endswith(".") else word
        )
        words[-1] += "." * (rng.random() < 0.1)
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "One"),
    (9005, "İstanbul ÉCOLE no break \x00\x01\x1f\x85 😀 é ΟΔΟΣ. <|endoftext|> don't"),
    (9006, generate_text(1, 30_000)),
    (9007, "x" * 50_000),
    (9008, generate_text(2, 70)),
    (9008, generate_text(2, 70)),
    (9009, generate_text(3, 70)),
    (9009, generate_text(4, 70)),
    (None, generate_text(5, 70)),
    (None, None),
    (-(2**63), generate_text(6, 70)),
    (2**63 - 1, generate_text(6, 70)),
]


def make_arrow_table(rows: Iterable[Document], id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with three partitions and an extra column for each of `CLASHING_NAMES`."""
    return with_clashing_columns(
        spark.createDataFrame(make_arrow_table(rows)).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def expected_full_rows(rows: Iterable[Document]) -> list[tuple]:
    """Return `rows` with the extra column values that `make_documents_df` adds."""
    return [(*row, *CLASHING_NAMES) for row in rows]


def read_documents(data_dir: str, table_name: str = "documents") -> list[Document]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def assert_native(plans: list[str]) -> None:
    assert plans and not re.search(
        "Python|Pandas|InArrow|CartesianProduct|NestedLoop", "".join(plans)
    )

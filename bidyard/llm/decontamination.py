"""Detect benchmark items in training documents using only built-in Spark functions.

1. Compute a word-level SimHash for sliding windows over each document, sized to roughly match the items.
2. Use multi-index hashing (Norouzi et al. 2012) to find every item window within Hamming distance `radius`.
   With the 64 bits split into `blocks`, two such fingerprints differ by at most `radius // blocks` bits
   in at least one block, so the index stores each block of an item window with all such bit flips.
3. Use each hit to locate where the item would start in the document. Score the item-length passage at
   that position against the item by the weighted Jaccard similarity of their shingles.

One window size per item length would cost dozens of lookups per word, so lengths are rounded down into
four buckets per doubling. Each bucket's windows are up to an eighth shorter still, which allows a stride
of that size: items are indexed at every offset, so every occurrence still covers a full window.
The index is broadcast, and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.llm.corpus import ROW_KEY, drop_rows, select_texts
from bidyard.llm.expressions import let
from bidyard.scratch import materialize

# Largest item length bucket. For a longer item, a hit on any window locates the whole item.
MAX_CLASS = 64

SHORT_WORD_BYTES = 3

# Counting a hash takes about 200 bytes of generated code, and the JVM does not JIT-compile methods over 8,000 bytes.
HASHES_PER_METHOD = 12


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity thresholds and index settings for leak detection.

    Matching a single item line of at least `min_line_words` words, such as a question without its answers,
    also counts as a leak. `index_rows` caps the broadcast size, at about 50 bytes per row. A larger index
    is split into chunks, each requiring its own pass over the corpus.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_line_words: int = 13
    radius: int = 7
    blocks: int = 4
    index_rows: int = 4_000_000

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 64 or self.shingle_words < 2:
            raise ValueError(
                "A fingerprint has 2 to 64 blocks, and a shingle at least 2 words."
            )

    def block_bits(self) -> list[tuple[int, int]]:
        """Return the lowest bit position and the width of each block."""
        boundaries = [64 * i // self.blocks for i in range(self.blocks + 1)]
        return [(low, high - low) for low, high in pairwise(boundaries)]

    def changes(self, width: int) -> list[int]:
        """Return an XOR mask for every allowed combination of bit flips in a block of `width` bits."""
        flip_counts = range(self.radius // self.blocks + 1)
        return [
            sum(1 << bit for bit in bits)
            for n in flip_counts
            for bits in combinations(range(width), n)
        ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id`, `first_word` and `similarity` for each item found in a text.

    `benchmark` must have `item_id` and `text`. Text is tokenized into lowercase runs of letters and digits,
    ignoring layout and punctuation. Shingles are weighted by character length times frequency, so runs of
    short, common words count for less. `first_word` is the zero-based word offset of the most similar
    passage, with ties going to the earliest.

    Null and empty texts never match, nor do items shorter than one shingle. Texts are never truncated.
    Null ids are reported as null, duplicate rows on either side are reported once, and identical items
    are reported under each of their ids. Other columns are ignored. If either input is empty, so is the result.
    """
    items_with_ids = materialize(
        _build_search_targets(benchmark, config).withColumn("item", F.xxhash64("words"))
    )
    items = items_with_ids.select("item", "words").distinct()
    corpus = _with_hashes(
        select_texts(documents).select(*ROW_KEY, words_of(F.col("text")).alias("words"))
    )

    targets, strides = _item_windows(items)
    probes = window_fingerprints(corpus, strides)
    candidate_dfs = (
        _find_candidate_passages(probes, chunk, config)
        for chunk in _split_index(targets, config)
    )
    passages = materialize(reduce(DataFrame.unionByName, candidate_dfs).distinct())
    similarity = weighted_jaccard(
        F.col("passage"), F.col("words"), config.shingle_words
    )
    scored = passages.join(items, "item").select(
        *ROW_KEY, "item", "first_word", similarity.alias("similarity")
    )
    leaks = (
        materialize(scored)
        .where(F.col("similarity") >= config.min_similarity)
        .join(items_with_ids, "item")
    )
    return leaks.groupBy(*ROW_KEY, "item_id").agg(
        F.max_by("first_word", F.struct("similarity", -F.col("first_word"))).alias(
            "first_word"
        ),
        F.max("similarity").alias("similarity"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving the other rows and all columns unchanged."""
    return drop_rows(documents, find_leaks(documents, benchmark, config))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def window_fingerprints(df: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Explode `hashes` into one row per window: `start`, `size` and `fingerprint` (strict bitwise majority of its hashes).

    `strides` maps each window size to its stride. Windows with the same start are nested, so they share one
    running count. The count is bit-sliced: column `count{k}` holds bit k of the counts for all 64 bit
    positions. Each step is a separate projection, which Spark compiles to a few machine instructions.
    """
    other_cols = [name for name in df.columns if name != "hashes"]
    sizes = sorted(strides)
    last_start = F.greatest(F.size("hashes") - min(sizes, default=0), F.lit(0))
    df = df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), last_start, F.lit(gcd(*strides.values()) or 1))),
    )
    count_cols, window_cols = [], []
    for prev_size, size in pairwise([0, *sizes]):
        for offset in range(prev_size, size, 2):
            end = min(offset + 2, size)
            sum_exprs = _bit_sliced_add_sql(
                count_cols,
                *(f"coalesce(get(hashes, start + {i}), 0)" for i in range(offset, end)),
            )
            count_cols = [f"count{bit}" for bit in range(end.bit_length())]
            df = df.selectExpr(
                *other_cols,
                "hashes",
                "start",
                *window_cols,
                *map("{} AS {}".format, sum_exprs, count_cols),
            )
            if end // HASHES_PER_METHOD > offset // HASHES_PER_METHOD:
                df = _split_codegen_method(df)
        window_cols.append(f"window{size}")
        is_valid_window = (
            f"start % {strides[size]} = 0 AND start + {size} <= size(hashes)"
        )
        df = df.withColumn(
            window_cols[-1],
            F.expr(
                f"if({is_valid_window}, {_bit_sliced_threshold_sql(count_cols, size // 2 + 1)}, NULL)"
            ),
        )
    fingerprints = F.array(*window_cols).cast("array<long>")
    windows = df.select(
        *other_cols, "start", F.posexplode(fingerprints).alias("number", "fingerprint")
    )
    size = F.lit(sizes).cast("array<int>")[F.col("number")]
    return windows.where(F.col("fingerprint").isNotNull()).select(
        *other_cols, "start", size.alias("size"), "fingerprint"
    )


def join_within_radius(
    probes: DataFrame, targets: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join rows of equal `size` whose `fingerprint`s are within the Hamming radius, once per matching block.

    The index built from `targets` is broadcast, so the caller must limit its size.
    """
    flip_masks = F.array(
        *(
            F.lit(config.changes(width)).cast("array<long>")
            for _, width in config.block_bits()
        )
    )
    index = (
        targets.select("*", F.posexplode(_block_keys(config)).alias("block", "key"))
        .withColumn("change", F.explode(flip_masks[F.col("block")]))
        .withColumn("key", F.col("key").bitwiseXOR(F.col("change")))
        .drop("size", "block", "change")
        .withColumnRenamed("fingerprint", "target")
    )
    candidates = probes.withColumn("key", F.explode(_block_keys(config))).join(
        F.broadcast(index), "key"
    )
    return candidates.where(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("target"))) <= config.radius
    ).drop("key")


def weighted_jaccard(left: Column, right: Column, shingle_words: int) -> Column:
    """Compute the Jaccard similarity of the shingles of two word arrays, weighted by shingle length."""

    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda acc, shingle: acc + F.instr(shingle, "#") - 1
        )

    def compute_similarity(pair: Column) -> Column:
        return F.try_divide(
            sum_weights(F.array_intersect(pair[0], pair[1])),
            sum_weights(F.array_union(pair[0], pair[1])),
        )

    return let(
        F.array(
            _numbered_shingles(left, shingle_words),
            _numbered_shingles(right, shingle_words),
        ),
        compute_similarity,
    )


def _bit_sliced_add_sql(
    count_cols: list[str], left: str, right: str = "0"
) -> list[str]:
    """Build SQL that adds two hashes to a bit-sliced counter, one expression per bit, least significant first."""
    low_bit, *higher_bits = count_cols or ["0"]
    sum_exprs = [f"{left} ^ {right} ^ {low_bit}"]
    carry = f"(({left} & {right}) | (({left} ^ {right}) & {low_bit}))"
    for bit in higher_bits:
        sum_exprs.append(f"{carry} ^ {bit}")
        carry = f"({carry} & {bit})"
    return [*sum_exprs, carry]


def _bit_sliced_threshold_sql(count_cols: list[str], threshold: int) -> str:
    """Build SQL for a mask of the positions whose bit-sliced count is at least `threshold`."""
    mask_expr = "-1"
    for i, count_col in enumerate(count_cols):
        mask_expr = f"({mask_expr} {'&' if threshold >> i & 1 else '|'} {count_col})"
    return mask_expr


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Add a no-op explode. Spark fuses chained projections into one Java method, but starts a new one at a generator."""
    return df.withColumn("once", F.explode(F.lit([0]))).drop("once")


def _numbered_shingles(words: Column, width: int) -> Column:
    """Build shingles suffixed with `#` and their occurrence index, so set operations preserve duplicates."""

    def add_suffixes(sorted_shingles: Column) -> Column:
        def get_occurrence(shingle: Column, index: Column) -> Column:
            return F.when(
                F.get(sorted_shingles, index - 1) == shingle,
                index + 1 - F.array_position(sorted_shingles, shingle),
            ).otherwise(0)

        return F.transform(
            sorted_shingles,
            lambda shingle, index: F.concat_ws(
                "#", shingle, get_occurrence(shingle, index).cast("string")
            ),
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    shingles = F.transform(
        first_words,
        lambda _, index: F.array_join(F.slice(words, index + 1, width), " "),
    )
    return let(F.sort_array(shingles), add_suffixes)


def _build_search_targets(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return `item_id` and `words` for each item and each of its long lines, which are searched like items."""
    text = F.col("text").cast("string")
    lines = F.filter(
        F.transform(F.split(text, "\n"), words_of),
        lambda words: F.size(words) >= config.min_line_words,
    )
    targets = benchmark.select(
        "item_id", F.explode(F.concat(F.array(words_of(text)), lines)).alias("words")
    )
    return targets.where(F.size("words") >= config.shingle_words).distinct()


def _with_hashes(df: DataFrame) -> DataFrame:
    """Add a `hashes` column with one hash for each element of `words` except the last.

    Short words are hashed together with the next word. Otherwise stop words like "the" would dominate
    the SimHash, and unrelated windows would get similar fingerprints.
    """
    words = F.col("words")

    def hash_word(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word, F.when(F.octet_length(word) <= SHORT_WORD_BYTES, words[index + 1])
        )

    return df.withColumn(
        "hashes",
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), hash_word
        ),
    )


def _item_windows(items: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return all item windows and a mapping from window size to the stride for scanning documents."""
    capped_length = F.least(F.size("words") - 1, F.lit(MAX_CLASS))
    bucket_width = F.pow(
        2, F.greatest(F.length(F.bin(capped_length)) - 3, F.lit(0))
    ).cast("int")
    rounded_length = capped_length - capped_length % bucket_width
    # Strides above one are even, so windows of different sizes share start offsets.
    stride = F.greatest((F.shiftright(rounded_length, 3) + 1).bitwiseAND(-2), F.lit(1))
    bucketed = items.withColumns(
        {
            "length": F.size("words"),
            "own_size": rounded_length - stride + 1,
            "stride": stride,
        }
    )
    # Safe to collect: one row per length bucket, and at most twenty buckets.
    strides = dict(bucketed.groupBy("own_size").agg(F.min("stride")).collect())
    hashed = _with_hashes(bucketed).select("item", "length", "own_size", "hashes")
    windows = window_fingerprints(hashed, dict.fromkeys(strides, 1)).where(
        F.col("size") == F.col("own_size")
    )
    return (
        materialize(windows.drop("own_size").withColumnRenamed("start", "offset")),
        strides,
    )


def _split_index(windows: DataFrame, config: LeakSearchConfig) -> Iterator[DataFrame]:
    """Split `windows` into as few chunks as needed for each chunk's index to fit within `index_rows`."""
    max_windows = max(
        config.index_rows
        // sum(len(config.changes(width)) for _, width in config.block_bits()),
        1,
    )
    num_chunks = 1
    while True:
        chunk_id = F.pmod(F.xxhash64("item", "offset"), F.lit(num_chunks))
        largest_chunk_size = (
            windows.groupBy(chunk_id).count().agg(F.max("count")).first()[0] or 0
        )
        if largest_chunk_size <= max_windows:
            return (windows.where(chunk_id == i) for i in range(num_chunks))
        num_chunks = num_chunks * largest_chunk_size // max_windows + 1


def _find_candidate_passages(
    probes: DataFrame, targets: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Extract the document `passage` aligned with the item for each pair of windows within the Hamming radius."""
    aligned_start = F.col("start") - F.col("offset")
    first_word = F.greatest(aligned_start, F.lit(0))
    passage = F.slice(
        "words", first_word + 1, F.col("length") + aligned_start - first_word
    )
    hits = join_within_radius(probes, targets, config)
    return hits.select(
        *ROW_KEY, "item", first_word.alias("first_word"), passage.alias("passage")
    )


def _block_keys(config: LeakSearchConfig) -> Column:
    """Build one join key per block by packing the window size, block index and block bits into a long."""
    keys = []
    for block_index, (low, width) in enumerate(config.block_bits()):
        table_id = F.col("size").cast("long") * config.blocks + block_index
        bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)
        keys.append(F.shiftleft(table_id, 64 // config.blocks + 1).bitwiseOR(bits))
    return F.array(*keys)

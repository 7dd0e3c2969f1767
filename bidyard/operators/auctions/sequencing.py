"""Run the fold on Spark in parallel, even when the calls are heavily skewed toward one product.

A non-skewed product's calls are sorted in a single task. A hot product's calls are split into slices, but
each slice depends on the exit state of the previous one, so slices are evaluated speculatively:

1. Run all slices in parallel from a predicted entry state, and collect only a summary of each.
2. Chain the summaries to refine the predictions, and rerun the slices whose prediction changed.
3. Once every slice's entry state matches its predecessor's exit state, evaluate the calls.

Predictions affect only the number of passes, never the result. Each pass resolves at least one more
slice. A few passes are usually enough to converge, because earlier state is quickly overwritten: a bid with
an explicit amount replaces the price, and closing an auction resets everything. Otherwise the speculation
budget soon runs out, and a slice is deferred until its entry state is confirmed. Each slice is therefore
read and run only a few times, regardless of the number of passes.
"""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, reduce
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidyard.functions.joins import union_by_name
from bidyard.functions.ordered import SLICE, ordered_groups
from bidyard.operators.auctions.fold import (
    PASSTHROUGH_COLUMNS,
    STORED_OP,
    VERDICT_SCHEMA,
    AuctionBook,
    OpenAuction,
    to_python,
)
from bidyard.operators.auctions.terms import BID, CALL_ORDER, LIST, NOT_ON_SALE, SWEEP
from bidyard.scratch import materialize

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Speculative reruns allowed per slice after the first pass, pooled into one budget across all slices.
GUESSES_PER_SLICE = 3

State = tuple[OpenAuction, ...]


class SliceResult(NamedTuple):
    """Summary of running one slice from a given entry state."""

    first_product: int
    last_product: int
    exit_state: State
    closed_any: bool
    accepted_an_amount: bool
    default_bid_rise: int

    @classmethod
    def from_json(cls, text: str) -> SliceResult:
        trial = cls(*json.loads(text))
        return trial._replace(
            exit_state=tuple(map(OpenAuction._make, trial.exit_state))
        )


def evaluate_calls_in_order(queue: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Evaluate every call in `queue`. `sized_by` has about one row per call, to estimate `product_id` group sizes.

    Sweeps, and calls that are rejected regardless of their product's state, bypass the sort and the fold.
    Duplicate calls are dropped.
    """
    schema = f"{queue.select(*PASSTHROUGH_COLUMNS).schema.toDDL()}, {VERDICT_SCHEMA}"
    # A product that is not on sale may also be listed already, and that error takes precedence.
    needs_fold = (F.col("op") != SWEEP) & (
        F.coalesce("error_code", F.lit(NOT_ON_SALE)) == NOT_ON_SALE
    )
    sized_by = sized_by.dropna(subset="product_id")
    product_groups = ordered_groups(
        queue.where(needs_fold), ["product_id"], CALL_ORDER, sized_by, False
    )
    unsliced = (
        product_groups.whole.repartition("product_id")
        .sortWithinPartitions("product_id", *CALL_ORDER)
        .mapInArrow(
            lambda batches: map(AuctionBook().judge, deduplicate_sorted_calls(batches)),
            schema,
        )
    )
    sliced = (
        None
        if product_groups.sliced is None
        else _evaluate_slices(product_groups.sliced, schema)
    )
    passthrough = (
        queue.where(~needs_fold).select(*PASSTHROUGH_COLUMNS, "error_code").distinct()
    )
    return union_by_name(unsliced, sliced, passthrough).where(F.col("op") != STORED_OP)


def deduplicate_sorted_calls(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicate calls. Duplicates are adjacent after sorting, so no extra shuffle is needed."""
    last_values: dict[str, pa.Array] = {}
    for batch in batches:
        matches_previous = []
        for name in ("product_id", *CALL_ORDER):
            column = batch[name]
            lagged = pa.concat_arrays(
                [last_values.get(name, pa.nulls(1, column.type)), column]
            )[:-1]
            matches_previous.append(pc.equal(column, lagged))
            last_values[name] = column[-1:]
        if deduplicated := batch.filter(
            pc.invert(reduce(pc.and_, matches_previous).fill_null(False))
        ):
            yield deduplicated


def _evaluate_slices(sliced: DataFrame, schema: str) -> DataFrame:
    get_partitioned = cache(lambda: materialize(sliced, partition_by=SLICE))

    def run_pass(predictions: Mapping[int, State]) -> dict[int, SliceResult]:
        return _try_slices(
            (
                _read_slices(get_partitioned(), list(predictions))
                if predictions
                else sliced
            ),
            predictions,
        )

    entries = find_entry_states(run_pass)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, book, calls in _iter_slices(batches, entries):
            yield from map(book.judge, calls)

    return sliced.mapInArrow(evaluate_partition, schema)


def find_entry_states(
    run_pass: Callable[[Mapping[int, State]], Mapping[int, SliceResult]],
) -> dict[int, State]:
    """Run passes until the predictions converge, and return the actual entry state of every slice.

    `run_pass` runs the given slices from the given states or, if none are given, all slices from an empty state.
    """
    trials = {slice_id: {(): trial} for slice_id, trial in run_pass({}).items()}
    speculation_budget = GUESSES_PER_SLICE * len(trials)
    while True:
        entries, confirmed, speculative = _predict_entry_states(trials)
        rerun_ids = confirmed + speculative[:speculation_budget]
        speculation_budget = max(speculation_budget - len(speculative), 0)
        if not rerun_ids:
            return entries
        log.info("Trying %d of %d slices again", len(rerun_ids), len(entries))
        for slice_id, trial in run_pass(
            {slice_id: entries[slice_id] for slice_id in rerun_ids}
        ).items():
            trials[slice_id][entries[slice_id]] = trial


def _predict_entry_states(
    trials: Mapping[int, Mapping[State, SliceResult]],
) -> tuple[dict[int, State], list[int], list[int]]:
    """Return predicted entry states and the slices not yet run from them, split into confirmed and speculative."""
    entries: dict[int, State] = {}
    confirmed, speculative = [], []
    product_id, state, is_confirmed = None, (), True
    for slice_id in sorted(trials):
        slice_trials = trials[slice_id]
        latest = next(reversed(slice_trials.values()))
        if product_id != latest.first_product:
            state, is_confirmed = (), True
        entry_state = entries[slice_id] = state
        if entry_state in slice_trials:
            state = slice_trials[entry_state].exit_state
        else:
            (confirmed if is_confirmed else speculative).append(slice_id)
            state = _predict_exit_state(entry_state, latest)
            is_confirmed = False
        # A product that starts within the slice does not depend on the slice's entry state.
        is_confirmed |= latest.first_product != latest.last_product
        product_id = latest.last_product
    return entries, confirmed, speculative


def _predict_exit_state(entry_state: State, trial: SliceResult) -> State:
    """Predict a slice's exit state for `entry_state`, based on a trial run from a different state."""
    if not entry_state or trial.closed_any or trial.first_product != trial.last_product:
        return trial.exit_state
    *older, auction = entry_state
    if trial.accepted_an_amount:
        price = max(auction.price, trial.exit_state[-1].price)
    else:
        price = auction.price + trial.default_bid_rise
    return (
        (*older, auction._replace(price=price)) if price < auction.cap else entry_state
    )


def _read_slices(partitioned: DataFrame, slice_ids: list[int]) -> DataFrame:
    """Read only the given slices, each sorted in its own partition."""
    partition_id = (F.array_position(F.lit(slice_ids), F.col(SLICE)) - 1).cast("int")
    selected = partitioned.where(F.col(SLICE).isin(slice_ids))
    return selected.repartitionById(len(slice_ids), partition_id).sortWithinPartitions(
        "product_id", *CALL_ORDER
    )


def _try_slices(
    sliced: DataFrame, entries: Mapping[int, State]
) -> dict[int, SliceResult]:
    """Run one pass over the slices, collecting only one summary row per slice to the driver."""

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_id, book, calls in _iter_slices(batches, entries):
            yield pa.record_batch(
                {
                    "number": [slice_id],
                    "trial": [json.dumps(simulate_slice(book, calls))],
                }
            )

    summaries = sliced.mapInArrow(
        simulate_partition, "number bigint, trial string"
    ).collect()
    return {row.number: SliceResult.from_json(row.trial) for row in summaries}


def simulate_slice(book: AuctionBook, calls: Iterable[pa.RecordBatch]) -> SliceResult:
    """Run one slice from the state of `book`, which must be initialized for the slice's first product."""
    first_product = book.product_id
    opened_count = len(book.auctions)
    accepted_explicit_bid = False
    default_bid_increase = 0
    for batch in calls:
        accepted = batch.filter(book.judge(batch)["error_code"].is_null())
        bids = accepted.filter(pc.equal(accepted["op"], BID))
        default_bids = bids.filter(bids["amount"].is_null())
        opened_count += pc.is_in(accepted["op"], pa.array([STORED_OP, LIST])).true_count
        accepted_explicit_bid |= len(bids) > len(default_bids)
        default_bid_increase += sum(to_python(default_bids["min_bid_increment"]))
    closed_any = opened_count > len(book.auctions)
    return SliceResult(
        first_product,
        book.product_id,
        book.auctions,
        closed_any,
        accepted_explicit_bid,
        default_bid_increase,
    )


def _iter_slices(
    batches: Iterator[pa.RecordBatch], entries: Mapping[int, State]
) -> Iterator[tuple[int, AuctionBook, Iterator[pa.RecordBatch]]]:
    """For each slice in a partition, yield its id, an `AuctionBook` initialized to its entry state, and its calls."""
    for slice_id, calls in groupby(batches, key=lambda batch: batch[SLICE][0].as_py()):
        first_batch = next(calls)
        yield slice_id, AuctionBook(
            first_batch["product_id"][0].as_py(), entries.get(slice_id, ())
        ), chain([first_batch], calls)

"""Jobs that replay the full call log, across all call types, against the exported auctions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.joins import union_by_name, upsert
from bidyard.functions.merge import get_changed_rows, three_way_merge
from bidyard.operators.auctions import campaign, clearance_campaign, history
from bidyard.operators.auctions.replay import replay
from bidyard.operators.auctions.rules import get_rejected_calls
from bidyard.plans.calendar import CAMPAIGN_LAST_DAY, CAMPAIGN_START
from bidyard.scratch import materialize_all
from bidyard.session import COMPRESSION_SETTINGS, preferring
from bidyard.sources.store import TableStore
from bidyard.sources.tables import Folders, Tables

OUTCOME_COLUMNS = ["call_id", "op", "error_code", "auction_id", "price"]

# Merge key per table. A product's auctions, or an auction's bids, must be merged as a unit to stay consistent.
MERGE_UNITS = {"auctions": "product_id", "bids": "auction_id"}


def replay_call_outcomes(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Replay all listings, bids, cancellations and expiry sweeps in order, and store the outcome of each."""
    store = TableStore(spark, output_dir)
    store.publish(
        replace={
            "call_outcomes": replay(Tables(spark, data_dir)).outcomes.select(
                OUTCOME_COLUMNS
            )
        }
    )
    return store.read("call_outcomes")


def replay_auctions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log against the exported auctions and merge the changes into the stored auctions table.

    Other jobs' changes to unaffected auctions are preserved. Rerunning after the log has grown removes
    listings that are now rejected. The job fails on a merge conflict if another job changed the same product.
    """
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    store.publish(
        replace=_merge_replay_results(
            store, tables, auctions=replay(tables).materialized().auctions
        )
    )
    return store.read("auctions")


def replay_bids(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log and merge the changes into the stored bids and auctions together; see `replay_auctions`."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    replayed = replay(tables).materialized().keep_histories()
    store.publish(
        replace=_merge_replay_results(
            store, tables, auctions=replayed.auctions, bids=replayed.bids(tables.bids)
        )
    )
    return store.read("bids")


def run_clearance_campaign(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    first_day: date = CAMPAIGN_START.date(),
    last_day: date = CAMPAIGN_LAST_DAY,
) -> DataFrame:
    """Run a campaign from the launch plan: list due products daily, process bids, settle and determine winners.

    Auctions and bids are merged into the stored tables as in `replay_bids`. Rejected bids and
    cancellations are written to `campaign_refusals`. Returns the auctions that the campaign opened.
    """
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    run = clearance_campaign.run_campaign(tables, first_day, last_day)
    merged = _merge_replay_results(
        store, tables, auctions=run.judged.auctions, bids=run.judged.bids(tables.bids)
    )
    store.publish(
        replace={
            **merged,
            "campaign_refusals": run.refusals,
            "campaign_results": run.results,
        }
    )
    return store.read("campaign_results").drop("auction_id")


def rejected_calls(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Store every rejected call in the log with its error code and message."""
    store = TableStore(spark, output_dir)
    tables = Tables(spark, data_dir)
    requests = history.check_history_requests(
        tables.auction_calls, tables.customer_accounts
    )
    store.publish(
        replace={
            "rejected_calls": union_by_name(
                get_rejected_calls(replay(tables).outcomes),
                get_rejected_calls(requests),
            )
        }
    )
    return store.read("rejected_calls")


def bid_history_at_call_time(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the point-in-time result of each bid history call, as of its timestamp."""
    tables = Tables(spark, data_dir)
    with preferring(spark, COMPRESSION_SETTINGS):
        replayed = replay(tables).without_refusals().materialized().keep_histories()
        return history.bid_history_at_call_time(
            tables.auction_calls, replayed, tables.bids, tables.customer_accounts
        )


def auction_daily_snapshots(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Reconstruct the active auctions and their prices at the end of each campaign day."""
    tables = Tables(spark, data_dir)
    return campaign.daily_snapshots(replay(tables).materialized(), tables.auction_calls)


def sweep_delay(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report the delay between auction expiry and the sweep, and the bids and listings rejected in that interval."""
    return campaign.sweep_delay(replay(Tables(spark, data_dir)).materialized())


def rule_change_impact(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare the call log's outcomes under the configured settings with those under the defaults."""
    tables = Tables(spark, data_dir)
    default_config_tables = tables.replace(
        auction_config=tables.auction_config.limit(0)
    )
    return campaign.rule_change_impact(replay(tables), replay(default_config_tables))


def hourly_call_outcomes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate the campaign's call volume and rejections by hour."""
    return campaign.hourly_outcomes(replay(Tables(spark, data_dir)))


def _merge_replay_results(
    store: TableStore, exports: Tables, **results: DataFrame
) -> dict[str, DataFrame]:
    """Return the stored tables with the replay `results` merged in, plus each result's diff against the exports.

    The diffs, named `replayed_<table>`, let the next replay distinguish this replay's changes from other jobs'.
    """
    tables = {}
    for name, result in zip(results, materialize_all(*results.values()), strict=True):
        exported = getattr(exports, name)
        previous_changes = store.get(f"replayed_{name}")
        base = (
            exported
            if previous_changes is None
            else upsert(exported, previous_changes, result.columns[0])
        )
        tables[name] = (
            three_way_merge(base, result, store.read(name), MERGE_UNITS[name])
            if name in store
            else result
        )
        tables[f"replayed_{name}"] = get_changed_rows(result, exported)
    return tables

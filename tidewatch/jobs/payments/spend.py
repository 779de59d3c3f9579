"""Spending reports per account."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.measures import greatest, row_count, total
from tidewatch.jobs.ingest.transactions import build_ledger_entries
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.operators.windows import WINDOW_END_COL, assign_tumbling_window
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.sinks.streams import for_each_batch
from tidewatch.sinks.tables import UpsertTable, DeduplicatedTable
from tidewatch.sources.feeds import TRANSACTIONS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.options import RunOptions


def account_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the account's running count and total to each stored transaction, in event-time order."""
    entries = slice_hot_keys(
        build_ledger_entries(TRANSACTIONS.read(spark, data_dir)),
        ["account_id"],
        ["ts", "seq"],
    )
    running_totals = with_running_aggregates(
        entries, {"txn_count": row_count(), "total_cents": total("amount_cents")}
    )
    return running_totals.unsliced().drop("amount_cents")


def hourly_account_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Incrementally update each account's hourly spend from the transaction stream.

    The ledger table deduplicates redeliveries. Every new transaction updates its hour, however late it arrives.
    """
    folder = resolve_output_folder(spark, output)
    ledger = DeduplicatedTable(folder / "ledger", ["seq"])
    report = UpsertTable(folder / "report", ["account_id", WINDOW_END_COL])
    measures = {
        "txn_count": row_count(),
        "total_cents": total("amount_cents"),
        "max_cents": greatest("amount_cents"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.write(build_ledger_entries(batch_df), batch_id)
        report.accumulate(
            assign_tumbling_window(ledger.added_by(batch_id), timedelta(hours=1)),
            measures,
            batch_id,
        )

    for_each_batch(
        TRANSACTIONS.stream(spark, data_dir, run, any_order=True),
        process_batch,
        folder,
        run,
        shown=[report],
    )
    return report.read()

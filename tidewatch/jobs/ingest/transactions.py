"""Ingest transactions from text exports and from a feed with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.numbers import cents
from tidewatch.sinks.streams import for_each_batch
from tidewatch.sinks.tables import AppendTable, DeduplicatedTable, VersionedOutput
from tidewatch.sources.feeds import TRANSACTION_LINES, TRANSACTIONS
from tidewatch.sources.lines import STATUS_OK, parse_transaction_lines, split_by_status
from tidewatch.storage import cached, resolve_output_folder
from tidewatch.streaming.options import RunOptions


def build_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Deduplicate already validated ``transactions`` and convert their amounts to integer cents."""
    return transactions.distinct().select(
        "seq", "account_id", "ts", cents("amount").alias("amount_cents")
    )


def resolve_fraud_labels(labels: DataFrame) -> DataFrame:
    """Return one ``is_fraud`` per labelled ``seq``: true if any label is true, null if all are null."""
    return labels.groupBy(F.col("txn_seq").alias("seq")).agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )


def ingest_transaction_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a comma-separated export into a typed table, and quarantine invalid lines.

    A rerun replaces both tables. Returns every line's ``status``, with the parsed transaction if it is ``ok``.
    """
    folder = resolve_output_folder(spark, output)
    with cached(
        parse_transaction_lines(TRANSACTION_LINES.read(spark, data_dir))
    ) as parsed:
        valid, rejected = split_by_status(parsed)
        valid = VersionedOutput(folder / "transactions").replace(valid)
        rejected = VersionedOutput(folder / rules.QUARANTINE).replace(rejected)
    stored = valid.unionByName(rejected, allowMissingColumns=True)
    return stored.select("seq", "status", "account_id", "ts", "amount_cents").fillna(
        {"status": STATUS_OK}
    )


def transaction_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
) -> DataFrame:
    """Merge the transaction stream into a deduplicated ledger, and quarantine invalid rows.

    Transactions may arrive out of order and more than once.
    """
    folder = resolve_output_folder(spark, output)
    ledger = DeduplicatedTable(folder / "ledger", ["seq"])
    quarantine = AppendTable(folder / rules.QUARANTINE)

    def process_batch(transactions: DataFrame, batch_id: int) -> None:
        quarantine.write(TRANSACTIONS.rejected(transactions), batch_id)
        ledger.write(build_ledger_entries(TRANSACTIONS.valid(transactions)), batch_id)

    for_each_batch(
        TRANSACTIONS.stream_raw(spark, data_dir, run, any_order=True),
        process_batch,
        folder,
        run,
        shown=[ledger],
    )
    return ledger.read()

"""Alerts on account transactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.cli import run_job
from tidewatch.functions.times import shift_timestamp
from tidewatch.jobs.ingest.transactions import (
    resolve_fraud_labels,
    build_ledger_entries,
)
from tidewatch.operators.duplicates import first_deliveries
from tidewatch.operators.rolling import with_previous_value
from tidewatch.operators.transforms import build_transaction_alerts
from tidewatch.operators.windows import with_trailing_sums
from tidewatch.sinks.streams import Sink, append_stream
from tidewatch.sinks.tables import AppendTable, DeduplicatedTable
from tidewatch.sources.feeds import FRAUD_LABELS, TRANSACTIONS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import NO_STATE, BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import FeedOrderError, run_steps


def small_then_large(
    transactions: DataFrame,
    small: float = rules.SMALL_PAYMENT,
    large: float = rules.LARGE_PAYMENT,
    within: timedelta = rules.PAYMENT_SPAN,
    state: BatchState = NO_STATE,
) -> DataFrame:
    """Return payments above ``large`` that directly follow one below ``small``, less than ``within`` later."""
    pairs = with_previous_value(
        transactions, ["account_id"], ["seq", "ts", "amount"], carry=state
    )
    in_window = (F.col("ts") >= F.col("previous_ts")) & (
        F.col("ts") < shift_timestamp("previous_ts", within)
    )
    alerts = pairs.filter(
        (F.col("previous_amount") < small) & (F.col("amount") > large) & in_window
    )
    return alerts.select(
        "seq", "account_id", "ts", "amount", F.col("previous_seq").alias("small_seq")
    )


def account_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    where: str | None = None,
) -> DataFrame:
    """Write an alert to ``send-alerts`` for every streamed transaction that has an account ID.

    ``where`` is an optional SQL filter, such as ``amount > 500``.
    """
    transactions = TRANSACTIONS.stream_raw(spark, data_dir, run, any_order=True)
    alerts = build_transaction_alerts(transactions, F.expr(where) if where else None)
    return append_stream(
        alerts, resolve_output_folder(spark, output), run, rules.ALERT_SINK
    )


def small_then_large_fraud(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    small: float = rules.SMALL_PAYMENT,
    large: float = rules.LARGE_PAYMENT,
    within: timedelta = rules.PAYMENT_SPAN,
) -> DataFrame:
    """Alert when an account's small payment is directly followed by a large one, a sign of card testing.

    A transaction with an old ``seq`` must be a redelivery. A previously unseen one fails the job, because
    the account's later transactions have already been evaluated without it.
    """
    folder = resolve_output_folder(spark, output)
    alerts_table = AppendTable(folder / rules.ALERT_SINK)
    seen_table = DeduplicatedTable(folder / "seen", ["seq"])

    def process_batch(batch_df: DataFrame, state: BatchState) -> dict[Sink, DataFrame]:
        new_df, redelivered_df = first_deliveries(batch_df, carry=state)
        if out_of_order_row := seen_table.unseen(
            redelivered_df, state.batch_id
        ).first():
            raise FeedOrderError(
                f"Transaction {out_of_order_row.seq} came for the first time after later ones."
            )
        return {
            alerts_table: small_then_large(new_df, small, large, within, state),
            seen_table: new_df.select("seq", "ts"),
        }

    run_steps(
        TRANSACTIONS.stream(spark, data_dir, run),
        process_batch,
        folder,
        run,
        order=["seq"],
        redelivers=True,
    )
    return alerts_table.read()


def account_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    within: timedelta = rules.PAYMENT_SPAN,
    at_least: int = 5,
) -> DataFrame:
    """Flag stored transactions whose account has ``at_least`` payments or more in the trailing ``within`` window."""
    entries = build_ledger_entries(TRANSACTIONS.read(spark, data_dir))
    totals = with_trailing_sums(
        entries,
        ["account_id"],
        within,
        {"txn_count": F.lit(1), "total_cents": "amount_cents"},
    )
    return totals.filter(F.col("txn_count") >= at_least).drop("amount_cents")


def payment_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alert rule's precision and recall against the reviewed transactions.

    Returns one row per rule. ``precision`` is null if no alerts were reviewed, and ``recall`` if no fraud is labeled.
    """
    transactions = TRANSACTIONS.read(spark, data_dir).distinct()
    alerts_by_rule = {
        "large": transactions.filter(F.col("amount") > rules.LARGE_PAYMENT),
        "small_then_large": small_then_large(transactions),
        "velocity": account_velocity_alerts(spark, data_dir),
    }
    labeled = transactions.select("seq").join(
        resolve_fraud_labels(FRAUD_LABELS.read(spark, data_dir)), "seq", "left"
    )
    for name, alerts in alerts_by_rule.items():
        labeled = labeled.join(
            alerts.select("seq", F.lit(True).alias(name)), "seq", "left"
        )

    def score_rule(name: str, alerted: Column) -> Column:
        reviewed_count = F.count_if(alerted & F.col("is_fraud").isNotNull())
        true_positives = F.count_if(alerted & F.col("is_fraud"))
        return F.struct(
            F.lit(name).alias("rule"),
            F.count_if(alerted).alias("alert_cnt"),
            reviewed_count.alias("reviewed_cnt"),
            F.try_divide(true_positives, reviewed_count).alias("precision"),
            F.try_divide(true_positives, F.count_if("is_fraud")).alias("recall"),
        )

    metrics = F.array(
        score_rule("every", F.lit(True)),
        *(score_rule(name, F.col(name)) for name in alerts_by_rule),
    )
    return labeled.agg(metrics.alias("grades")).select(F.inline("grades"))


def main() -> None:
    run_job(account_alerts)


if __name__ == "__main__":
    main()

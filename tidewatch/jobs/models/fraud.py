"""Fraud detection with a classifier trained on labelled transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.functions.measures import row_count, total
from tidewatch.functions.times import seconds_between
from tidewatch.jobs.ingest.transactions import resolve_fraud_labels
from tidewatch.operators.classification import assemble_features, train_and_score
from tidewatch.operators.ordered import with_lag_array, with_running_aggregates
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.sources.feeds import FRAUD_LABELS, TRANSACTIONS
from tidewatch.storage import materialize, resolve_output_folder

# One in every N transactions is held out of training.
HOLD_OUT_EVERY = 5

# Number of preceding payments per account used to detect a burst.
BURST_LENGTH = 3

# End of the night period, in seconds after midnight UTC.
NIGHT_END_SECONDS = 6 * 3600
SECONDS_PER_DAY = 24 * 3600

# Amounts are capped at this value, because larger ones add no signal.
AMOUNT_CEILING = 10_000.0


def fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Train and save a fraud model, and score every transaction with it.

    Labels of ``held_out`` transactions are excluded from training, so they can be used for evaluation.
    If ``retrain`` is false, the model saved under ``output`` by a previous run is used.
    """
    examples = (
        build_payment_features(TRANSACTIONS.read(spark, data_dir).distinct())
        .join(resolve_fraud_labels(FRAUD_LABELS.read(spark, data_dir)), "seq", "left")
        .withColumn("held_out", F.col("seq") % HOLD_OUT_EVERY == 0)
    )
    model_store = VersionedOutput(resolve_output_folder(spark, output) / "model")
    return train_and_score(
        materialize(examples),
        F.when(~F.col("held_out"), F.col("is_fraud")),
        model_store,
        retrain,
    )


def build_payment_features(transactions: DataFrame) -> DataFrame:
    """Build features from each transaction and its account's preceding transactions, in arrival order."""
    amount = F.col("amount")
    log_amount = F.log1p(F.least(F.abs(amount), F.lit(AMOUNT_CEILING)))
    with_lags = with_lag_array(
        slice_hot_keys(transactions, ["account_id"], ["seq"]),
        ["ts", "amount"],
        BURST_LENGTH,
    )
    with_history = with_running_aggregates(
        with_lags,
        {"past_count": row_count(), "past_size": total(log_amount)},
        inclusive=False,
    ).rows

    def seconds_since(lag: int) -> Column:
        return F.abs(seconds_between(F.col("recent_ts")[lag - 1], "ts"))

    span_seconds = rules.PAYMENT_SPAN.total_seconds()
    is_large = amount > rules.LARGE_PAYMENT
    follows_small = (F.col("recent_amount")[0] < rules.SMALL_PAYMENT) & (
        seconds_since(1) < span_seconds
    )
    log_amount_deviation = log_amount - F.col("past_size") / F.col("past_count")
    features = [
        log_amount,
        amount <= 0,
        amount < rules.SMALL_PAYMENT,
        is_large,
        follows_small,
        follows_small & is_large,
        F.exp(-seconds_since(1) / span_seconds),
        F.exp(-seconds_since(BURST_LENGTH) / span_seconds),
        log_amount_deviation,
        F.abs(log_amount_deviation),
        F.log1p("past_count"),
        F.pmod(F.unix_seconds("ts"), F.lit(SECONDS_PER_DAY)) < NIGHT_END_SECONDS,
    ]
    return with_history.select("seq", "account_id", assemble_features(features))

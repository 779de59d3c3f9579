"""Jobs that route readings and alerts to their sinks."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import rules
from tidewatch.jobs.alarms.fire import detect_fire_alerts, is_hot, get_smoke_max_wait
from tidewatch.jobs.alarms.freeze import is_freezing
from tidewatch.operators.routing import process_rows
from tidewatch.operators.transforms import flat_map_rows
from tidewatch.operators.watermarks import is_behind
from tidewatch.sinks.tables import DeduplicatedTable, NamedOutputs
from tidewatch.sources.feeds import READINGS, SMOKE, TRANSACTIONS
from tidewatch.storage import resolve_output_folder
from tidewatch.streaming.carry import BatchState
from tidewatch.streaming.options import RunOptions
from tidewatch.streaming.steps import union_streams, feed, run_steps, run_to_outputs


def flat_map_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored reading and breached temperature threshold, with the breach margin."""
    temperature = F.col("temperature")
    margins = {
        "deep_cold": rules.DEEP_COLD_F - temperature,
        "freezing": rules.FREEZING_F - temperature,
        "hot": temperature - rules.HOT_F,
    }
    breaches = [
        F.when(margin > 0, F.struct("seq", F.lit(name), "sensor_id", margin))
        for name, margin in margins.items()
    ]
    schema = "seq bigint, limit_name string, sensor_id string, margin double"
    return flat_map_rows(READINGS.read(spark, data_dir), F.array(*breaches), schema)


def route_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    routes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write each streamed reading to every matching route, or to ``main`` if none match.

    Conditions may reference the ``watermark`` column. The default routes are ``late``, ``freezing`` and ``hot``.
    """
    if routes is None:
        routes = {"late": is_behind(), "freezing": is_freezing(), "hot": is_hot()}

    def process_batch(readings: DataFrame, state: BatchState) -> dict[str, DataFrame]:
        return process_rows(readings, routes, carry=state)

    outputs = NamedOutputs(
        resolve_output_folder(spark, output),
        [rules.MAIN_OUTPUT, *routes],
        label="route",
    )
    return run_to_outputs(
        READINGS.stream(spark, data_dir, run).drop("arrived_at"),
        process_batch,
        outputs,
        run,
        order=["seq"],
    )


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: RunOptions = RunOptions(),
    *,
    patience: timedelta | None = None,
) -> DataFrame:
    """Write freezing, fire and large-payment alerts from three streams to one sink, exactly once.

    Hot readings are buffered until the smoke feed catches up, as in ``fire_watch``.
    """
    folder = resolve_output_folder(spark, output)
    max_wait = get_smoke_max_wait(run, patience)
    outbox = DeduplicatedTable(folder / rules.ALERT_SINK, ["kind", "seq"])

    def process_batch(
        batch: DataFrame, state: BatchState
    ) -> dict[DeduplicatedTable, DataFrame]:
        readings = feed(batch, "readings")
        samples = feed(batch, "smoke")
        alerts = [
            _as_alerts(readings.filter(is_freezing()), "freeze", "sensor_id"),
            _as_alerts(
                detect_fire_alerts(readings, samples, "arrived_at", max_wait, state),
                "fire",
                "sensor_id",
            ),
            _as_alerts(feed(batch, "payments"), "account", "account_id").distinct(),
        ]
        return {outbox: reduce(DataFrame.unionByName, alerts)}

    stream = union_streams(
        readings=READINGS.stream(spark, data_dir, run),
        smoke=SMOKE.stream(spark, data_dir, run),
        payments=TRANSACTIONS.stream(spark, data_dir, run)
        .filter(F.col("amount") > rules.LARGE_PAYMENT)
        .drop("amount"),
    )
    run_steps(stream, process_batch, folder, run, order=["arrived_at"])
    return outbox.read()


def _as_alerts(df: DataFrame, kind: str, subject_col: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        "seq",
        F.col(subject_col).cast("string").alias("subject"),
        "ts",
    )

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import numbered, table, values
from tidewatch import rules
from tidewatch.functions.numbers import cents
from tidewatch.functions.text import format_template
from tidewatch.operators.routing import route, side_output
from tidewatch.operators.transforms import (
    filter_readings,
    flat_map_rows,
    jitter_timestamps,
    map_rows,
    smoke_levels,
    split_ids,
    to_celsius,
    build_transaction_alerts,
)


def test_filter_readings_threshold_is_inclusive(spark):
    readings_df = numbered(spark, "temperature double", [(25.0,), (24.99,)])
    assert values(filter_readings(readings_df), "seq") == [1]


def test_converts_fahrenheit_to_celsius(spark):
    readings_df = numbered(spark, "temperature double", [(-40.0,), (32.0,), (212.0,)])
    assert values(to_celsius(readings_df), "temperature") == pytest.approx(
        [-40, 0, 100]
    )


def test_cents_rounds_half_away_from_zero(spark):
    amounts_df = numbered(spark, "amount double", [(-0.125,), (0.124,), (0.125,)])
    assert values(amounts_df.select(cents("amount").alias("cents"))) == [-13, 12, 13]


def test_split_drops_only_trailing_empty_tokens(spark):
    expected = {
        "sensor_1": ["sensor", "1"],
        "a__b": ["a", "", "b"],
        "_a": ["", "a"],
        "a__": ["a"],
        "_": [],
        "": [""],
    }
    tokens_df = split_ids(
        numbered(spark, "sensor_id string", [(sensor_id,) for sensor_id in expected])
    )
    assert values(tokens_df) == [
        (seq, index, token)
        for seq, tokens in enumerate(expected.values(), 1)
        for index, token in enumerate(tokens)
    ]


def test_jitter_is_deterministic_and_bounded_for_any_seq(spark):
    seqs = [-(2**63), -1, 0, 1, 2**31, 2**63 - 1]
    jittered_df = jitter_timestamps(
        table(spark, "seq bigint, ts timestamp", [(seq, 0) for seq in seqs])
    )
    assert values(jittered_df, "ts", by="seq") == [
        seq % 2147483647 * 2654435761 % 7000 for seq in seqs
    ]


def test_zero_jitter_leaves_timestamps_unchanged(spark):
    assert values(
        jitter_timestamps(numbered(spark, "ts timestamp", [(5,)]), timedelta(0))
    ) == [(1, 5)]


def test_smoke_level_is_high_only_above_threshold(spark):
    levels_df = smoke_levels(numbered(spark, "measure double", [(0.8,), (0.8001,)]))
    assert values(levels_df, "smoke_level", by="seq") == ["LOW", "HIGH"]


def test_transaction_alerts_drop_null_accounts_and_apply_optional_filter(spark):
    payments_df = numbered(
        spark,
        "account_id bigint, amount double",
        [(1, 0.5), (1, 600.0), (2, None), (None, 900.0)],
    )
    assert values(build_transaction_alerts(payments_df), "id") == [1, 1, 2]
    assert values(build_transaction_alerts(payments_df, F.col("amount") > 500)) == [
        (2, 1)
    ]


def test_map_rows_filters_then_maps_then_derives_keys(spark):
    @F.pandas_udf("bigint")
    def triple(numbers: pd.Series) -> pd.Series:
        return numbers * 3

    df = table(spark, "n bigint", [(1,), (2,), (5,)])
    mapped_df = map_rows(
        df, F.col("n") > 1, {"n": triple("n")}, {"is_large": F.col("n") > 10}
    )
    assert values(mapped_df) == [(6, False), (15, True)]


def test_flat_map_accepts_expression_or_function(spark):
    df = table(spark, "n int", [(0,), (1,), (2,)])
    expression_df = flat_map_rows(
        df, F.array_repeat(F.struct("n"), F.col("n")), "copy bigint"
    )
    function_df = flat_map_rows(
        df, lambda batch: pd.DataFrame({"copy": batch.n.repeat(batch.n)}), "copy bigint"
    )
    assert values(expression_df) == values(function_df) == [1, 2, 2]
    assert expression_df.dtypes == function_df.dtypes == [("copy", "bigint")]


def test_side_output_copies_or_diverts(spark):
    readings_df = numbered(
        spark,
        "id string, temperature double",
        [("sensor_1", 31.99), ("b", 32.0), ("c", None)],
    )
    is_freezing = F.col("temperature") < rules.FREEZING_F

    main_df, side_df = side_output(
        readings_df, is_freezing, message=format_template(rules.FREEZE_MESSAGE, "id")
    )
    assert values(main_df, "seq") == [1, 2, 3]
    assert values(side_df, "message") == ["Freezing Alarm forsensor_1"]
    assert values(side_output(readings_df, is_freezing, divert=True).main, "seq") == [
        2,
        3,
    ]


def test_route_sends_rows_to_all_matches_and_defaults_to_main(spark):
    df = numbered(spark, "n int", [(1,), (2,), (6,), (None,)])
    routed = route(df, {"even": F.col("n") % 2 == 0, "large": F.col("n") > 5})
    seqs_by_route = {name: values(route_df, "seq") for name, route_df in routed.items()}
    assert seqs_by_route == {"main": [1, 4], "even": [2, 3], "large": [3]}
    with pytest.raises(ValueError, match="main"):
        route(df, {"main": F.lit(True)})

"""Check that sketch estimates stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import query, to_sorted_pandas
from tests.helpers import append_feed_file
from tidewatch.jobs.fleet.traffic import approx_active_sensors, approx_busiest_sensors
from tidewatch.jobs.late_data.reports import approx_disorder_quantiles
from tidewatch.jobs.temperature.quantiles import approx_temperature_quantiles
from tidewatch.sources.feeds import READINGS

MINUTE_WINDOW_END_SQL = (
    "time_bucket(INTERVAL 1 MINUTE, {}) + INTERVAL 1 MINUTE AS window_end"
)


@pytest.fixture(scope="module", params=["few readings", "more than the sketches hold"])
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param == "few readings":
        return awkward_dir
    count, rng = 200_000, np.random.default_rng(3)
    frequencies = {"": 0.3, "just listed": 0.0105, "never listed": 0.004}
    sampled_ids = rng.choice(
        [*frequencies, None],
        count,
        p=[*frequencies.values(), 1 - sum(frequencies.values())],
    )
    arrival_times = np.linspace(0, 119e6, count).astype(int)
    columns = {
        "seq": np.arange(count),
        "sensor_id": [
            f"s{seq % 70_000}" if sensor_id is None else sensor_id
            for seq, sensor_id in enumerate(sampled_ids)
        ],
        "ts": pa.array(
            arrival_times - rng.exponential(3e6, count).astype(int),
            pa.timestamp("us", "UTC"),
        ),
        "temperature": rng.normal(60, 20, count),
        "arrived_at": pa.array(arrival_times, pa.timestamp("us", "UTC")),
    }
    high_cardinality_dir = tmp_path_factory.mktemp("crowded")
    append_feed_file(high_cardinality_dir, READINGS, pa.table(columns)[: count // 3])
    append_feed_file(high_cardinality_dir, READINGS, pa.table(columns)[count // 3 :])
    return high_cardinality_dir


def assert_rank_within_error(estimate, population, quantile, rank_error):
    assert (population == estimate).any()
    assert (population < estimate).mean() <= quantile + rank_error
    assert (population <= estimate).mean() >= quantile - rank_error


def test_active_sensors(spark, data_dir):
    estimated = to_sorted_pandas(approx_active_sensors(spark, str(data_dir)))
    exact = query(
        """
        SELECT size, time_bucket(to_seconds(size), ts) + to_seconds(size) AS window_end,
            count(*) AS cnt, count(DISTINCT sensor_id) AS sensors
        FROM (SELECT *, unnest([10, 60, 3600]) AS size FROM readings) GROUP BY ALL
        """,
        data_dir,
    )
    assert estimated.iloc[:, :3].values.tolist() == exact.iloc[:, :3].values.tolist()
    assert (
        (estimated.sensor_estimate - exact.sensors).abs() <= 0.05 * exact.sensors
    ).all()


def test_busiest_sensors(spark, data_dir):
    exact = query(
        f"""
        SELECT *, (sum(cnt) OVER (PARTITION BY window_end))::BIGINT AS window_cnt
        FROM (SELECT {MINUTE_WINDOW_END_SQL.format("arrived_at")}, sensor_id, count(*) AS cnt FROM readings GROUP BY ALL)
        """,
        data_dir,
    )
    estimated = to_sorted_pandas(approx_busiest_sensors(spark, str(data_dir)))
    heavy_hitters = exact.merge(estimated)
    assert len(heavy_hitters) == len(estimated)
    assert (heavy_hitters.cnt >= 0.01 * heavy_hitters.window_cnt).sum() == (
        exact.cnt >= 0.01 * exact.window_cnt
    ).sum()
    assert (heavy_hitters.cnt >= 0.005 * heavy_hitters.window_cnt).all()
    assert (
        (heavy_hitters.cnt_estimate - heavy_hitters.cnt).abs()
        <= 0.005 * heavy_hitters.window_cnt
    ).all()


def test_temperature_percentiles(spark, data_dir):
    windows = query(
        f"SELECT {MINUTE_WINDOW_END_SQL.format('ts')}, temperature FROM readings",
        data_dir,
    ).groupby("window_end")
    estimated = to_sorted_pandas(approx_temperature_quantiles(spark, str(data_dir)))
    assert estimated.pct.tolist() == [5, 50, 95, 99] * len(windows)
    for row in estimated.itertuples():
        temperatures = windows.get_group(row.window_end).temperature
        assert row.cnt == len(temperatures)
        assert_rank_within_error(
            row.temperature_estimate, temperatures, row.pct / 100, 0.005
        )


def test_disorder_quantiles(spark, data_dir):
    delay_sql = "greatest((epoch_us(watermark) + 5000000 - epoch_us(ts)) // 1000, 0)"
    delays_ms = query(f"SELECT {delay_sql} AS ms FROM stamped", data_dir).ms
    estimated = to_sorted_pandas(approx_disorder_quantiles(spark, str(data_dir)))
    assert estimated.per_mille.tolist() == [500, 900, 950, 990, 995]
    for row in estimated.itertuples():
        assert row.cnt == len(delays_ms)
        assert_rank_within_error(row.delay_ms, delays_ms, row.per_mille / 1000, 0.001)

"""Small synthetic test feeds with a high density of edge cases.

One hot key accounts for half of the rows. Timestamps fall on a coarse grid, or a millisecond or microsecond off it,
to produce ties and hit every boundary. Both timestamps and ``seq`` range from negative to positive.
"""

import math
import os
import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidewatch.sources.feeds import (
    EVENTS,
    FRAUD_LABELS,
    READING_LINES,
    READINGS,
    SMOKE,
    TRANSACTION_LINES,
    TRANSACTIONS,
    TRIPLES,
)

SECOND = 1_000_000
INSTANT = pa.timestamp("us", tz="UTC")
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# Split points that divide each feed into three batches. The smoke feed first lags behind the readings, then leads.
NUM_BATCHES = 3
SPLIT_POINTS_BY_FEED = {SMOKE.name: (0, 0.15, 0.9, 1)}
DEFAULT_SPLIT_POINTS = (0, 0.4, 0.7, 1)


def write_shuffled_feeds(data_dir: Path) -> None:
    for name, table in feeds().items():
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        pq.write_table(table.take(shuffled_indices), data_dir / f"{name}.parquet")


def write_feed_batch(data_dir: Path, batch_id: int) -> None:
    """Write batch ``batch_id`` of every feed, with its rows in reverse order."""
    for name, table in feeds().items():
        start, stop = (
            round(fraction * len(table))
            for fraction in SPLIT_POINTS_BY_FEED.get(name, DEFAULT_SPLIT_POINTS)[
                batch_id : batch_id + 2
            ]
        )
        path = data_dir / f"{name}.parquet" / f"{batch_id}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table.take(list(reversed(range(start, stop)))), path)
        os.utime(path, (path.stat().st_mtime + batch_id,) * 2)


@cache
def feeds() -> dict[str, pa.Table]:
    """Return every feed by name, with rows in arrival order."""
    rng = random.Random(7)
    transactions = _generate_transactions(rng)
    return {
        READINGS.name: _generate_readings(rng),
        SMOKE.name: _generate_smoke_samples(rng),
        TRANSACTIONS.name: transactions,
        FRAUD_LABELS.name: _generate_labels(rng, transactions),
        TRIPLES.name: _generate_triples(rng),
        EVENTS.name: _generate_events(rng),
        READING_LINES.name: _build_lines_table(
            ['{"id": "a", "timestamp": 1, "temperature": 2}', "{", None, '{"id": 1}']
            * 3
        ),
        TRANSACTION_LINES.name: _build_lines_table(
            [
                "1,2,3",
                " 01 , 2 , -0.5 ",
                "1,2",
                "a,2,3",
                "1,-2,3",
                "1,2,3.456",
                "",
                None,
            ]
        ),
    }


def _generate_seqs(rng: random.Random, count: int) -> list[int]:
    return sorted(rng.sample(range(-(2**40), 2**40), count))


def _generate_timestamps(
    rng: random.Random, count: int, start: int, steps: list[float]
) -> list[int]:
    return list(
        accumulate(
            (int(rng.choice(steps) * SECOND) for _ in range(count - 1)),
            initial=start * SECOND,
        )
    )


def _jitter_timestamp(rng: random.Random, ts: int, lags: list[float]) -> int:
    return (
        ts
        - int(rng.choice(lags) * SECOND)
        + rng.choice([0, 0, 0, 0, -1000, -1000, -1001, -999, -1, 1000])
    )


def _inject_bad_values(rng: random.Random, column: list, replacements: list) -> list:
    return [
        rng.choice(replacements) if rng.random() < 0.03 else value for value in column
    ]


def _generate_readings(rng: random.Random, count: int = 900) -> pa.Table:
    id_pool = (
        ["sensor_0"] * 14
        + ["stuck"] * 5
        + ["sensor_12"] * 3
        + ["SENSOR_12", "sensor_12 ", "", "__", "_ü__b_", "a',"]
    )
    arrival_times = _generate_timestamps(
        rng, count, -70, [0] * 150 + [0.125] * 100 + [0.25] * 50 + [0.5] * 20 + [10]
    )
    rows = []
    for arrived_at in arrival_times:
        sensor_id = rng.choice(id_pool)
        ts = _jitter_timestamp(
            rng, arrived_at, [0] * 20 + [-1, 0.25, 1, 5, 5, 6, 9, 10, 11, 15, 20, 10**8]
        )
        temperature = rng.choice(
            [
                -0.0,
                0.0,
                24.99,
                25,
                31.99,
                32,
                100,
                100.01,
                120,
                round(rng.gauss(60, 40), 2),
            ]
        )
        new_row = (sensor_id, ts, 31.5 if sensor_id == "stuck" else float(temperature))
        rows.append(rng.choice(rows) if rows and rng.random() < 0.05 else new_row)
    sensor_ids, event_times, temperatures = map(list, zip(*rows))
    return pa.table(
        {
            "seq": _generate_seqs(rng, count),
            "sensor_id": _inject_bad_values(rng, sensor_ids, [None, "lonely"]),
            "ts": pa.array(_inject_bad_values(rng, event_times, [None]), INSTANT),
            "temperature": _inject_bad_values(rng, temperatures, NON_FINITE_VALUES),
            "arrived_at": pa.array(arrival_times, INSTANT),
        }
    )


def _generate_smoke_samples(rng: random.Random, count: int = 200) -> pa.Table:
    arrival_times = _generate_timestamps(rng, count, -60, [0, 0, 0.25, 0.5, 1, 1.5])
    measures = list(
        accumulate(
            range(count),
            lambda prev, _: rng.choice([prev] * 9 + [0.1, 0.8, 0.8001, 2.0]),
        )
    )
    return pa.table(
        {
            "seq": _generate_seqs(rng, count),
            "ts": pa.array(
                _inject_bad_values(
                    rng,
                    [
                        _jitter_timestamp(rng, ts, [0, 0, 0, 1, 4])
                        for ts in arrival_times
                    ],
                    [None],
                ),
                INSTANT,
            ),
            "measure": pa.array(
                _inject_bad_values(rng, measures, NON_FINITE_VALUES), pa.float64()
            ),
            "arrived_at": pa.array(arrival_times, INSTANT),
        }
    )


def _generate_transactions(rng: random.Random, count: int = 400) -> pa.Table:
    event_times = [
        _jitter_timestamp(rng, ts, [0] * 9 + [30, 90_000])
        for ts in _generate_timestamps(rng, count, -4000, [0, 0, 5, 10, 30, 60])
    ]
    amounts = rng.choices(
        [-20.125, 0.0, 0.005, 0.99, 1.0, 17.345, 500.0, 500.01, 2500.0], k=count
    )
    unique_transactions = pa.table(
        {
            "seq": _generate_seqs(rng, count),
            "account_id": _inject_bad_values(
                rng, rng.choices([1, 1, 1, 1, 2, 3, -4, 2**62], k=count), [None]
            ),
            "ts": pa.array(_inject_bad_values(rng, event_times, [None]), INSTANT),
            "amount": _inject_bad_values(
                rng, amounts, [*NON_FINITE_VALUES, 1e9, -1e9, 999_999_999.99]
            ),
        }
    )
    row_indices = []
    for index in range(count):
        row_indices += [index, rng.randint(0, index)] if rng.random() < 0.2 else [index]
    return unique_transactions.take(row_indices)


def _generate_labels(
    rng: random.Random, transactions: pa.Table, count: int = 200
) -> pa.Table:
    labeled_seqs = rng.choices(transactions["seq"].to_pylist(), k=count)
    return pa.table(
        {
            "txn_seq": labeled_seqs,
            "is_fraud": rng.choices([True, False, False, None], k=count),
        }
    )


def _generate_triples(rng: random.Random, count: int = 300) -> pa.Table:
    triples = [
        [
            rng.choice([7, 7, 7, -1, 0, 3]),
            rng.choice([2**31 - 1, -5, 0, 9]),
            rng.randint(-3, 9),
        ]
        for _ in range(count)
    ]
    dirty_triples = _inject_bad_values(
        rng,
        triples,
        [None, [], [7, 1], [7, 1, 1, 1], [7, None, 1], [None, 1, 1], [7, 1, None]],
    )
    return pa.table(
        {
            "seq": _generate_seqs(rng, count),
            "triple": pa.array(dirty_triples, pa.list_(pa.int32())),
        }
    )


def _generate_events(rng: random.Random, count: int = 100) -> pa.Table:
    event_times = [
        _jitter_timestamp(rng, ts, [0])
        for ts in _generate_timestamps(rng, count, -86_400, [0, 0, 0, 21_600])
    ]
    return pa.table(
        {
            "event_id": rng.choices(range(count), k=count),
            "ts": pa.array(
                _inject_bad_values(rng, event_times, [None]), pa.timestamp("us")
            ),
            "user_id": _inject_bad_values(rng, rng.choices([1, 2], k=count), [None]),
            "event_type": _inject_bad_values(
                rng, rng.choices(["view", "View", ""], k=count), [None]
            ),
            "value": _inject_bad_values(
                rng, [rng.uniform(-1, 1) for _ in range(count)], NON_FINITE_VALUES
            ),
        }
    )


def _build_lines_table(lines: list[str | None]) -> pa.Table:
    return pa.table({"seq": range(len(lines)), "line": lines})

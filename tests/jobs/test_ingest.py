import json
import math
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import query
from tests.helpers import (
    TINY_ARROW_BATCHES,
    configured,
    append_feed_file,
    get_max_stage_tasks,
    values,
)
from tidewatch.jobs.counters.totals import running_totals_of
from tidewatch.jobs.ingest.readings import (
    compact_reading_log,
    dedupe_readings,
    export_reading_text,
    ingest_reading_lines,
    raw_lines_to_report,
    validate_readings,
)
from tidewatch.jobs.ingest.transactions import (
    ingest_transaction_lines,
    transaction_ledger_merge,
)
from tidewatch.settings import STEP_BYTES_PER_CORE, ROWS_PER_TASK
from tidewatch.sinks.tables import AppendTable, VersionedOutput
from tidewatch.sources.feeds import (
    READING_LINES,
    READINGS,
    TRANSACTION_LINES,
    TRANSACTIONS,
    InvalidRowsError,
    SchemaMismatchError,
)
from tidewatch.streaming.steps import run_to_table


def message(sensor_id='"a"', timestamp="1", temperature="2", more=""):
    return f'{{"id": {sensor_id}, "timestamp": {timestamp}, "temperature": {temperature}{more}}}'


# Synthetic malformed and unusual messages.
EDGE_CASE_MESSAGES = [
    *[
        None,
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "{",
        message()[:-1],
        f"[{message()}]",
    ],
    *[
        message() + suffix
        for suffix in (
            " \t\r\n",
            "x",
            "}",
            ",",
            ",1",
            "]",
            " " + message(),
            "\x00",
            "\x0c",
            "// note",
        )
    ],
    *[prefix + message() for prefix in (" \n", "﻿", "\x0b", "1,")],
    *[
        message().replace('"', "'"),
        message().replace('"id"', "id"),
        message().replace('"id"', '"ID"'),
    ],
    message().replace('"id"', r'"id"'),
    *[
        message(sensor_id=text)
        for text in (
            '""',
            '" A "',
            r'"kü\n\"\\"',
            r'"\q"',
            '"\t"',
            "1",
            "null",
            '["a"]',
        )
    ],
    *[
        message(timestamp=text)
        for text in ("0", "-0", "-1", "01", "1.0", "1e3", '"1"', "true", "null", "+1")
    ],
    *[
        message(timestamp=text)
        for text in ("9999999999999", "10000000000000", "9" * 19, "9" * 60)
    ],
    *[
        message(temperature=text)
        for text in (
            "-1.5E+2",
            "0.1",
            "1e-999",
            "1e999",
            "NaN",
            "Infinity",
            '"2"',
            "[2]",
        )
    ],
    *[
        message(temperature=text)
        for text in ("9" * 30, "9" * 60, "0." + "3" * 30, "1.", ".5", "false", "{}")
    ],
    *[
        message(more=text)
        for text in (
            ",",
            ', "x": {"id": 1, "temperature": null}',
            ', "x": NaN',
            ', "x": 1e999',
        )
    ],
]


def parse_strictly(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
        sensor_id, millis, temperature = map(
            record.get, ("id", "timestamp", "temperature")
        )
    except (TypeError, ValueError, AttributeError):
        return "malformed", None, None, None
    if type(sensor_id) is not str:
        return "bad_id", None, None, None
    if type(millis) is not int or not 0 <= millis < 10**13:
        return "bad_timestamp", None, None, None
    if type(temperature) not in (int, float) or not math.isfinite(temperature):
        return "bad_temperature", None, None, None
    return "ok", sensor_id, millis, float(temperature)


def test_json_ingest_matches_strict_parser_and_quarantines_raw_invalid_lines(
    spark, samples, tmp_path, folder
):
    lines = (
        EDGE_CASE_MESSAGES
        + pq.read_table(samples / "sf0.01/reading_lines.parquet")["line"].to_pylist()
    )
    append_feed_file(tmp_path, READING_LINES, list(enumerate(lines)))
    parsed = values(ingest_reading_lines(spark, str(tmp_path), folder.path))
    assert [(lines[seq], *row) for seq, *row in parsed] == [
        (line, *parse_strictly(line)) for line in lines
    ]

    rejected = [
        (seq, lines[seq], status) for seq, status, *_ in parsed if status != "ok"
    ]
    assert values(AppendTable(folder / "quarantine").read()) == rejected


def test_transaction_line_field_boundaries(spark, tmp_path, folder):
    # Synthetic transaction lines.
    expected = {
        f"{'9' * 18}, {'9' * 13} ,-999999999.99": (
            "ok",
            10**18 - 1,
            10**13 - 1,
            -99_999_999_999,
        ),
        "007,0,0.1": ("ok", 7, 0, 10),
        "1,2,3,": ("malformed", None, None, None),
        "account,time,amount": ("bad_account", None, None, None),
        "\t1,2,3": ("bad_account", None, None, None),
        "١,2,3": ("bad_account", None, None, None),
        f"1,{'9' * 14},3": ("bad_timestamp", None, None, None),
        f"1,{'9' * 18},3": ("bad_timestamp", None, None, None),
        "1,2,3\n": ("bad_amount", None, None, None),
        "1,2,3.": ("bad_amount", None, None, None),
    }
    append_feed_file(tmp_path, TRANSACTION_LINES, list(enumerate(expected)))
    for _ in range(2):
        ingested_df = ingest_transaction_lines(spark, str(tmp_path), folder.path)
    assert values(
        ingested_df, "status", "account_id", "ts", "amount_cents", by="seq"
    ) == list(expected.values())
    assert VersionedOutput(folder / "transactions").read().count() == 2


def test_union_of_valid_and_rejected_readings_equals_input(spark, awkward_dir, folder):
    validate_readings(spark, str(awkward_dir), folder.path)
    valid_df, rejected_df = (
        VersionedOutput(folder / name).read() for name in ("readings", "quarantine")
    )
    combined_df = valid_df.unionByName(rejected_df.drop("reason"))
    assert repr(values(combined_df)) == repr(
        values(READINGS.read_raw(spark, str(awkward_dir)))
    )


def test_strict_validation_fails_on_any_invalid_row_and_publishes_nothing(
    spark, tmp_path, folder
):
    append_feed_file(tmp_path, READINGS, [(1, "a", 0, 1e300, 0)])
    assert validate_readings(spark, str(tmp_path), strict=True).isEmpty()

    append_feed_file(tmp_path, READINGS, [(2, "a", 0, math.nan, 0)])
    with pytest.raises(InvalidRowsError, match="1 invalid"):
        validate_readings(spark, str(tmp_path), folder.path, strict=True)
    assert not VersionedOutput(folder / "readings").exists()


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    append_feed_file(
        tmp_path,
        READINGS,
        pa.table({"seq": [1], "sensor_id": ["a"], "temperature": ["warm"]}),
    )
    with pytest.raises(
        SchemaMismatchError,
        match="ts should be timestamp but is missing; temperature .* but is string",
    ):
        validate_readings(spark, str(tmp_path))


def test_compaction_preserves_all_rows_in_ordered_range_partitions(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr("tidewatch.jobs.ingest.readings.FILES_PER_RANGE", 2)
    file_bytes = math.ceil((awkward_dir / "sensor_readings.parquet").stat().st_size / 6)
    file_stats = values(
        compact_reading_log(spark, str(awkward_dir), folder.path, file_bytes=file_bytes)
    )
    assert len(file_stats) == 6
    assert all(prev[1] < curr[0] for prev, curr in pairwise(file_stats))

    version = VersionedOutput(folder / "feeds").current()
    range_ids = values(
        spark.read.parquet((version / "sensor_readings.parquet").path),
        "range",
        by="seq",
    )
    assert range_ids == sorted(range_ids) and set(range_ids) == {0, 1, 2}
    streamed_df = run_to_table(
        READINGS.stream_raw(spark, version.path),
        lambda df, state: df,
        folder,
        order=["seq"],
    )
    assert repr(values(streamed_df)) == repr(
        values(READINGS.read_raw(spark, str(awkward_dir)))
    )


def test_compaction_sorts_large_files_across_multiple_tasks(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr("tidewatch.jobs.ingest.readings.FILES_PER_RANGE", 1)
    temperatures = [None, math.nan, -0.0, 50.5]
    append_feed_file(
        tmp_path,
        READINGS,
        [
            (n * 7 % 600, "é" * (n % 3) or None, n, temperatures[n % 4], n)
            for n in range(600)
        ],
    )
    file_bytes = math.ceil(
        (tmp_path / "sensor_readings.parquet/0000.parquet").stat().st_size / 2
    )
    with configured(spark, {ROWS_PER_TASK.key: "10", **TINY_ARROW_BATCHES}):
        num_tasks = get_max_stage_tasks(
            spark,
            lambda: compact_reading_log(
                spark, str(tmp_path), folder.path, file_bytes=file_bytes
            ),
        )
    assert num_tasks == 60

    files = sorted(tmp_path.glob("feeds/version=1/*/range=*/*.parquet"))
    assert [path.parent.name for path in files] == ["range=0", "range=1"]
    assert [
        seq for path in files for seq in pq.read_table(path)["seq"].to_pylist()
    ] == list(range(600))
    compacted_df = READINGS.read_raw(
        spark, VersionedOutput(folder / "feeds").current().path
    )
    assert repr(values(compacted_df)) == repr(
        values(READINGS.read_raw(spark, str(tmp_path)))
    )


def test_default_rerun_ingests_new_readings_and_deduplicates_across_runs(
    spark, tmp_path, folder
):
    append_feed_file(tmp_path, READINGS, [(1, "a", 0, 50, 0)])
    dedupe_readings(spark, str(tmp_path), folder.path)
    append_feed_file(tmp_path, READINGS, [(2, "a", 0, 50, 0), (3, "a", 1, 50, 0)])
    assert values(dedupe_readings(spark, str(tmp_path), folder.path), "seq") == [1, 3]


def test_backlog_is_deduplicated_in_one_batch_with_parallel_tasks(
    spark, tmp_path, folder
):
    append_feed_file(
        tmp_path,
        READINGS,
        [(seq, "a", seq % 400, 50, 0) for seq in reversed(range(600))],
    )
    step_bytes = 3000 // spark.sparkContext.defaultParallelism
    with configured(
        spark, {STEP_BYTES_PER_CORE.key: str(step_bytes), ROWS_PER_TASK.key: "30"}
    ):
        deduped_df = dedupe_readings(spark, str(tmp_path), folder.path)
    assert values(deduped_df, "seq") == list(range(400))
    assert AppendTable(folder / "readings").batches() == [0]
    assert len(deduped_df.inputFiles()) == 20


def test_line_report_deduplicates_across_runs_and_quarantines_invalid_lines(
    spark, tmp_path, folder
):
    def append_and_report(*messages):
        lines = [
            message and '{"id": "a", "timestamp": %s, "temperature": %s}' % message
            for message in messages
        ]
        append_feed_file(tmp_path, READING_LINES, list(enumerate(lines)))
        return values(raw_lines_to_report(spark, str(tmp_path), folder.path))

    first_report = append_and_report(
        (0, "-0.0"), (0, "0"), (59_999, "32"), (60_000, "50"), None, (1, '"32"')
    )
    assert first_report == [
        ("a", 60_000, 3, 2, 1, pytest.approx(-80 / 9)),
        ("a", 120_000, 1, 1, 0, 10),
    ]
    second_report = append_and_report((0, "-0e0"), (59_999, "3.2e1"), (59_999, "64"))
    assert second_report == [("a", 60_000, 6, 3, 1, pytest.approx(0)), first_report[1]]
    assert values(AppendTable(folder / "quarantine").read(), "status") == [
        "bad_temperature",
        "malformed",
    ]


def test_text_export_writes_one_line_per_reading_and_overwrites_on_rerun(
    spark, awkward_dir, folder
):
    for _ in range(2):
        lines_df = export_reading_text(spark, str(awkward_dir), folder.path)
    expected = [
        f"SensorReading(id={row.sensor_id}, timestamp={row.ts // 1000}, temperature={row.temperature!r})"
        for row in query("FROM readings", awkward_dir).itertuples()
    ]
    assert values(lines_df, "line", by="seq") == expected
    assert values(
        spark.read.text(VersionedOutput(folder / "text").current().path)
    ) == sorted(expected)


def test_ledger_quarantines_invalid_transactions(spark, tmp_path, folder):
    append_feed_file(
        tmp_path,
        TRANSACTIONS,
        [(1, 1, 0, 5.0), (2, None, 0, 5.0), (3, 1, 0, math.inf), (4, 1, 0, -1e9)],
    )
    assert values(transaction_ledger_merge(spark, str(tmp_path), folder.path)) == [
        (1, 1, 0, 500)
    ]
    reasons = values(AppendTable(folder / "quarantine").read(), "reason", by="seq")
    assert reasons == ["null_account", "not_finite", "implausible_amount"]


def test_literal_triples_are_summed_in_list_order(spark):
    lines_df = running_totals_of(
        spark, [(4, 10, 6), (-9, 1, 0), (4, 5), (4, -3, 8), (-9, 1, 2)]
    )
    assert values(lines_df, "line", by="seq") == [
        "[4, 10, 6]",
        "[-9, 1, 0]",
        "[4, 7, 6]",
        "[-9, 2, 0]",
    ]

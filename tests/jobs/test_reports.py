"""Tests for report jobs on small inputs with hand-computed expected results."""

from tests.helpers import append_feed_file, values
from tidewatch.jobs.alarms.smoke import smoke_feed_outages
from tidewatch.jobs.fleet.quality import sensor_clock_offsets
from tidewatch.jobs.payments.alerts import payment_rule_scorecard
from tidewatch.sources.feeds import FRAUD_LABELS, READINGS, SMOKE, TRANSACTIONS


def test_reports_ongoing_outage(spark, tmp_path):
    append_feed_file(
        tmp_path, SMOKE, [(1, 0, 0.1, 0), (2, 0, 0.1, 3000), (3, 0, 0.9, 3500)]
    )
    append_feed_file(
        tmp_path,
        READINGS,
        [
            (seq, "a", 0, 150, arrival_ms)
            for seq, arrival_ms in enumerate([1000, 3200, 3500, 4000, 60_000])
        ],
    )
    assert values(smoke_feed_outages(spark, str(tmp_path))) == [
        (1, 0, 3000, "LOW", 1),
        (3, 3500, None, "HIGH", 3),
    ]


def test_scorecard_includes_rules_that_never_fired(spark, tmp_path):
    append_feed_file(tmp_path, TRANSACTIONS, [(1, 7, 0, 20.0), (2, 7, 1, 900.0)])
    append_feed_file(tmp_path, FRAUD_LABELS, [(1, False), (2, True)])
    assert values(payment_rule_scorecard(spark, str(tmp_path))) == [
        ("every", 2, 2, 0.5, 1),
        ("large", 1, 1, 1, 1),
        ("small_then_large", 0, 0, None, 0),
        ("velocity", 0, 0, None, 0),
    ]


def test_classifies_sensor_clock_offsets(spark, tmp_path):
    now = 10**12
    event_times = [
        ("ahead", now + 1001),
        ("behind", now - 1001),
        ("in step", now - 1000),
        ("reset", now),
        ("reset", 0),
    ]
    append_feed_file(
        tmp_path,
        READINGS,
        [(seq, name, ts, 50, now) for seq, (name, ts) in enumerate(event_times)],
    )
    labels = values(sensor_clock_offsets(spark, str(tmp_path)), "sensor_id", "clock")
    assert labels == [(name, name) for name in dict(event_times)]

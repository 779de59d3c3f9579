"""Registry of all jobs, keyed by name."""

from tidewatch.cli import Job
from tidewatch.jobs.alarms import dispatch, fire, freeze, rise, smoke
from tidewatch.jobs.counters import totals
from tidewatch.jobs.fleet import ids, quality, status, traffic
from tidewatch.jobs.ingest import levels, readings, transactions
from tidewatch.jobs.late_data import corrections, policies, reports
from tidewatch.jobs.models import anomalies, baselines, fraud, freeze_risk
from tidewatch.jobs.payments import alerts, spend
from tidewatch.jobs.temperature import averages, changes, extremes, quantiles

_ALL_JOBS = (
    levels.ingest_smoke_levels,
    readings.ingest_reading_lines,
    readings.raw_lines_to_report,
    readings.validate_readings,
    readings.dedupe_readings,
    readings.compact_reading_log,
    readings.export_reading_text,
    transactions.ingest_transaction_lines,
    transactions.transaction_ledger_merge,
    averages.average_temperature,
    averages.average_temperature_periodic,
    averages.sliding_average,
    averages.window_average_history,
    averages.keyed_events_average,
    averages.temperature_rollup,
    changes.previous_temperature,
    changes.temperature_spikes,
    changes.resample_readings,
    changes.rolling_reduce_smoothing,
    changes.window_process_change,
    changes.temperature_trends,
    extremes.max_temperature,
    extremes.rolling_max_history,
    extremes.record_highs_handover,
    extremes.hottest_sensors,
    quantiles.window_apply_median,
    quantiles.window_median_live,
    quantiles.window_band_drift,
    quantiles.approx_temperature_quantiles,
    dispatch.flat_map_limit_breaches,
    dispatch.route_readings,
    dispatch.alert_outbox,
    fire.fire_watch,
    fire.fire_alert_once_per_episode,
    fire.latest_smoke_join,
    fire.fire_alerts_history,
    fire.fire_alert_audit,
    freeze.freeze_watch,
    freeze.throttled_freeze_alarms,
    freeze.freeze_episodes,
    rise.rise_watch,
    rise.rise_watch_wall_clock,
    rise.rising_alerts_history,
    rise.rising_runs,
    smoke.smoke_episodes,
    smoke.fire_incidents,
    smoke.smoke_feed_outages,
    corrections.window_count_upsert,
    corrections.late_corrected_average,
    corrections.late_repair_merge,
    policies.late_data_flag,
    policies.late_data_divert,
    policies.late_data_update,
    policies.late_data_jittered,
    reports.reading_watermarks,
    reports.batch_watermarks,
    reports.window_firings_history,
    reports.lateness_by_sensor,
    reports.watermark_pace_setters,
    reports.watermark_delay_sweep,
    reports.approx_disorder_quantiles,
    ids.sensor_id_tokens,
    ids.map_rows_by_source,
    quality.sensor_health_report,
    quality.sensor_clock_offsets,
    status.sensor_status_upsert,
    status.silent_sensor_alerts,
    status.dead_feed_alerts,
    status.sensor_sessions,
    traffic.approx_active_sensors,
    traffic.approx_busiest_sensors,
    alerts.account_alerts,
    alerts.small_then_large_fraud,
    alerts.account_velocity_alerts,
    alerts.payment_rule_scorecard,
    spend.account_running_spend,
    spend.hourly_account_spend,
    totals.running_totals,
    totals.running_totals_live,
    anomalies.sensor_anomaly_scores,
    baselines.clipped_baselines,
    baselines.sensor_clusters,
    fraud.fraud_scores,
    freeze_risk.freeze_risk_scores,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, query, run_sql, to_sorted_pandas
from tests.helpers import append_feed_file, numbered, values
from tidewatch.jobs.definitions import with_valid_input_ctes
from tidewatch.jobs.models.anomalies import sensor_anomaly_scores
from tidewatch.jobs.models.baselines import clipped_baselines, sensor_clusters
from tidewatch.jobs.models.fraud import fraud_scores, build_payment_features
from tidewatch.jobs.models.freeze_risk import freeze_risk_scores, build_freeze_examples
from tidewatch.operators.clustering import k_means
from tidewatch.sources.feeds import FRAUD_LABELS, READINGS, TRANSACTIONS
from tidewatch.streaming.options import Mode, RunOptions


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def assert_model_quality(scored_pdf, label_col, baseline_fn, allowance=0.0):
    """Assert that the model meets both baselines on the held-out rows.

    Its ROC AUC must be at most ``allowance`` below that of ``baseline_fn``, and its Brier score must be
    lower than that of always predicting the training mean.
    """
    assert scored_pdf.score.between(0, 1).all()
    labelled_pdf = scored_pdf[scored_pdf[label_col].notna()].astype({label_col: bool})
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    labels = labelled_pdf[labelled_pdf.held_out][label_col]
    assert min(labels.sum(), (~labels).sum()) >= 30
    assert (
        compute_roc_auc(test_pdf.score, labels)
        >= compute_roc_auc(baseline_fn(test_pdf), labels) - allowance
    )
    assert ((test_pdf.score - labels) ** 2).mean() < (
        (labelled_pdf[~labelled_pdf.held_out][label_col].mean() - labels) ** 2
    ).mean()


class TestClippedBaselines:
    @staticmethod
    def assert_matches_plain_clipping(spark, data_dir):
        expected = []
        for sensor_id, readings in query("FROM readings", data_dir).groupby(
            "sensor_id"
        ):
            inliers, passes = readings.temperature, 0
            while (
                is_outlier := (inliers - inliers.mean()).abs()
                > 3 * inliers.std(ddof=0) + 1e-6
            ).any():
                inliers, passes = inliers[~is_outlier], passes + 1
            stats = (
                sensor_id,
                len(inliers),
                len(readings) - len(inliers),
                passes,
                inliers.mean(),
                inliers.std(ddof=0),
            )
            expected.append(pytest.approx(stats, abs=1e-9))
        assert values(clipped_baselines(spark, str(data_dir))) == expected

    def test_matches_reference_on_sample_feeds(self, spark, samples):
        self.assert_matches_plain_clipping(spark, samples / "sf0.01")

    def test_removes_masked_outliers(self, spark, tmp_path, any_limits):
        series = {
            "nested": [*range(40), 200, -5000],
            "one": [*range(40), 900],
            "flat": [0.1] * 7,
            "single": [3],
        }
        rows = [
            (name, 0, temperature, 0)
            for name, temperatures in series.items()
            for temperature in temperatures
        ]
        append_feed_file(
            tmp_path, READINGS, [(seq, *row) for seq, row in enumerate(rows)]
        )
        self.assert_matches_plain_clipping(spark, tmp_path)


class TestClusters:
    def test_assigns_nearest_centroid_and_beats_quantile_binning(
        self, spark, any_feeds
    ):
        clustered_pdf = to_sorted_pandas(sensor_clusters(spark, str(any_feeds)))
        expected = query(
            "SELECT sensor_id, avg(temperature), stddev_pop(temperature) FROM readings GROUP BY 1",
            any_feeds,
        )
        points = clustered_pdf[["mean_f", "sd_f"]].to_numpy()
        cluster_ids = clustered_pdf.cluster_no.to_numpy(int)
        assert points == pytest.approx(expected.iloc[:, 1:].to_numpy(), abs=1e-6)
        assert set(cluster_ids) == {0, 1, 2, 3}

        centroids = np.array(
            [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        distances = np.linalg.norm(points - centroids[cluster_ids], axis=1)
        assert (
            distances - np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
        ).max() <= 0.1
        buckets = np.array_split(np.array(sorted(points.tolist())), 4)
        assert (distances**2).sum() <= sum(
            ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
        )

    @pytest.mark.parametrize(
        ("positions", "sizes"),
        [
            ([0.1] * 3, [3]),
            ([0.1] * 9 + [7], [1, 9]),
            ([0.1] * 12 + [5, 6, 7], [1, 1, 1, 12]),
        ],
    )
    def test_duplicate_points_share_cluster_and_no_cluster_is_empty(
        self, spark, positions, sizes
    ):
        points_df = numbered(spark, "x double", [(position,) for position in positions])
        cluster_sizes_df = (
            k_means(points_df, "seq", ["x"], 4, 0.1).groupBy("cluster_no").count()
        )
        assert values(cluster_sizes_df, "count") == sizes
        assert values(cluster_sizes_df, "cluster_no") == list(range(len(sizes)))


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory):
    """Run the fraud-scoring job and return its output directory and scores."""
    output_dir = str(tmp_path_factory.mktemp("fraud"))
    return output_dir, fraud_scores(spark, str(samples / "sf0.01"), output_dir)


class TestFraud:
    def test_every_transaction_is_labelled(self, samples, trained):
        expected_sql = """
            SELECT seq, account_id, bool_or(is_fraud) AS is_fraud, seq % 5 = 0 AS held_out
            FROM payments LEFT JOIN fraud_labels ON seq = txn_seq GROUP BY seq, account_id
        """
        assert_same_rows(
            trained[1].drop("score"),
            run_sql(with_valid_input_ctes(expected_sql), samples / "sf0.01"),
        )

    def test_scores_beat_amount_baseline(self, samples, trained):
        scored_pdf = to_sorted_pandas(trained[1]).merge(
            query("SELECT seq, amount FROM payments", samples / "sf0.01")
        )
        assert_model_quality(scored_pdf, "is_fraud", lambda pdf: pdf.amount)

    def test_saved_model_reproduces_scores(self, spark, samples, trained):
        output_dir, scored_df = trained
        assert_same_rows(
            fraud_scores(spark, str(samples / "sf0.01"), output_dir, retrain=False),
            scored_df,
        )

    def test_held_out_labels_do_not_leak_into_scores(
        self, spark, samples, tmp_path, trained
    ):
        labels = pq.read_table(samples / "sf0.01/fraud_labels.parquet").to_pylist()
        altered_labels = [
            {**label, "is_fraud": True} if label["txn_seq"] % 5 == 0 else label
            for label in labels
        ]
        append_feed_file(tmp_path, FRAUD_LABELS, pa.Table.from_pylist(altered_labels))
        append_feed_file(
            tmp_path,
            TRANSACTIONS,
            pq.read_table(samples / "sf0.01/account_transactions.parquet"),
        )
        assert_same_rows(
            fraud_scores(spark, str(tmp_path)).drop("is_fraud"),
            trained[1].drop("is_fraud"),
        )

    def test_features_ignore_future_transactions(self, spark, awkward_dir, tiny_limits):
        transactions_df = TRANSACTIONS.read(spark, str(awkward_dir)).distinct()
        with_future_df = build_payment_features(transactions_df).where("seq < 0")
        past_only_df = build_payment_features(transactions_df.where("seq < 0"))
        assert np.allclose(
            values(with_future_df, "features", by="seq"),
            values(past_only_df, "features", by="seq"),
        )

    def test_single_class_labels_produce_constant_score(self, spark, tmp_path):
        append_feed_file(tmp_path, TRANSACTIONS, [(1, 1, 0, 5.0), (2, 1, 0, 900.0)])
        append_feed_file(tmp_path, FRAUD_LABELS, [(1, False), (2, False)])
        assert values(fraud_scores(spark, str(tmp_path)), "score") == [0.25, 0.25]


class TestFreezeRisk:
    def test_labels_match_sql_reference(self, spark, awkward_dir):
        expected_sql = """
            SELECT sensor_id, end_1s AS window_end, min(temperature) AS min_f,
                bool_or(min_f < 32) OVER ahead AS froze_next, second(end_1s) >= 45 AS held_out
            FROM stamped GROUP BY sensor_id, end_1s
            WINDOW ahead AS (PARTITION BY sensor_id ORDER BY epoch(end_1s) RANGE BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
            QUALIFY min_f >= 32
        """
        scored_df = freeze_risk_scores(spark, str(awkward_dir))
        assert_same_rows(
            scored_df.drop("score"),
            run_sql(with_valid_input_ctes(expected_sql), awkward_dir),
        )

    def test_scores_are_comparable_to_temperature_baseline(self, spark, samples):
        scored_pdf = to_sorted_pandas(
            freeze_risk_scores(spark, str(samples / "sf0.01"))
        )
        assert_model_quality(
            scored_pdf, "froze_next", lambda pdf: -pdf.min_f, allowance=0.02
        )

    def test_features_ignore_future_readings(self, spark, awkward_dir):
        readings_df = READINGS.read(spark, str(awkward_dir)).where(
            "sensor_id = 'sensor_0'"
        )
        with_future_df = build_freeze_examples(readings_df).where(
            "unix_micros(window_end) <= 0"
        )
        past_only_df = build_freeze_examples(readings_df.where("unix_micros(ts) < 0"))
        assert np.allclose(
            *(
                values(df, "features", by="window_end")
                for df in (with_future_df, past_only_df)
            )
        )


def test_anomalies_are_scored_per_sensor_and_profiles_survive_restart(spark, tmp_path):
    rng = random.Random(1)

    def make_readings(seconds, levels):
        return [
            (
                10 * second + index,
                name,
                1000 * second,
                level + rng.gauss(0, 0.5),
                1000 * second,
            )
            for second in seconds
            for index, (name, level) in enumerate(levels.items())
        ]

    baselines = {"freezer": 0, "oven": 300}
    job_args = spark, str(tmp_path), str(tmp_path / "output")
    append_feed_file(tmp_path, READINGS, make_readings(range(120), baselines))
    sensor_anomaly_scores(*job_args, RunOptions(Mode.PAUSE), history_until=999)

    append_feed_file(
        tmp_path,
        READINGS,
        make_readings(range(120, 130), {**baselines, "freezer": 20, "newcomer": 100}),
    )
    append_feed_file(
        tmp_path,
        READINGS,
        make_readings(range(130, 139), baselines)
        + make_readings([139], {**baselines, "oven": 315}),
    )
    append_feed_file(tmp_path, READINGS, [(2000, "oven", 0, 300.0, 140_000)])
    scored_df = sensor_anomaly_scores(*job_args)
    assert values(spark.read.parquet(str(tmp_path / "output/side-output")), "seq") == [
        2000
    ]
    assert scored_df.count() == 9
    assert values(
        scored_df.where("is_anomaly"), "sensor_id", "window_end", "cause"
    ) == [
        ("freezer", 130_000, "level"),
        ("oven", 140_000, "range"),
    ]
    assert values(scored_df.where("basis = 'fleet'"), "sensor_id") == ["newcomer"]

"""Test the models on held-out data and on synthetic traffic with known ground truth."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from airtally.models import failure_risk
from airtally.models.load_shapes import cluster_daily_load_shapes
from airtally.models.spike_causes import (
    ATTRIBUTES,
    NETWORK_SCOPE,
    explain_failure_spikes,
)
from airtally.models.volume_forecast import forecast_hourly_volume
from airtally.operators.messages import POSITION_KEYS, REQUEST
from airtally.periods import DayRange, day_number
from airtally.plans import failure_analysis, volume_analysis
from airtally.sources.tables import Tables
from tests.builders import at, facts, notification, request, table
from tests.compare import assert_rows, collect_rows


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history(request, spark, data_dir):
    return Tables(spark, str(data_dir / request.param))


def hourly_counts(requests_df):
    return {
        row[:3]: row[3]
        for row in collect_rows(
            requests_df.groupBy("province_code", "day", "hour").count()
        )
    }


def test_forecast_outperforms_mean_and_seasonal_naive_baselines(spark, history):
    successes = hourly_counts(history.archive_facts(REQUEST).filter("is_success"))
    counts = Counter(
        {(code, day_number(day), hour): n for (code, day, hour), n in successes.items()}
    )
    training_days = volume_analysis.TRAINING_DAYS.numbers()
    means = Counter()
    for (code, day, _), n in counts.items():
        means[code] += n / (24 * len(training_days)) if day in training_days else 0
    rows = collect_rows(volume_analysis.forecast_hourly_volume(spark, history.folder))
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == history.provinces().count() * 7 * 24
    )
    squared_errors = np.zeros(3)
    for code, day, hour, actual, forecast in rows:
        assert actual == counts[code, day_number(day), hour] and 0 <= forecast < np.inf
        squared_errors += (
            np.array([forecast, means[code], counts[code, day_number(day) - 7, hour]])
            - actual
        ) ** 2
    assert squared_errors[0] < 0.9 * min(squared_errors[1:])


def test_forecast_uses_only_training_data(spark, provinces):
    def run_forecast(messages):
        day_ranges = DayRange("20240101", "20240103"), DayRange("20240104", "20240104")
        return forecast_hourly_volume(
            facts(spark, messages), provinces, *day_ranges
        ).drop("actual_count")

    training_requests = [request(at(days=day)) for day in (0, 1, 1, 2)]
    excluded_requests = [
        request(at(days=-1)),
        request(at(days=3)),
        request(province_code=None),
        request(ok=False),
    ]
    assert_rows(
        run_forecast(training_requests + excluded_requests * 9),
        run_forecast(training_requests),
    )
    assert collect_rows(run_forecast([]), "forecast_count") == [(0.0,)] * 96


def test_forecast_is_robust_to_single_burst_of_duplicates(spark, provinces):
    requests_df = facts(
        spark, [request(at(days=day)) for day in range(14)] * 100 + [request()] * 2000
    )
    forecast_df = forecast_hourly_volume(
        requests_df,
        provinces,
        DayRange("20240101", "20240114"),
        DayRange("20240115", "20240121"),
    )
    peak_hour_rows = collect_rows(
        forecast_df.filter("province_code = '100' AND hour = '10'"), "forecast_count"
    )
    assert [count for (count,) in peak_hour_rows] == pytest.approx([100] * 7, rel=0.15)


def test_failure_risk_outperforms_base_rate(spark, history):
    scored_df = failure_analysis.predict_request_failure(spark, history.folder)
    requests_df = history.log_facts(REQUEST)
    labelled = collect_rows(
        requests_df.selectExpr(
            *POSITION_KEYS, "NOT is_success", "province_code", "hour", "fee"
        )
    )
    rows = collect_rows(scored_df)
    assert [row[:4] for row in rows] == [row[:4] for row in labelled]
    assert len({(*example[4:], row[4]) for example, row in zip(labelled, rows)}) == len(
        {row[4:] for row in labelled}
    )

    failed, risk = np.array([row[3:] for row in rows]).T
    ((base_rate,),) = collect_rows(
        history.archive_facts(REQUEST).selectExpr("avg(int(NOT is_success))")
    )
    log_loss, baseline_log_loss = (
        -np.log(np.where(failed, p, 1 - p)).mean() for p in (risk, base_rate)
    )
    assert log_loss < 0.97 * baseline_log_loss


@pytest.mark.parametrize("past", [[], [request()] * 50, [request(ok=False)] * 50])
def test_failure_probability_is_strictly_between_zero_and_one(spark, tmp_path, past):
    failure_risk.train(facts(spark, past), str(tmp_path / "model"))
    new_requests = [
        request(),
        request(province_code=None, chargefee="-5"),
        request(at(hours=3), province_code="new", chargefee="1e15"),
    ]
    risks = collect_rows(
        failure_risk.score(facts(spark, new_requests), str(tmp_path / "model")),
        "fail_probability",
    )
    assert len(risks) == 3 and all(0 < risk < 1 for (risk,) in risks)


def test_expected_failures(spark, provinces, rough):
    scored_df = facts(spark, [request(ok=False)] * 3 + [request()]).selectExpr(
        "*", "0.5D AS fail_probability"
    )
    assert_rows(
        failure_risk.compare_expected_failures(scored_df, provinces),
        [("20240101", "100", "北京", 4, 3, 2, 1)],
    )
    comparison_df = failure_analysis.expected_request_failures(spark, rough.folder)
    counts_df = rough.log_facts(REQUEST).groupBy("day", "province_code").count()
    assert collect_rows(
        comparison_df, "day", "province_code", "request_count"
    ) == collect_rows(counts_df)


def validate_clustering(clustered_df, requests_df):
    """Check counts, distances and nearest-centroid assignments, then return the load shapes, weights and cost."""
    counts = defaultdict(lambda: np.zeros(24))
    rows = collect_rows(clustered_df)
    for (code, day, hour), n in hourly_counts(requests_df).items():
        counts[code, day][int(hour)] = n
    assert Counter(row[:3] for row in rows) == Counter(
        (*key, hours.sum()) for key, hours in counts.items()
    )
    weights, clusters, distances = (np.array(column) for column in list(zip(*rows))[2:])
    shapes = np.array([counts[row[:2]] / row[2] for row in rows])
    assert set(clusters) == set(range(min(3, len(np.unique(shapes, axis=0)))))
    centroid_distances = np.linalg.norm(
        shapes[:, None] - compute_centroids(shapes, weights, clusters), axis=2
    )
    assert distances == pytest.approx(
        centroid_distances[range(len(rows)), clusters], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99
    return shapes, weights, weights @ distances**2


def compute_centroids(shapes, weights, clusters):
    return np.array(
        [
            np.average(shapes[clusters == c], axis=0, weights=weights[clusters == c])
            for c in np.unique(clusters)
        ]
    )


def compute_clustering_cost(shapes, weights, clusters):
    return weights @ (
        (shapes[:, None] - compute_centroids(shapes, weights, clusters)) ** 2
    ).sum(axis=2).min(axis=1)


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, history):
    clustered_df = volume_analysis.cluster_daily_load_shapes(spark, history.folder)
    shapes, weights, cost = validate_clustering(
        clustered_df, history.archive_facts(REQUEST)
    )
    rng = np.random.default_rng(0)
    for _ in range(30):
        clusters = rng.integers(3, size=len(shapes))
        for _ in range(30):
            clusters = (
                ((shapes[:, None] - compute_centroids(shapes, weights, clusters)) ** 2)
                .sum(axis=2)
                .argmin(axis=1)
            )
        assert cost <= 1.03 * compute_clustering_cost(shapes, weights, clusters)


def test_clustering_cost_is_close_to_brute_force_optimum_on_small_input(spark):
    rng = random.Random(5)
    sizes = {None: 1, "a": 200, "b": 40, "c": 40, "d": 9, "e": 3, "f": 1}
    requests_df = facts(
        spark,
        [
            request(at(hours=rng.randrange(5)), province_code=c)
            for c in sizes
            for _ in range(sizes[c])
        ],
    )
    shapes, weights, cost = validate_clustering(
        cluster_daily_load_shapes(requests_df), requests_df
    )
    assert cost <= 1.05 * min(
        compute_clustering_cost(shapes, weights, np.array(labels))
        for labels in product(range(3), repeat=len(sizes))
    )


def test_empty_cluster_is_reinitialized_from_distant_shape(spark, monkeypatch):
    distant_centroids = np.array([np.zeros(24), np.full(24, 5.0), np.full(24, 9.0)])
    monkeypatch.setattr(
        "airtally.models.load_shapes._starting_centres",
        lambda *_: distant_centroids[None],
    )
    requests_df = facts(
        spark, [request(at(days=day, hours=day % 3)) for day in range(7)]
    )
    assert (
        validate_clustering(cluster_daily_load_shapes(requests_df), requests_df)[2] == 0
    )


def test_clustering_recovers_imbalanced_clusters_and_raises_if_not_converged(spark):
    rng = np.random.default_rng(1)
    true_labels = rng.choice(3, 6000, p=[0.8, 0.195, 0.005])
    rows = [
        (str(code), "20240101", f"{8 * label + hour:02}", int(rng.integers(80, 100)), 0)
        for code, label in enumerate(true_labels)
        for hour in range(4)
    ]
    requests_df = table(
        spark,
        "province_code string, day string, hour string, order_count long, success_count long",
        rows,
    )
    clusters = {
        int(row.province_code): row.cluster_id
        for row in cluster_daily_load_shapes(requests_df).collect()
    }
    label_cluster_pairs = {
        (label, clusters[code]) for code, label in enumerate(true_labels)
    }
    assert (
        len(label_cluster_pairs)
        == len({cluster for _, cluster in label_cluster_pairs})
        == 3
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_daily_load_shapes(requests_df, max_passes=1)


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    requests_df = facts(
        spark,
        [
            request(),
            request(at(days=1)),
            request(at(days=1)),
            request(at(days=2, hours=1)),
        ],
    )
    assert (
        validate_clustering(cluster_daily_load_shapes(requests_df), requests_df)[2] == 0
    )
    assert_rows(cluster_daily_load_shapes(facts(spark, [])), [])


def test_spike_detection_explains_injected_spikes_and_ignores_daily_seasonality(
    spark, provinces
):
    rng, messages = random.Random(2), []
    for hour, code in product(range(6 * 24), ("100", "200", "210", None)):
        for _ in range(30):
            builder = rng.choice([request, notification])
            fee = rng.choice(["10", "50", "200"])
            result = (
                rng.choice(["2104", "0017"])
                if rng.random() < (0.3 if hour % 24 == 16 else 0.04)
                else "0000"
            )
            if hour in (37, 38) and code == "200" and rng.random() < 0.7:
                result = "E206"
            if (hour == 100 and builder is notification and fee == "200") or (
                hour == 120 and code == "210"
            ):
                result = rng.choice(["2104", "0017"])
            messages.append(
                builder(
                    at(hours=hour),
                    province_code=code,
                    chargefee=fee,
                    bussiness_rst=result,
                )
            )
    top_explanations_df = explain_failure_spikes(
        facts(spark, messages), provinces
    ).filter("rank = 1")
    assert_rows(
        top_explanations_df.select(
            "scope",
            "start_time",
            "end_time",
            "province",
            "service_name",
            "result_code",
            "fee",
        ),
        [
            ("广东", at(hours=37), at(hours=39), "广东", None, "E206", None),
            ("上海", at(hours=120), at(hours=121), "上海", None, None, None),
            (
                NETWORK_SCOPE,
                at(hours=100),
                at(hours=101),
                None,
                "reChargeNotifyReq",
                None,
                200,
            ),
        ],
    )


def test_explanation_fail_counts_match_source_failures(spark, sample):
    province_names = dict(collect_rows(sample.provinces()))
    columns = ("event_time", "province_code", "service_name", "bussiness_rst", "fee")
    failures = [
        (time, province_names.get(code, "未知省份"), *rest)
        for time, code, *rest in collect_rows(
            sample.archive_facts().filter("NOT is_success"), *columns
        )
    ]
    explanations_df = failure_analysis.explain_failure_spikes(spark, sample.folder)
    assert explanations_df.filter(
        "NOT (score > 0 AND lift > 1 AND coverage > 0 AND coverage <= 1)"
    ).isEmpty()
    rows = collect_rows(
        explanations_df, "start_time", "end_time", "fail_count", *ATTRIBUTES
    )
    assert rows
    for start, end, count, *filters in rows:
        in_window = [
            attributes for time, *attributes in failures if start <= time < end
        ]
        assert count == sum(
            all(
                expected in (None, actual) for expected, actual in zip(filters, failure)
            )
            for failure in in_window
        )


def test_saved_failure_model_is_reused_without_retraining(
    spark, rough, tmp_path, monkeypatch
):
    model_path = str(tmp_path / "model")
    initial_predictions = collect_rows(
        failure_analysis.predict_request_failure(spark, rough.folder, model_path)
    )
    monkeypatch.delattr(failure_risk, "train")
    assert_rows(
        failure_analysis.predict_request_failure(spark, rough.folder, model_path),
        initial_predictions,
    )

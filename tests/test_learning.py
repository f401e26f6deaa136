"""Tests for ML models: scoring coverage, quality on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
import pandas as pd
import pytest

from appgauge.catalog import JOBS_BY_DOMAIN
from appgauge.plans.learning import sql
from appgauge.plans.learning.classifier import MAX_ITERATIONS, convergence_columns
from appgauge.plans.learning.monitoring import traffic_forecast
from appgauge.plans.learning.recommendations import fit_gap_weights, liked_pairs
from appgauge.session import side_by_side
from appgauge.sources.logs import read_feed
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    at,
    append_input_files,
    like,
    to_records,
    run_sql,
    values,
    view,
)

MODEL_INPUT_SQL_AND_OUTPUT_COLUMN = {
    "traffic_forecast": (sql.HOURLY_TRAFFIC_SQL, "forecast"),
    "incident_classifier": (sql.LABELLED_BUCKETS_SQL, "probability"),
    "churn_prediction": (sql.CHURN_LABELS_SQL, "probability"),
    "like_prediction": (sql.LIKE_LABELS_SQL, "probability"),
    "user_behaviour_clusters": (sql.USER_TOTALS_SQL, "cluster"),
}
PREDICTION_UPPER_BOUNDS = {"forecast": 1e9, "probability": 1, "cluster": 4}
DATASET_FIXTURES = ["large_sample_dir", "awkward_dir", "empty_dir"]


class TrainedModels:
    """Results of training all models on one input directory."""

    def __init__(self, spark, data_dir, output):
        jobs = JOBS_BY_DOMAIN["Learning"]
        results = side_by_side(
            spark, [partial(job, spark, data_dir, str(output)) for job in jobs]
        )
        self.results = {
            job.__name__: result.toArrow() for job, result in zip(jobs, results)
        }
        self._spark, self._output = spark, output

    def stored(self, table):
        return to_records(self._spark.read.parquet(f"{self._output}/{table}"))


@pytest.fixture(scope="module")
def learn(spark, tmp_path_factory):
    return cache(
        lambda data_dir: TrainedModels(
            spark, data_dir, tmp_path_factory.mktemp("models")
        )
    )


def area_under_roc(scores: pd.DataFrame, label: str) -> float:
    positives = scores[label].sum()
    rank_sum = scores["probability"].rank()[scores[label]].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


def split_likes(data_dir):
    train_likes, held_out = defaultdict(set), set()
    for user, post, is_held_out in values(run_sql(data_dir, sql.LIKED_PAIRS_SQL)):
        if is_held_out:
            held_out.add((user, post))
        else:
            train_likes[user].add(post)
    return train_likes, held_out


@pytest.mark.parametrize("name", MODEL_INPUT_SQL_AND_OUTPUT_COLUMN)
@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_every_row_is_scored(request, learn, tables, name):
    data_dir, (input_sql, prediction_col) = (
        request.getfixturevalue(tables),
        MODEL_INPUT_SQL_AND_OUTPUT_COLUMN[name],
    )
    result = learn(data_dir).results[name]
    assert_results_equal(result, run_sql(data_dir, input_sql), ignore=[prediction_col])
    assert all(
        0 <= value <= PREDICTION_UPPER_BOUNDS[prediction_col]
        for value in result[prediction_col].to_pylist()
    )


@pytest.mark.parametrize(
    ("name", "label", "least_area"),
    [
        ("incident_classifier", "in_incident", 0.9),
        ("churn_prediction", "churned", 0.83),
        ("like_prediction", "liked", 0.63),
    ],
)
def test_classifier_held_out_auc_exceeds_minimum_and_is_reported(
    learn, large_sample_dir, name, label, least_area
):
    models = learn(large_sample_dir)
    auc = area_under_roc(models.results[name].to_pandas(), label)
    assert auc > least_area
    assert models.stored(f"{name}/quality")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )


def test_forecast_error_is_under_half_of_constant_baseline(learn, large_sample_dir):
    models = learn(large_sample_dir)
    forecast = models.results["traffic_forecast"].to_pandas()
    errors = (
        (forecast["forecast"] - forecast["actual"])
        .abs()
        .groupby(forecast["product"])
        .sum()
    )
    reported = models.stored("traffic_forecast/quality")
    assert {row["product"]: row["forecast_error"] for row in reported} == pytest.approx(
        errors.to_dict()
    )
    assert all(row["forecast_error"] < 0.5 * row["baseline_error"] for row in reported)


def test_held_out_rows_and_incidents_do_not_affect_predictions(
    learn, awkward_dir, inbox
):
    tables = generate_edge_case_tables()
    cutoff = at("2024-01-22")
    early_views = [
        row
        for row in tables["feed_actions"]
        if row["action"] == "view" and row["ts"] < cutoff
    ]
    tables["feed_actions"] += [
        like(row["user_id"], cutoff, post_id=row["post_id"])
        for row in tables["feed_actions"]
    ]
    tables["feed_actions"] += [
        view(row["user_id"], cutoff, post_id=row["post_id"], age=99)
        for row in early_views
    ]
    tables["message_actions"] = [
        row for row in tables["message_actions"] if row["ts"] < cutoff
    ]
    tables["incidents"] = [
        row for row in tables["incidents"] if row["started_at"] < at("2024-01-15")
    ]
    runs = (
        learn(awkward_dir).results,
        learn(append_input_files(inbox, **tables)).results,
    )

    label_cols = {
        "traffic_forecast": "actual",
        "churn_prediction": "churned",
        "like_prediction": "liked",
    }
    for name, label_col in label_cols.items():
        assert_results_equal(*(results[name] for results in runs), ignore=[label_col])
    pre_cutoff_results = (
        results["incident_classifier"].sort_by("period").slice(0, 2 * 96 * 7)
        for results in runs
    )
    assert_results_equal(*pre_cutoff_results, ignore=["in_incident"])


def test_clusters_are_compact_and_centroids_are_stored(learn, large_sample_dir):
    models = learn(large_sample_dir)
    users = models.results["user_behaviour_clusters"].to_pandas()
    feature_cols = ["views", "likes", "messages", "active_days"]
    points = np.log1p(users[feature_cols].to_numpy())
    labels = users["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    stored_centroids = pd.DataFrame(
        models.stored("behaviour_clusters/centres")
    ).sort_values("cluster")
    assert stored_centroids[
        [f"log_{name}" for name in feature_cols]
    ].to_numpy() == pytest.approx(centroids)
    assert stored_centroids["users"].tolist() == np.bincount(labels).tolist()


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_recommends_ten_new_posts_per_user_when_available(request, learn, tables):
    data_dir = request.getfixturevalue(tables)
    train_likes, _ = split_likes(data_dir)
    candidates = set().union(*train_likes.values())
    recs = defaultdict(list)
    for user, rank, post in values(learn(data_dir).results["post_recommendations"]):
        recs[user].append(post)
        assert rank == len(recs[user])
    assert set(recs) <= set(train_likes)
    for user, liked in train_likes.items():
        assert (
            len(recs[user])
            == len(set(recs[user]) & (candidates - liked))
            == min(10, len(candidates - liked))
        )


def test_recommendations_beat_popularity_baseline_and_report_both_hit_counts(
    learn, large_sample_dir
):
    models, (train_likes, held_out) = learn(large_sample_dir), split_likes(
        large_sample_dir
    )
    like_counts = Counter(post for liked in train_likes.values() for post in liked)
    ranked_posts = sorted(like_counts, key=lambda post: (-like_counts[post], post))
    baseline_hits = sum(
        post
        in [
            candidate
            for candidate in ranked_posts
            if candidate not in train_likes[user]
        ][:10]
        for user, post in held_out
    )
    model_hits = len(
        held_out
        & set(values(models.results["post_recommendations"], "user_id", "post_id"))
    )
    assert model_hits > 3 * baseline_hits
    reported = {
        row["method"]: row["hits"]
        for row in models.stored("post_recommendations/quality")
    }
    assert reported == {"model": model_hits, "popularity": baseline_hits}


def test_gap_weights_reflect_days_between_each_users_likes(spark, inbox):
    like_days = {1: [10, 10, 13], 2: [5, 8, 11]}
    likes = [
        like(user, f"2024-01-{day:02d}", post_id=post)
        for user in like_days
        for post, day in enumerate(like_days[user])
    ]
    assert fit_gap_weights(
        liked_pairs(read_feed(spark, append_input_files(inbox, feed_actions=likes)))
    ) == {0: 40, 3: 60}


def test_forecast_trains_on_full_history(spark, inbox):
    forecast = traffic_forecast(
        spark, append_input_files(inbox, feed_actions=[view(1, "2023-06-01 09:30")] * 6)
    )
    nonzero_forecasts = values(forecast.where("forecast > 0"), "hour_start", "forecast")
    assert [(hour_start.hour, count) for hour_start, count in nonzero_forecasts] == [
        (9, pytest.approx(6))
    ] * 7


def test_solvers_converge_and_non_convergence_warns(learn, large_sample_dir):
    tables = (
        "churn_prediction/quality",
        "like_prediction/quality",
        "incident_classifier/quality",
    )
    models = learn(large_sample_dir)
    assert all(
        row["converged"]
        for table in (*tables, "behaviour_clusters/centres")
        for row in models.stored(table)
    )
    with pytest.warns(RuntimeWarning, match="did not converge"):
        convergence_columns(MAX_ITERATIONS)

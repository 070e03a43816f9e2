"""Tests that the models beat their baselines on held-out events without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.models import (
    cart_purchase,
    classifier,
    clusters,
    departments,
    forecast,
    recommendations,
    user_return,
    vectors,
)
from shoptrail.operators.networks import (
    most_frequent_categories,
    count_view_transitions,
)
from shoptrail.queries import predictions
from shoptrail.sources.shop import Shop
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shops import make_event, make_dataframe

APRIL = date(2020, 4, 1)


@pytest.fixture(scope="module")
def events(spark, sample_dir):
    return Shop(spark, sample_dir).events()


def before(events, cutoff_date: str):
    return events.filter(f"event_time < timestamp_ntz'{cutoff_date}'")


def read_model_metrics(warehouse) -> dict[str, float]:
    return dict(warehouse.read("model_quality").select("measure", "value").collect())


def assert_same_scores(left, right):
    scores = [{row[:-1]: row[-1] for row in df.collect()} for df in (left, right)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_auc_counts_ties_as_half(spark):
    scored = spark.createDataFrame(
        [(0.9, True), (0.5, True), (0.5, False), (0.1, False)], ["score", "won"]
    )
    assert classifier.quality(scored, "won") == classifier.EvaluationMetrics(
        4, 0.5, 0.5, 0.875
    )


def test_cart_model_ranks_held_out_carts_without_leakage(
    spark, events, sample_dir, warehouse
):
    scores = predictions.cart_purchase_model(spark, sample_dir, warehouse.folder.path)
    metrics = read_model_metrics(warehouse)
    assert metrics["area_under_roc"] > 0.65
    assert metrics["mean_score"] == pytest.approx(metrics["share_true"], abs=0.05)
    cutoff_scores = cart_purchase.score_carts(
        before(events, "2020-04-11"), APRIL, warehouse.model_path("early")
    )
    assert_same_scores(
        cutoff_scores.drop("bought"),
        scores.filter("cart_time < '2020-04-11'").drop("bought"),
    )


def test_cart_model_scores_every_edge_case_cart(spark, odd_dir):
    scores = predictions.cart_purchase_model(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = """
        SELECT user_id, user_session, product_id, min(event_time) FILTER (event_type = 'cart') AS cart_time,
            coalesce(max(event_time) FILTER (event_type = 'purchase') >= cart_time, false) AS bought
        FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1, 2, 3 HAVING cart_time >= '2020-04-01'"""
    assert_matches_sql(scores.drop("score"), expected, odd_dir)


def test_return_model_ranks_users_without_leakage(spark, events, sample_dir, warehouse):
    scores = predictions.user_return_model(spark, sample_dir, warehouse.folder.path)
    metrics = read_model_metrics(warehouse)
    assert metrics["area_under_roc"] > 0.8
    assert metrics["mean_score"] == pytest.approx(metrics["share_true"], abs=0.05)
    cutoff_scores = user_return.score_users(
        before(events, "2020-04-01"), APRIL, warehouse.model_path("blind")
    )
    assert_same_scores(cutoff_scores.drop("returned"), scores.drop("returned"))


def test_return_model_scores_every_edge_case_user(spark, odd_dir):
    scores = predictions.user_return_model(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = """
        SELECT user_id, max(event_time) FILTER (event_time < '2020-04-01') AS last_seen,
            bool_or(strftime(event_time, '%Y-%m') = '2020-04') AS returned
        FROM shop_events GROUP BY user_id HAVING last_seen IS NOT NULL"""
    assert_matches_sql(scores.drop("score"), expected, odd_dir)


def test_departments_are_inferred_without_label_leakage(
    spark, events, sample_dir, warehouse
):
    inferred = predictions.infer_product_department(
        spark, sample_dir, warehouse.folder.path
    )
    assert read_model_metrics(warehouse)["accuracy"] > 0.85
    is_inferred = F.col("product_id").isin(
        [row.product_id for row in inferred.collect()]
    )
    masked_events = events.withColumn(
        "category_code", F.when(~is_inferred, F.col("category_code"))
    )
    masked_result = departments.infer_departments(
        masked_events, date(2019, 12, 1), warehouse.model_path("blind")
    )
    assert_same_scores(
        masked_result.drop("known_department"), inferred.drop("known_department")
    )


@pytest.mark.parametrize(
    "trained_before, expected", [(date(2020, 2, 1), "toys"), (date(2019, 1, 1), None)]
)
def test_product_without_features_falls_back_to_known_department(
    spark, warehouse, trained_before, expected
):
    rows = [
        make_event(product=1, category_code="toys.cars"),
        make_event(product=2, user=2, category_code=".odd"),
    ]
    inferred = departments.infer_departments(
        make_dataframe(spark, rows), trained_before, warehouse.model_path("tiny")
    )
    assert inferred.filter("product_id = 2").collect() == [
        (2, None, expected, 1.0 if expected else 0.0)
    ]


def test_recommendations_beat_popularity_baseline(spark, sample_dir, warehouse):
    recommended = predictions.recommend_products(
        spark, sample_dir, warehouse.folder.path
    )
    assert (
        read_model_metrics(warehouse)["hits"]
        > 1.15 * read_model_metrics(warehouse)["baseline_hits"]
    )
    assert recommended.groupBy("user_id").count().select(
        "count"
    ).distinct().collect() == [(10,)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring(request, spark, folder):
    shop_events = Shop(spark, request.getfixturevalue(folder)).events()
    interactions = recommendations.build_interactions(shop_events, APRIL)
    categories = most_frequent_categories(shop_events)
    seen = defaultdict(set)
    popularity = Counter()
    category_popularity = Counter()
    category_keys = {
        product: [
            key for key in enumerate([code, (code or "").split(".")[0]]) if key[1]
        ]
        for product, code in categories.collect()
    }
    for user, product, weight in interactions.collect():
        seen[user].add(product)
        popularity[product] += weight
        category_popularity.update(dict.fromkeys(category_keys[product], weight))
    expected = []
    for user, products in seen.items():
        category_counts = Counter(
            key for product in products for key in category_keys[product]
        )
        affinities = {
            product: max(
                [0]
                + [
                    category_counts[key] / category_popularity[key]
                    for key in category_keys[product]
                ]
            )
            for product in popularity.keys() - products
        }
        ranked = sorted(
            (-(affinity + 30 / popularity.total()) * popularity[p], p)
            for p, affinity in affinities.items()
        )
        expected += [
            (user, rank, product, -score)
            for rank, (score, product) in enumerate(ranked[:10], 1)
        ]
    assert_same_rows(
        recommendations.recommend_products(interactions, categories), expected
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, events, sample_dir, warehouse
):
    forecasts = predictions.brand_demand_forecast(
        spark, sample_dir, warehouse.folder.path
    )
    assert (
        read_model_metrics(warehouse)["forecast_squared_error"]
        < 0.7 * read_model_metrics(warehouse)["baseline_squared_error"]
    )
    cutoff_forecasts = forecast.forecast_brand_views(
        before(events, "2020-04-17"), date(2020, 4, 17)
    )
    assert_same_scores(
        cutoff_forecasts.select("brand", "date", "forecast_views"),
        forecasts.drop("actual_views"),
    )
    actuals_sql = """
        WITH views AS (SELECT brand, event_time::DATE AS day FROM shop_events WHERE event_type = 'view')
        SELECT *, (SELECT count(*) FROM views WHERE brand = grid.brand AND day = date) AS actual_views
        FROM (SELECT DISTINCT brand, DATE '2020-04-17' + unnest(range(14))::INT AS date
              FROM views WHERE day < '2020-04-17' AND brand IS NOT NULL) AS grid"""
    assert_matches_sql(forecasts.drop("forecast_views"), actuals_sql, sample_dir)


def test_forecast_recovers_weekly_seasonality_despite_outlier(spark):
    days = [datetime(2020, 3, 2) + timedelta(days=n) for n in range(49)]
    rows = [
        make_event(at=day, brand="acme")
        for day in days
        for _ in range(day.isoweekday())
    ]
    spike_rows = [make_event(at=days[20], brand="acme")] * 50
    forecasts = forecast.forecast_brand_views(
        make_dataframe(spark, rows + spike_rows), days[35].date()
    )
    assert forecast.squared_errors(forecasts) == pytest.approx(
        {"forecast": 0, "baseline": 0}, abs=1e-9
    )


def test_forecast_tracks_trend_better_than_seasonal_naive_baseline(spark):
    days = spark.range(126).selectExpr(
        "id", "explode(sequence(1, (100 + id) * (2 + id % 7)))"
    )
    views = days.selectExpr(
        "timestamp_ntz'2020-01-01' + make_dt_interval(int(id)) AS event_time",
        "'view' AS event_type",
        "if(col % 3 = 0, 'small', 'large') AS brand",
    )
    errors = forecast.squared_errors(
        forecast.forecast_brand_views(views, date(2020, 4, 22))
    )
    assert errors["forecast"] < 0.01 * errors["baseline"]


def test_brand_inactive_for_six_months_gets_small_nonzero_forecast(spark):
    start = datetime(2020, 7, 1)
    rows = [
        make_event(at=start - timedelta(days=days_ago), brand="acme")
        for days_ago in range(1, 200)
    ]
    rows.append(make_event(at=start - timedelta(days=180), brand="bygone"))
    forecasts = forecast.forecast_brand_views(
        make_dataframe(spark, rows), start.date(), days=1
    )
    assert 0 < forecasts.filter("brand = 'bygone'").first().forecast_views < 0.01


def test_user_histories_cover_every_prior_month(events):
    dates = (
        user_return._build_user_histories(events, APRIL)
        .select("as_of")
        .distinct()
        .collect()
    )
    assert sorted(f"{row.as_of:%m}" for row in dates) == [
        "01",
        "02",
        "03",
        "04",
        "11",
        "12",
    ]


def test_clustering_raises_when_centroids_do_not_converge(events, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_REFINEMENTS", 1)
    monkeypatch.setattr(clusters, "_SETTLED_SHARE", -1)
    with pytest.raises(clusters.ConvergenceError):
        clusters.fit_clusters(clusters.shopper_counts(events))


def compute_best_kmeans_inertia(points: np.ndarray, n_init: int = 100) -> float:
    """Return the lowest inertia that standard k-means (k=5) reaches over ``n_init`` random initializations."""
    rng = np.random.default_rng(5)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_clusters_converge_with_near_optimal_inertia(request, spark, folder):
    rows = np.array(
        predictions.shopper_clusters(spark, request.getfixturevalue(folder)).collect()
    )
    log_counts = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    points = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert (
        (points - centroids[labels]) ** 2
    ).sum() <= 1.05 * compute_best_kmeans_inertia(points)


@pytest.mark.parametrize(
    "views, groups", [([1, 1000, 1001, 1002, 1003, 1003], 5), ([4, 4, 9], 2), ([4], 1)]
)
def test_uses_as_many_clusters_as_distinct_points_allow(spark, views, groups):
    shoppers = spark.createDataFrame(
        [(count, 0, 0, 1) for count in views], list(clusters.COUNTS)
    )
    assignments = clusters.fit_clusters(shoppers).assign(shoppers).distinct()
    assert sorted(row.cluster_id for row in assignments.collect()) == list(
        range(groups)
    )


def test_embeddings_predict_held_out_transitions(events):
    embeddings = vectors.product_vectors(before(events, "2020-04-01"))
    by_id = {row.product_id: np.array(row.vector) for row in embeddings.collect()}
    matrix = np.array(list(by_id.values()))
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    transitions = count_view_transitions(
        events.filter("event_time >= timestamp_ntz'2020-04-01'")
    ).collect()
    pct_ranks = [
        (matrix @ by_id[a] < by_id[a] @ by_id[b]).mean()
        for a, b, _ in transitions
        if {a, b} <= by_id.keys()
    ]
    assert np.mean(pct_ranks) > 0.65
    product = min(by_id)
    nearest = sorted(
        by_id.keys() - {product}, key=lambda other: -by_id[other] @ by_id[product]
    )
    assert [
        row.product_id
        for row in vectors.similar_products(embeddings, product, 3).collect()
    ] == nearest[:3]


def test_product_without_transitions_gets_embedding(spark):
    rows = [
        make_event(product=1),
        make_event(product=2, at=5),
        make_event("purchase", product=3),
    ]
    embeddings = sorted(
        vectors.product_vectors(make_dataframe(spark, rows), size=4).collect()
    )
    assert [(row.product_id, row.moves) for row in embeddings] == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert np.linalg.norm([row.vector for row in embeddings], axis=1) == pytest.approx(
        1
    )

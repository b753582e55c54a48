"""Test the anomaly models on handcrafted tables against brute-force NumPy references and injected outliers."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from starsift.anomalies import (
    clustering,
    comparison,
    matrix,
    publish,
    queries,
    robust,
    trees,
)
from starsift.anomalies.distance import score_centroid_outliers
from starsift.anomalies.forest import ForestConfig, compute_forest_scores
from starsift.enrichment.labels import LABEL_COLUMNS
from starsift.errors import CountMismatchError
from starsift.plans.derived import DerivedTables
from starsift.sources.frames import create_local_dataframe
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import materialize
from tests.compare import assert_same_rows, records
from tests.rows import FIRST_RUN, SECOND_RUN, features, values


def index_by_review_id(df):
    return (
        pd.DataFrame(records(df))
        .set_index("review_id", verify_integrity=True)
        .sort_index()
    )


@pytest.fixture(scope="module")
def risk(spark, handmade_dir):
    return materialize(DerivedTables(spark, handmade_dir).risk)


@pytest.fixture(scope="module")
def scaled(risk):
    """Compute the expected standardized feature matrix and training mask with pandas."""
    features_pdf = index_by_review_id(risk)[list(matrix.FEATURES)].astype(float)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(review_id, seed=42)
            for review_id in features_pdf.index
        ],
        np.uint64,
    )
    is_training = hashes.astype(np.int64) % 100 < 80
    imputed_pdf = features_pdf.fillna(
        features_pdf[is_training].quantile(0.5, interpolation="lower")
    )
    return (
        (imputed_pdf - imputed_pdf[is_training].mean()) / imputed_pdf[is_training].std()
    ).to_numpy(), is_training


@pytest.fixture(scope="module")
def clustered(spark, risk):
    return clustering.run_clustering(Lakehouse.temporary(spark), risk, FIRST_RUN)


@pytest.fixture(scope="module")
def forest(risk):
    scores_df = compute_forest_scores(
        risk,
        keep=(
            *publish.RULE_RESULT_COLUMNS,
            *robust.FEATURES,
            "top_features",
            "prepared",
        ),
    )
    return materialize(comparison.with_agreement(scores_df))


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def compute_lloyd_cost(points, centroids, iterations):
    """Return the k-means cost after refining the centroids for the given number of Lloyd iterations."""
    for _ in range(iterations):
        cluster_ids = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in np.unique(cluster_ids)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def init_centroids(points, rng):
    centroids = points[rng.integers(len(points), size=1)]
    while len(centroids) < clustering.NUM_CLUSTERS:
        costs = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack([centroids, rng.choice(points, p=costs / costs.sum())])
    return centroids


def test_feature_matrix_is_scaled_with_training_statistics(spark, handmade_dir, scaled):
    matrix_pdf = index_by_review_id(queries.ml_feature_matrix(spark, handmade_dir))
    np.testing.assert_allclose(matrix_pdf[list(matrix.FEATURES)], scaled[0], atol=1e-9)
    np.testing.assert_array_equal(matrix_pdf.is_training, scaled[1])


def test_constant_and_all_null_features_scale_to_zero(spark):
    reviews = {
        f"r{i}": {"business_spike_ratio": 0.1, "account_age_days": None}
        for i in range(77)
    }
    matrix_pdf = index_by_review_id(
        matrix.build_feature_matrix(features(spark, **reviews).repartition(3))
    )
    assert (matrix_pdf[list(matrix.FEATURES)] == 0).all(axis=None)


def test_kmeans_converges_with_cost_near_best_of_ten_fits(clustered, scaled):
    training_points = scaled[0][scaled[1]]
    centroids = np.array(clustered[1].first().centres)
    rng = np.random.default_rng(0)
    cost = compute_lloyd_cost(training_points, centroids, 0)
    assert len(centroids) == clustering.NUM_CLUSTERS
    assert cost <= 1.5 * min(
        compute_lloyd_cost(training_points, init_centroids(training_points, rng), 30)
        for _ in range(10)
    )
    assert compute_lloyd_cost(training_points, centroids, 1) > 0.99 * cost


def test_flags_reviews_above_distance_percentile_of_nearest_cluster(
    spark, handmade_dir, clustered, scaled
):
    scores_pdf = index_by_review_id(queries.kmeans_anomaly_scores(spark, handmade_dir))
    centroids = np.array(clustered[1].first().centres)
    sq_distances = squared_distances(scaled[0], centroids)
    distance = pd.Series(np.sqrt(sq_distances.min(axis=1)), scores_pdf.index)
    threshold = distance.groupby(scores_pdf.cluster_id).transform(
        np.quantile, 0.995, method="inverted_cdf"
    )
    np.testing.assert_array_equal(scores_pdf.cluster_id, sq_distances.argmin(axis=1))
    np.testing.assert_array_equal(
        np.stack(scores_pdf.centre), centroids[scores_pdf.cluster_id]
    )
    expected = np.column_stack([distance, threshold, distance / threshold])
    np.testing.assert_allclose(
        scores_pdf[["distance", "cluster_threshold", "anomaly_score"]],
        expected,
        atol=6e-7,
    )
    np.testing.assert_array_equal(scores_pdf.is_anomaly, distance > threshold)


def test_cluster_profile_aggregates_scores(spark, handmade_dir, clustered):
    profile_pdf = (
        pd.DataFrame(records(queries.kmeans_model_fit(spark, handmade_dir)))
        .set_index("cluster_id")
        .sort_index()
    )
    expected_pdf = (
        index_by_review_id(clustered[0])
        .groupby("cluster_id")
        .agg(
            reviews=("is_training", "size"),
            training_reviews=("is_training", "sum"),
            anomalies=("is_anomaly", "sum"),
            avg_score=("anomaly_score", "mean"),
            max_score=("anomaly_score", "max"),
        )
    )
    np.testing.assert_allclose(
        profile_pdf[expected_pdf.columns], expected_pdf, atol=6e-5
    )


def test_registered_silhouette_is_computed_over_all_reviews(clustered, scaled):
    points = scaled[0]
    cluster_ids = index_by_review_id(clustered[0]).cluster_id.to_numpy()
    clusters = [
        points[cluster_ids == cluster_id]
        for cluster_id in range(clustering.NUM_CLUSTERS)
    ]
    mean_sq_distances = squared_distances(
        points, np.array([cluster.mean(axis=0) for cluster in clusters])
    )
    mean_sq_distances += [cluster.var(axis=0).sum() for cluster in clusters]
    cluster_sizes = np.bincount(cluster_ids)[cluster_ids]
    row_indices = np.arange(len(cluster_ids))
    intra_distances = (
        mean_sq_distances[row_indices, cluster_ids]
        * cluster_sizes
        / (cluster_sizes - 1)
    )
    mean_sq_distances[row_indices, cluster_ids] = np.inf
    inter_distances = mean_sq_distances.min(axis=1)
    assert clustered[1].first().silhouette == pytest.approx(
        np.mean(
            (inter_distances - intra_distances)
            / np.maximum(intra_distances, inter_distances)
        )
    )


def test_clustering_is_independent_of_partitioning(lake, risk, clustered):
    scores_df, _ = clustering.run_clustering(
        lake, materialize(risk.repartition(3, "business_id")), FIRST_RUN
    )
    assert_same_rows(scores_df.drop("centre"), clustered[0].drop("centre"))


def test_identical_reviews_form_one_cluster_and_every_fit_is_registered(spark, lake):
    reviews_df = features(spark, **{f"r{i}": {} for i in range(9)})
    with pytest.raises(CountMismatchError):
        clustering.run_clustering(lake, reviews_df.union(reviews_df), FIRST_RUN)
    for run in (FIRST_RUN, SECOND_RUN):
        scores_df, _ = clustering.run_clustering(lake, reviews_df, run)
    assert set(values(scores_df, "cluster_id", "anomaly_score", "is_anomaly")) == {
        (0, 0.0, False)
    }
    registry_df = lake.gov(clustering.REGISTRY_TABLE).read()
    assert values(registry_df, "model_run_id", "source_rows") == [
        ("first.kmeans", 9),
        ("second.kmeans", 9),
    ]


def test_candidates_rank_top_anomalies_not_flagged_by_rules(spark):
    expected = [
        ("a", 0, 2.0, "MODEL_ONLY", 3, 2),
        ("b", 0, 2.0, "MODEL_ONLY", 3, None),
        ("c", 0, 3.0, "MODEL_ONLY", 3, 1),
        ("d", 1, 9.0, "BOTH", 1, None),
        ("e", 2, 0.5, "RULES_ONLY", 1, None),
        ("f", 0, 1.0, "NEITHER", 1, None),
    ]
    schema = "review_id string, signal_count int, anomaly_score double"
    input_df = create_local_dataframe(spark, [row[:3] for row in expected], schema)
    placeholder_exprs = [
        f"'' AS {name}" for name in ("investigation_priority", *LABEL_COLUMNS)
    ]
    scores_df = input_df.selectExpr(
        "*", "anomaly_score > 1 AS is_anomaly", *placeholder_exprs
    )
    candidates_df = comparison.candidates(
        scores_df, scores_df, scores_df.limit(0), size=2
    )
    assert (
        values(
            candidates_df,
            *input_df.columns,
            "comparison",
            "comparison_reviews",
            "candidate_rank",
        )
        == expected
    )


def test_centroid_distances_are_per_group_and_exclude_invalid_vectors(
    spark, as_if_large
):
    vectors = np.random.default_rng(1).normal(size=(600, 3)).astype(np.float32)
    rows = [
        (vector_id, 1, vector) for vector_id, vector in enumerate(vectors.tolist())
    ] + [(600, 2, [1.0, 2.0, 3.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 3.0],
        [1.0, float("nan"), 3.0],
        [1.0, float("-inf"), 3.0],
    ]
    rows += [(-1, 1, vector) for vector in invalid_vectors] + [
        (-1, None, [1.0, 2.0, 3.0])
    ]
    input_df = create_local_dataframe(
        spark, rows, "id int, label int, vector array<float>"
    )
    *group_rows, singleton_row = (
        score_centroid_outliers(input_df, "id", "label", "vector", 3)
        .orderBy("id")
        .collect()
    )

    distances = np.linalg.norm(vectors - vectors.astype(float).mean(axis=0), axis=1)
    np.testing.assert_allclose([row.distance for row in group_rows], distances)
    assert [row.id for row in group_rows if row.is_anomaly] == sorted(
        np.argsort(distances)[-3:]
    )
    assert tuple(singleton_row) == (600, 2, 0.0, 0.0, 0.0, False)


def compute_reference_path_lengths(points, sample, rng, depth=0):
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-7)
    if depth == 8 or not len(splittable_features):
        return np.full(len(points), depth + trees.expected_depth(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    path_lengths = np.empty(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], threshold)
        path_lengths[mask] = compute_reference_path_lengths(
            points[mask], sample[compare(sample[:, feature], threshold)], rng, depth + 1
        )
    return path_lengths


def test_forest_scores_agree_with_reference_implementation(forest):
    scores_pdf = index_by_review_id(forest)
    rng = np.random.default_rng(3)
    points = np.stack(scores_pdf.prepared)
    path_lengths = [
        compute_reference_path_lengths(
            points, rng.choice(points, 256, replace=False), rng
        )
        for _ in range(300)
    ]
    expected = pd.Series(
        2 ** (-np.mean(path_lengths, axis=0) / 10.2448), scores_pdf.index
    )
    assert (scores_pdf.anomaly_score - expected).abs().mean() < 0.02
    assert scores_pdf.anomaly_score.rank().corr(expected.rank()) > 0.95


def test_percentiles_and_flags_are_derived_from_scores(forest):
    scores_pdf = index_by_review_id(forest)
    np.testing.assert_allclose(
        scores_pdf.anomaly_percentile,
        100 * scores_pdf.anomaly_score.rank(pct=True),
        atol=0.00501,
    )
    np.testing.assert_array_equal(
        scores_pdf.is_anomaly,
        scores_pdf.anomaly_score > scores_pdf.anomaly_score.quantile(0.99),
    )


def test_forest_scores_are_independent_of_partitioning(risk, forest):
    scores_df = compute_forest_scores(materialize(risk.repartition(3, "business_id")))
    assert_same_rows(scores_df, forest.select(scores_df.columns))


def test_injected_outlier_scores_highest_with_small_sample_size(spark):
    inliers = {
        f"r{i}": {"text_length": 60 + i % 50, "review_hour": 8 + i % 7}
        for i in range(4000)
    }
    reviews_df = features(
        spark, planted={"text_length": 1, "review_hour": 23}, **inliers
    )
    scores = index_by_review_id(
        compute_forest_scores(
            reviews_df, settings=ForestConfig(trees=60, sample_size=16)
        )
    ).anomaly_score
    assert scores["planted"] == scores.max() > scores.quantile(0.99)


def test_agreement_summary_matches_pandas(spark, handmade_dir, forest):
    scores_pdf = index_by_review_id(forest)
    summary = queries.anomaly_rule_agreement(spark, handmade_dir).first()
    agreement_counts = Counter(scores_pdf.agreement)
    assert summary[:3] == (
        len(scores_pdf),
        scores_pdf.requires_investigation.sum(),
        scores_pdf.is_anomaly.sum(),
    )
    assert summary[3:7] == tuple(
        agreement_counts[name]
        for name in ("ambos", "solo_reglas", "solo_ml", "ninguno")
    )
    flagged_by_both = scores_pdf.is_anomaly & scores_pdf.requires_investigation
    flagged_by_either = scores_pdf.is_anomaly | scores_pdf.requires_investigation
    assert summary.jaccard == pytest.approx(
        flagged_by_both.sum() / flagged_by_either.sum(), abs=6e-5
    )
    pct_with_signal = 100 * (scores_pdf[scores_pdf.is_anomaly].signal_count > 0).mean()
    assert summary.pct_anomalies_with_signal == pytest.approx(pct_with_signal, abs=6e-3)
    spearman = scores_pdf.anomaly_score.rank().corr(
        scores_pdf.weighted_risk_score.rank()
    )
    assert summary.spearman == pytest.approx(spearman, abs=6e-5)


def test_feature_profile_matches_pandas(spark, handmade_dir, forest):
    scores_pdf = index_by_review_id(forest)
    anomalies_pdf = scores_pdf[scores_pdf.is_anomaly]
    normal_pdf = scores_pdf[~scores_pdf.is_anomaly]
    expected = [
        {
            "feature_name": name,
            "median_all": scores_pdf[name].median(),
            "median_anomalous": anomalies_pdf[name].median(),
            "median_normal": normal_pdf[name].median(),
            "times_in_top": sum(name in names for names in anomalies_pdf.top_features),
            "anomalies": len(anomalies_pdf),
        }
        for name in robust.FEATURES
    ]
    assert_same_rows(queries.anomaly_feature_profile(spark, handmade_dir), expected)


def test_score_histogram_matches_numpy(spark, handmade_dir, forest):
    scores_pdf = index_by_review_id(forest)
    scaled_scores = (scores_pdf.anomaly_score * 1e5).round()
    edges = np.histogram_bin_edges(scaled_scores, 25)
    counts = [
        np.histogram(scaled_scores[scores_pdf.is_anomaly == flag], edges)[0]
        for flag in (False, True)
    ]
    expected = np.column_stack(
        [np.arange(1, 26), edges[:-1] / 1e5, edges[1:] / 1e5, *counts]
    )
    histogram_df = queries.anomaly_score_histogram(spark, handmade_dir)
    np.testing.assert_allclose(
        values(histogram_df, *histogram_df.columns), expected, atol=6e-5
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([0.1, 0.29999, 0.3, 0.5], [(0.1, 0.3, 2, 0), (0.3, 0.5, 1, 1)]),
        ([0.25, 0.25], [(-0.25, 0.25, 0, 0), (0.25, 0.75, 2, 0)]),
        ([], []),
    ],
)
def test_histogram_bins_are_half_open_except_the_last(spark, scores, expected):
    scores_df = create_local_dataframe(
        spark,
        [(score, score > 0.4) for score in scores],
        "anomaly_score double, is_anomaly boolean",
    )
    histogram_df = comparison.score_histogram(scores_df, bins=2)
    assert (
        values(
            histogram_df, "bin_start", "bin_end", "normal_reviews", "anomalous_reviews"
        )
        == expected
    )


@pytest.mark.parametrize("review_ids", ["", "a", "abc"])
def test_forest_flags_no_anomalies_for_identical_reviews_or_empty_input(
    spark, review_ids
):
    scores_df = compute_forest_scores(features(spark, **dict.fromkeys(review_ids, {})))
    assert values(scores_df, "anomaly_score", "is_anomaly") == [(0.5, False)] * len(
        review_ids
    )


def test_forest_scores_are_consistent_across_queries(spark, handmade_dir, forest):
    published_df = queries.isolation_forest_scores(spark, handmade_dir)
    assert_same_rows(published_df, forest.select(published_df.columns))
    sorted_anomalies_pdf = index_by_review_id(forest.where("is_anomaly")).sort_values(
        "anomaly_score", ascending=False, kind="stable"
    )
    ranked = values(
        queries.top_anomalies(spark, handmade_dir), "anomaly_rank", "review_id"
    )
    assert ranked == list(enumerate(sorted_anomalies_pdf.index[:100], 1))


def test_summary_export_describes_a_single_model_fit(spark, handmade_dir, risk):
    report = records(queries.anomaly_summary_export(spark, handmade_dir))
    summary = {
        (row["section"], row["item"], row["field_name"]): row["text_value"]
        or row["number_value"]
        for row in report
    }
    assert len(summary) == len(report) and not {"user_id", "review_text"} & {
        field for *_, field in summary
    }
    assert [
        summary["model", "all", name] for name in ("trees", "contamination", "seed")
    ] == [300, 0.01, 42]
    normal_count, anomaly_count = (
        sum(
            summary["histogram", str(bin_number), f"{kind}_reviews"]
            for bin_number in range(1, 26)
        )
        for kind in ("normal", "anomalous")
    )
    assert (
        normal_count + anomaly_count
        == summary["agreement", "all", "reviews"]
        == risk.count()
    )
    assert (
        anomaly_count
        == summary["agreement", "all", "anomalies"]
        == summary["profile", "text_length", "anomalies"]
        > 0
    )

    top_anomaly = (
        publish.score_with_rule_results(risk, ["review_date"])
        .orderBy(["anomaly_score", "review_id"], ascending=[False, True])
        .first()
    )
    exported_values = [
        summary["top", "1", name]
        for name in ("review_id", "anomaly_score", "top_features", "review_date")
    ]
    assert exported_values == [
        top_anomaly.review_id,
        top_anomaly.anomaly_score,
        ",".join(top_anomaly.top_features),
        top_anomaly.review_date.isoformat(),
    ]


def test_centroid_distances_match_numpy_on_sample_embeddings(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet").set_index(
        "vec_id"
    )
    scores_pdf = pd.DataFrame(
        records(queries.centroid_distance_outliers(spark, sample_dir))
    ).set_index("vec_id")
    assert sorted(scores_pdf.index) == sorted(embeddings_pdf.index)
    for _, group_pdf in embeddings_pdf.groupby("label"):
        vectors = np.stack(group_pdf.embedding.tolist()).astype(float)
        group_scores_pdf = scores_pdf.loc[group_pdf.index]
        distances = np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
        assert group_scores_pdf.distance.tolist() == pytest.approx(distances)
        assert group_scores_pdf.cluster_threshold.to_numpy() == pytest.approx(
            np.quantile(distances, 0.995, method="inverted_cdf")
        )

import numpy as np
import pandas as pd
import pytest

from stayrisk.learning.clustering import Clustering, _run_lloyd_iterations
from stayrisk.operators.matrices import squared_distances
from stayrisk.plans import exploration
from stayrisk.plans.inputs import Inputs


@pytest.fixture(scope="module")
def cohort(spark, small_dir) -> pd.DataFrame:
    return (
        Inputs(spark, small_dir)
        .feature_table()
        .toArrow()
        .to_pandas()
        .sort_values("encounter_id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def points(cohort) -> np.ndarray:
    values = cohort[list(exploration.PATIENT_PROFILE)].fillna(0).to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return squared_distances(
        points,
        np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        ),
    )


def reference_k_means(points: np.ndarray, k: int) -> np.ndarray:
    rng, runs = np.random.default_rng(0), []
    for _ in range(10):
        labels = squared_distances(points, rng.choice(points, k, replace=False)).argmin(
            axis=1
        )
        for _ in range(50):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        runs.append(labels)
    return min(
        runs,
        key=lambda labels: squared_distances_to_centroids(points, labels)
        .min(axis=1)
        .sum(),
    )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    is_member = labels[:, None] == np.unique(labels)
    distance_sums = np.sqrt(squared_distances(points, points)) @ is_member
    sizes = is_member.sum(axis=0)
    intra_dist = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def test_clusters_match_reference_k_means_quality_and_reported_profile(
    spark, small_dir, cohort, points
):
    clusters_pdf = (
        exploration.cluster_patients(spark, small_dir)
        .toPandas()
        .sort_values("encounter_id")
    )
    labels = clusters_pdf.cluster_no.to_numpy()
    k = clusters_pdf.k.iloc[0]
    distances = squared_distances_to_centroids(points, labels)
    reference_labels_by_k = {
        n_clusters: reference_k_means(points, n_clusters) for n_clusters in range(2, 7)
    }

    assert sorted(set(labels)) == list(range(k))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    cost = distances[np.arange(len(points)), labels].sum()
    assert (
        cost
        <= 1.05
        * squared_distances_to_centroids(points, reference_labels_by_k[k])
        .min(axis=1)
        .sum()
    )
    assert clusters_pdf.silhouette.iloc[0] == pytest.approx(
        silhouette(points, labels), abs=0.001
    )
    assert (
        clusters_pdf.silhouette.iloc[0]
        >= max(
            silhouette(points, reference)
            for reference in reference_labels_by_k.values()
        )
        - 0.05
    )

    silhouettes_pdf = (
        exploration.cluster_silhouettes(spark, small_dir).toPandas().set_index("k")
    )
    assert (
        list(silhouettes_pdf.index) == list(reference_labels_by_k)
        and silhouettes_pdf.silhouette.idxmax()
        == silhouettes_pdf.is_chosen.idxmax()
        == k
    )

    profile_pdf = (
        exploration.cluster_profile(spark, small_dir)
        .toPandas()
        .sort_values("cluster_no")
    )
    expected = cohort.groupby(labels).agg(
        n=("label", "size"),
        readmit_rate=("label", "mean"),
        mean_age=("age_midpoint", "mean"),
    )
    np.testing.assert_allclose(profile_pdf[list(expected)], expected)


def test_rare_outliers_get_their_own_cluster(spark):
    df = spark.range(60_000).selectExpr(
        "id AS encounter_id", "IF(id < 5, 100000, id % 997) AS x", "7 AS flat"
    )
    clustering = Clustering.fit(df, ["x", "flat"], sizes=[2, 3])
    cluster_sizes = sorted(
        row["count"]
        for row in clustering.assign(df).groupBy("cluster_no").count().collect()
    )
    assert cluster_sizes == [5, 59_995] and set(clustering.silhouettes) == {2, 3}
    with pytest.raises(ValueError, match="too few"):
        Clustering.fit(df, ["flat"])


def test_every_feasible_k_is_evaluated_and_empty_clusters_are_reseeded(spark):
    df = spark.range(40_000).selectExpr(
        "id AS encounter_id", "IF(id < 3, id + 1, 0) AS x"
    )
    assert set(Clustering.fit(df, ["x"]).silhouettes) == {2, 3, 4}
    points_df = spark.range(10).selectExpr(
        "id", "1D AS weight", "array(double(id div 5)) AS vector"
    )
    (solution,) = _run_lloyd_iterations(
        points_df, [np.array([[0.5], [99.0]])], rows=10, seed=0
    )
    assert list(solution.sizes) == [5, 5]


def test_principal_components_match_numpy_svd(spark, small_dir, points):
    pca_pdf = (
        exploration.principal_components(spark, small_dir)
        .toPandas()
        .sort_values("encounter_id")
    )
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components = np.array(
        [component * np.sign(max(component, key=abs)) for component in components[:2]]
    )
    np.testing.assert_allclose(
        pca_pdf[["pc1", "pc2"]], points @ components.T, atol=1e-9
    )
    np.testing.assert_allclose(
        pca_pdf[["explained_1", "explained_2"]].iloc[0],
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )

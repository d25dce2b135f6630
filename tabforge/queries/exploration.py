"""Exploratory and unsupervised analysis of the latest training set and the gene tissue data."""

from pyspark.sql import DataFrame, SparkSession

from tabforge.frames import ROW_ID, create_local_df
from tabforge.operators import exploration
from tabforge.operators.kmeans import fit_kmeans
from tabforge.operators.moments import complete_rows, compute_moments
from tabforge.operators.points import standardized_points
from tabforge.operators.silhouette import cluster_silhouettes
from tabforge.queries import domain
from tabforge.queries.domain import (
    FEATURES,
    TARGET,
    VALUE_COLUMNS,
    output_folder,
    read_training_set,
)

N_SEGMENTS = 3
TISSUE_MARKERS = ("read_depth", "methylation", "log_fold_change")


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by variance and by correlation with the target."""
    moments = compute_moments(read_training_set(spark, data_dir), VALUE_COLUMNS)
    schema = """feature string, sample_variance double, target_correlation double,
        variance_rank int, correlation_rank int"""
    return create_local_df(
        spark, exploration.rank_features(moments) if moments else [], schema
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PCA explained variance and flag the first component to reach 80% cumulatively."""
    moments = compute_moments(read_training_set(spark, data_dir), FEATURES)
    schema = """component int, variance_ratio double, cumulative_ratio double,
        first_to_reach_80 boolean"""
    return create_local_df(
        spark, exploration.principal_components(moments) if moments else [], schema
    )


def kmeans_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each training row's k-means cluster and squared distance to its centroid.

    The three clusters are numbered by mean target value.
    """
    train_df = read_training_set(spark, data_dir).select(ROW_ID, *VALUE_COLUMNS)
    moments = compute_moments(train_df, FEATURES)
    if moments:
        with standardized_points(train_df, moments) as points:
            clustering = fit_kmeans(points, [N_SEGMENTS])[N_SEGMENTS]
            if len(clustering.centres) == N_SEGMENTS:
                folder = output_folder(spark, out_dir, "segments")
                return exploration.write_segments(points, clustering, TARGET, folder)[0]
    return create_local_df(
        spark, [], "row_id bigint, cluster_id int, squared_distance double"
    )


def kmeans_select_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute inertia and silhouette scores for k from 2 to 10, and flag the best k."""
    train_df = read_training_set(spark, data_dir).select(ROW_ID, *FEATURES)
    schema = "k int, n_rows bigint, inertia double, silhouette double, is_best boolean"
    moments = compute_moments(train_df, FEATURES)
    if not moments:
        return create_local_df(spark, [], schema)
    with standardized_points(train_df, moments) as points:
        selection = exploration.select_k(points)
    report = {**selection.describe(), "scales": exploration.describe_scales(points)}
    output_folder(spark, out_dir, "segment-counts").write_json("clusterings", report)
    metric_rows = [
        (
            k,
            moments.n_rows,
            clustering.inertia,
            selection.silhouettes[k],
            k == selection.best_k,
        )
        for k, clustering in selection.clusterings.items()
    ]
    return create_local_df(spark, metric_rows, schema)


def explore_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the exploration report and return one row per segment with overall summary metrics."""
    folder = output_folder(spark, out_dir, "exploration")
    report = exploration.explore(
        read_training_set(spark, data_dir), FEATURES, TARGET, folder
    )
    schema = """cluster_id int, cluster_size bigint, target_mean double, performance string,
        n_rows bigint, optimal_k int, best_silhouette double, pc1_variance double,
        n_components_80 int, cumulative_80 double"""
    if not report.segments:
        return create_local_df(spark, [], schema)
    cutoff_component = next(
        component for component in report.components if component.completes_share
    )
    summary = {
        "n_rows": report.n_rows,
        "optimal_k": len(report.segments),
        "best_silhouette": report.selection.silhouettes[report.selection.best_k],
        "pc1_variance": report.components[0].variance_ratio,
        "n_components_80": cutoff_component.number,
        "cumulative_80": cutoff_component.cumulative_ratio,
    }
    return create_local_df(
        spark, [segment._asdict() | summary for segment in report.segments], schema
    )


def silhouette_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for gene readings grouped by tissue, using ``TISSUE_MARKERS``."""
    genes_df = domain.read_table(spark, data_dir, "gene_expression").filter(
        "tissue IS NOT NULL"
    )
    markers_df = complete_rows(genes_df, TISSUE_MARKERS).select(
        ROW_ID, "tissue", *TISSUE_MARKERS
    )
    schema = "tissue string, n_rows bigint, mean_silhouette double, overall_silhouette double"
    moments = compute_moments(markers_df, TISSUE_MARKERS)
    if not moments:
        return create_local_df(spark, [], schema)
    with standardized_points(markers_df, moments) as points:
        tissue_scores = cluster_silhouettes(points, "tissue")
    overall_score = None
    if len(tissue_scores) > 1:
        overall_score = (
            sum(tissue.n_rows * tissue.silhouette for tissue in tissue_scores)
            / moments.n_rows
        )
    return create_local_df(
        spark,
        [(t.label, t.n_rows, t.silhouette, overall_score) for t in tissue_scores],
        schema,
    )

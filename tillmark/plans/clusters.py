"""Customer clustering: model fitting, cluster profiling and assignment with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import (
    DateLike,
    resolve_as_of_date,
    resolve_training_cutoff,
)
from tillmark.models import clustering
from tillmark.operators.filters import filter_date_range
from tillmark.operators.rfm import MEASURES, rfm_metrics
from tillmark.plans.common import resolve_output_folder, cast_decimals_to_double
from tillmark.sources.schemas import (
    CUSTOMER_CLUSTERS,
    NAMED_CLUSTERS,
    RFM_MART,
    SALES,
    require_columns,
)
from tillmark.sources.tables import is_complete, read_table, table_path, write_table
from tillmark.workspace import materialize

CLUSTER_MODEL = "cluster_model"


def standardize_rfm(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike | None = None,
    marts_dir: str | None = None,
) -> DataFrame:
    """Return each customer's recency, frequency and monetary value as z-scores."""
    return cast_decimals_to_double(
        clustering.standardize_rfm(_points(spark, data_dir, marts_dir, as_of))
    )


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    max_k: int = 10,
    as_of: DateLike | None = None,
    marts_dir: str | None = None,
) -> DataFrame:
    """Compute the clustering cost for 2 to `max_k` clusters, to choose k by the elbow method."""
    return clustering.elbow_curve(_points(spark, data_dir, marts_dir, as_of), max_k)


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = clustering.DEFAULT_NUM_CLUSTERS,
    as_of: DateLike | None = None,
    marts_dir: str | None = None,
    output_format: str = "parquet",
) -> DataFrame:
    """Cluster the customers, then save the model and the cluster assignments."""
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    features = _points(spark, data_dir, marts_dir, as_of)
    model = clustering.fit_clusters(features, k)
    return cast_decimals_to_double(
        store_clusters(features, model, output_folder, output_format)
    )


def cluster_rfm_mart(
    spark: SparkSession,
    marts_dir: str,
    output_dir: str | None = None,
    k: int = clustering.DEFAULT_NUM_CLUSTERS,
    output_format: str = "csv",
) -> DataFrame:
    """Cluster customers using only the stored mart, naming clusters by their most common segment.

    Saves the model and writes every customer in the mart with their measures and cluster, if any.
    """
    output_folder = resolve_output_folder(spark, marts_dir, output_dir)
    mart = read_table(spark, marts_dir, RFM_MART)
    require_columns(mart.columns, ["segment"], RFM_MART.name)
    customers = materialize(mart.select("customer_id", *MEASURES, "segment"))
    model = clustering.fit_clusters(customers.dropna(subset=MEASURES), k)
    clustering.save_cluster_model(
        spark, model, table_path(output_folder, CLUSTER_MODEL)
    )
    named_clusters = clustering.name_clusters(customers, model)
    return cast_decimals_to_double(
        write_table(named_clusters, output_folder, NAMED_CLUSTERS, output_format)
    )


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    k: int = clustering.DEFAULT_NUM_CLUSTERS,
    as_of: DateLike | None = None,
    marts_dir: str | None = None,
) -> DataFrame:
    """Return each cluster's size, share, and mean recency, frequency and monetary value."""
    features = _points(spark, data_dir, marts_dir, as_of)
    model = clustering.fit_clusters(features, k)
    return clustering.cluster_profiles(clustering.cluster_customers(features, model))


def assign_saved_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_as_of: DateLike | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Assign current customers to clusters fitted at an earlier date, so labels stay comparable.

    The model for that date is fitted and saved only if it is missing from the output folder.
    """
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    training_cutoff = resolve_training_cutoff(trained_as_of, as_of)
    model_path = table_path(output_folder, f"{CLUSTER_MODEL}_{training_cutoff}")
    sales = read_table(spark, data_dir, SALES)
    if not is_complete(spark, model_path):
        training_metrics = rfm_metrics(
            filter_date_range(sales, end=training_cutoff), training_cutoff
        )
        fitted_model = clustering.fit_clusters(
            clustering.customer_points(training_metrics)
        )
        clustering.save_cluster_model(spark, fitted_model, model_path)
    current_metrics = rfm_metrics(
        filter_date_range(sales, end=resolve_as_of_date(as_of)), as_of
    )
    model = clustering.load_cluster_model(spark, model_path)
    return clustering.assign_clusters(current_metrics, model).drop(*MEASURES)


def store_clusters(
    features: DataFrame,
    model: clustering.ClusterModel,
    output_dir: str,
    output_format: str = "parquet",
) -> DataFrame:
    """Save the model and its customer cluster assignments, and return the saved assignments."""
    clustering.save_cluster_model(
        features.sparkSession, model, table_path(output_dir, CLUSTER_MODEL)
    )
    return write_table(
        clustering.cluster_customers(features, model),
        output_dir,
        CUSTOMER_CLUSTERS,
        output_format,
    )


def _points(
    spark: SparkSession, data_dir: str, marts_dir: str | None, as_of: DateLike | None
) -> DataFrame:
    """Load customer features from the mart, or compute them from sales if `marts_dir` is None."""
    if marts_dir is not None:
        return clustering.customer_points(read_table(spark, marts_dir, RFM_MART))
    return clustering.customer_points(
        rfm_metrics(read_table(spark, data_dir, SALES), as_of)
    )

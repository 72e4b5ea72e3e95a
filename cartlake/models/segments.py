"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, log1p

from cartlake.models.saving import save_and_reload
from cartlake.operators.enrichment import compute_rfm
from cartlake.session import checkpoint
from cartlake.sources.lake import Lake
from cartlake.sources.snapshot import REPORT_DATE, Snapshot


def customer_segments(
    spark: SparkSession,
    folder: str,
    lake_root: str | None = None,
    as_of: date = REPORT_DATE,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster buyers with k-means, and save the fitted scaler and centroids as one pipeline.

    The RFM features are heavy-tailed and in different units, so they are log-transformed and standardized first.
    """
    rfm = checkpoint(compute_rfm(Snapshot(spark, folder).sales(), as_of))
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    log_features = array(
        *(log1p(name) for name in ("recency_days", "frequency", "spend"))
    )
    features = rfm.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="point", withMean=True)
    kmeans = KMeans(featuresCol="point", predictionCol="segment", k=segments, seed=seed)
    model = Pipeline(stages=[scaler, kmeans]).fit(features)
    model = save_and_reload(Lake.at(spark, lake_root), "customer_segments", model)
    return model.transform(features).select(*rfm.columns, "segment")

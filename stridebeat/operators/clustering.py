"""K-means clustering on an array column using Spark ML."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def with_cluster(
    df: DataFrame,
    features: Column,
    output_col: str,
    k: int,
    max_iterations: int = 40,
    seed: int = 1,
) -> DataFrame:
    """Fit k-means on `features` and add each row's cluster ID (0 to `k - 1`) as `output_col`.

    `df` is read for both training and prediction, so it should be materialized. There are fewer
    than `k` clusters if there are fewer than `k` distinct points.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(None).cast("int"))
    points = df.withColumn("_point", array_to_vector(features))
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=k,
        maxIter=max_iterations,
        tol=1e-3,
        seed=seed,
    )
    # The default solver can fail when there are fewer distinct points than clusters.
    return kmeans.setSolver("row").fit(points).transform(points).drop("_point")

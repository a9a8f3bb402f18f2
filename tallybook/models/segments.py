"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.values import sum_or_zero
from tallybook.scale.scratch import checkpoint

NUM_CLUSTERS = 5


def cluster_by_rfm(
    invoices: DataFrame, as_of: date, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Compute RFM metrics for each invoiced name as of the given date and assign it a `cluster`."""
    invoices_to_date = invoices.filter(
        F.isnotnull("full_name") & (F.col("date_issued") <= as_of)
    )
    customers = invoices_to_date.groupBy("full_name").agg(
        F.datediff(F.lit(as_of), F.max("date_issued")).alias("recency_days"),
        F.count("*").alias("invoices_count"),
        sum_or_zero("total").alias("invoiced"),
    )
    customers = checkpoint(customers)

    # Log transforms stop an outlier from dominating a feature, and standardization weights all three equally.
    features = [
        F.col("recency_days"),
        F.log1p("invoices_count"),
        F.log1p(F.greatest("invoiced", F.lit(0))),
    ]
    stats = customers.agg(
        *[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features]
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
    if not scaled:
        return customers.withColumn("cluster", F.lit(0))

    dataset = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_clusters, seed=0, maxIter=30, tol=0.03, predictionCol="cluster"
    ).fit(dataset)
    return model.transform(dataset).drop("features")

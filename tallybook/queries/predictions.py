"""Train models on the stored tables and generate predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.months import Month
from tallybook.models import conversion, forecast, segments
from tallybook.queries.defaults import AS_OF, FORECAST_MONTH
from tallybook.sources.tables import DataFolder


def lead_conversion_model(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year - 1
) -> DataFrame:
    """Predict the probability that each lead in `year` is invoiced within 90 days, training on earlier years."""
    data = DataFolder(spark, data_dir)
    lead_features = conversion.build_lead_features(
        data.clients, data.estimates, data.invoices
    )
    return conversion.predict_conversion(
        lead_features, date(year, 1, 1), date(year, 12, 31)
    )


def monthly_value_forecast(
    spark: SparkSession, data_dir: str, month: Month = FORECAST_MONTH
) -> DataFrame:
    """Return forecast and actual invoiced value per client state for the six months starting at `month`."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_by_state(
        data.invoices, data.clients, date(month.year, month.number, 1)
    )


def customer_value_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Segment customers into five clusters by invoice recency, frequency and monetary value (RFM)."""
    return segments.cluster_by_rfm(DataFolder(spark, data_dir).invoices, as_of)

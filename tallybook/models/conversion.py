"""Logistic regression for the probability that a new lead is invoiced soon after its first estimate."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import empty_to_null, has_content, phone_digits, strip
from tallybook.operators.accounts import UNKNOWN_STATE
from tallybook.operators.funnel import CONVERSION_DAYS, add_days_to_conversion
from tallybook.scale.scratch import materialized

ESTIMATE_PREDICTORS = ("size", "is_priced", "is_taxed", "is_backdated", "variants")
CLIENT_PREDICTORS = ("has_email", "has_phone", "has_address", "state")
PREDICTORS = (*ESTIMATE_PREDICTORS, *CLIENT_PREDICTORS)

# Feature hashing keeps the model size fixed regardless of the number of distinct state spellings.
NUM_FEATURES = 1024


def build_lead_features(
    clients: DataFrame, estimates: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per name with a dated estimate: `start_date`, features as of that day and a `converted` label."""
    dated = estimates.filter(F.isnotnull("full_name") & F.isnotnull("date_issued"))
    daily_features = dated.groupBy(
        "full_name", F.col("date_issued").alias("start_date")
    ).agg(
        F.log1p(F.greatest(F.max("total"), F.lit(0))).alias("size"),
        F.bool_or(F.col("total") > 0).alias("is_priced"),
        F.bool_or(F.col("tax") > 0).alias("is_taxed"),
        F.bool_or(F.col("date_created") > F.col("date_issued")).alias("is_backdated"),
        F.log(F.count("*")).alias("variants"),
    )
    first_days = daily_features.groupBy("full_name").agg(
        F.min(F.struct(*daily_features.columns[1:])).alias("first")
    )
    profiles = clients.groupBy("full_name").agg(
        F.bool_or(F.col("email_address").contains("@")).alias("has_email"),
        F.bool_or(phone_digits("phone_mobile").isNotNull()).alias("has_phone"),
        F.bool_or(has_content("address")).alias("has_address"),
        F.min(empty_to_null(F.upper(strip("state_province")))).alias("state"),
    )
    leads = add_days_to_conversion(
        first_days.select("full_name", "first.*"), invoices
    ).join(profiles, "full_name", "left")
    leads = leads.withColumn("converted", F.col("days") <= CONVERSION_DAYS).drop("days")
    return leads.fillna(False).fillna({"state": UNKNOWN_STATE})


def predict_conversion(
    leads: DataFrame, scoring_start: date, scoring_end: date
) -> DataFrame:
    """Train on leads that started before `scoring_start` and score those starting from then through `scoring_end`."""
    leads = materialized(leads.filter(F.col("start_date") <= scoring_end), "leads")
    hasher = FeatureHasher(
        inputCols=list(PREDICTORS), outputCol="features", numFeatures=NUM_FEATURES
    )
    dataset = hasher.transform(leads).withColumn(
        "label", F.col("converted").cast("double")
    )
    train_df = dataset.filter(F.col("start_date") < scoring_start)
    scoring_df = dataset.filter(F.col("start_date") >= scoring_start)

    num_leads, num_converted = train_df.agg(
        F.count("*"), F.count_if("converted")
    ).first()
    if 0 < num_converted < num_leads:
        # Regularization acts as a fixed prior, so its effect shrinks as the training set grows.
        estimator = LogisticRegression(
            regParam=20 / num_leads, maxIter=25, tol=1e-4, probabilityCol="chances"
        )
        scored = (
            estimator.fit(train_df)
            .transform(scoring_df)
            .withColumn("probability", vector_to_array("chances")[1])
        )
    else:
        scored = scoring_df.withColumn(
            "probability", F.lit((num_converted + 1) / (num_leads + 2))
        )
    return scored.select("full_name", "start_date", "converted", "probability")

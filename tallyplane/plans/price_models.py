"""Linear models of log-transformed listing prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.numbers import is_finite
from tallyplane.operators.level_effects import fit_effects
from tallyplane.operators.regression import fit_ols_per_group
from tallyplane.operators.reshape import parse_finite
from tallyplane.plans.staging import CUTOFF
from tallyplane.sources.tables import read_table

_ACTIVITY_FEATURES = (
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
)
_CATEGORIES = ("room_type", "neighbourhood_group", "neighbourhood")


def listing_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log prices for listings delivered on or after the cutoff.

    The model is trained on earlier deliveries, using activity counts and an effect per location
    and room type. Categorical values are trimmed and lowercased. Activity counts are heavy-tailed,
    so they are log-transformed, with missing or invalid values imputed as zero.
    """
    counts = [F.col(name).cast("double") for name in _ACTIVITY_FEATURES]
    log_counts = [
        F.when(is_finite(n) & (n > 0), F.log1p(n)).otherwise(0.0) for n in counts
    ]
    listings = _with_log_price(spark, data_dir).withColumns(
        {
            "features": F.array(*log_counts),
            **{name: F.lower(F.trim(name)) for name in _CATEGORIES},
        }
    )
    is_training = F.col("delivered_on") < CUTOFF
    model = fit_effects(listings.filter(is_training), len(log_counts), _CATEGORIES)
    return model.predict(listings.filter(~is_training)).select(
        "listing_id", "delivered_on", F.col("label").alias("log_price"), "prediction"
    )


def neighbourhood_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model of log price for each neighbourhood with at least 50 rows."""
    input_cols = ["neighbourhood", "room_type", "availability_365", "number_of_reviews"]
    features = F.array(F.expr("double(room_type = 'whole home')"), *input_cols[2:])
    points = (
        _with_log_price(spark, data_dir)
        .dropna(subset=input_cols)
        .withColumn("features", features)
    )
    return fit_ols_per_group(points, 3, ["neighbourhood"], min_rows=50).selectExpr(
        "neighbourhood",
        "n",
        "coefficients[3] AS bias",
        "coefficients[0] AS w_whole",
        "coefficients[1] AS w_available",
        "coefficients[2] AS w_reviews",
    )


def _with_log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = parse_finite(read_table(spark, data_dir, "listings"), "price")
    return listings.filter("price > 0").withColumn("label", F.log("price"))

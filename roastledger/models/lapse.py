"""Customer lapse (churn) risk model."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.plans.sales import is_purchase
from roastledger.sources.scratch import checkpoint

ACTIVE_MONTHS = 12
TRAINING_PERIODS = 4


def score_lapse_risk(
    sales: DataFrame, end: date, inactive_months: int = 3
) -> DataFrame:
    """Score customers active in the year before a cutoff set `inactive_months` before `end`.

    `risk` is the probability of no purchase from the cutoff up to `end`, and `lapsed` is the
    observed outcome. The logistic regression is trained on snapshots of earlier periods, whose
    labels were all known by the cutoff.
    """
    snapshots = checkpoint(_snapshots(sales, end, inactive_months)).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("lapsed").cast("double"),
        }
    )
    training_df = snapshots.where(F.col("periods_ago") > 0)
    scoring_df = snapshots.where(F.col("periods_ago") == 0)

    num_examples, num_lapsed = training_df.agg(
        F.count("*"), F.count_if("lapsed")
    ).first()
    if num_lapsed in (0, num_examples):
        # With fewer than two classes, use the base rate, Laplace-smoothed to avoid 0 and 1.
        risk = F.lit((num_lapsed + 1) / (num_examples + 2))
    else:
        model = LogisticRegression(regParam=1 / num_examples, tol=1e-5).fit(training_df)
        scoring_df = model.transform(scoring_df)
        risk = vector_to_array(F.col("probability"))[1]
    return scoring_df.select("customer_id", "lapsed", risk.alias("risk"))


def _snapshots(sales: DataFrame, end: date, inactive_months: int) -> DataFrame:
    """Build point-in-time features and a lapse label per active customer and period."""
    day, cutoff = F.col("day"), F.col("cutoff")
    bounds = [
        F.add_months(F.lit(end), -n * inactive_months)
        for n in range(TRAINING_PERIODS + 2)
    ]
    periods = [
        F.struct(
            F.lit(n).alias("periods_ago"), start.alias("cutoff"), stop.alias("stop")
        )
        for n, (stop, start) in enumerate(pairwise(bounds))
    ]
    in_window = (day >= F.add_months(cutoff, -ACTIVE_MONTHS)) & (day < F.col("stop"))
    age_days = F.when(day < cutoff, F.datediff(cutoff, day))
    recency = F.min(age_days)
    tenure = F.max(age_days)
    frequency = F.count(age_days)
    # Pad the span by a month so that one-time buyers also get a nonzero purchase interval.
    avg_interval = F.try_divide(tenure - recency + 30, frequency)
    features = (
        recency,
        tenure,
        frequency,
        F.count_if(age_days <= 90),
        recency / avg_interval,
    )
    return (
        sales.where(is_purchase())
        .select("customer_id", F.to_date("created_at").alias("day"))
        .distinct()
        .select("*", F.inline(F.array(*periods)))
        .where(in_window)
        .groupBy("customer_id", "periods_ago")
        .agg(
            frequency.alias("orders"),
            F.array(*map(F.log1p, features)).alias("features"),
            F.bool_and(day < cutoff).alias("lapsed"),
        )
        .where(F.col("orders") > 0)
    )

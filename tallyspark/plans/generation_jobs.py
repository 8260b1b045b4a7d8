"""Training-data generation jobs from survey households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import generation as G
from tallyspark.operators import training as T
from tallyspark.plans.common import load
from tallyspark.plans.training_jobs import DIARY_COLUMNS, DIARY_WEEKS, INTERVIEW_COLUMNS


def disaggregate_spend(spark: SparkSession, base: str) -> DataFrame:
    """Every household's category totals split into individual purchases."""
    totals = T.survey_category_spend(load(spark, base, "survey_households"), INTERVIEW_COLUMNS, DIARY_COLUMNS, DIARY_WEEKS)
    return G.disaggregate(totals, G.purchase_sizes(load(spark, base, "labelled_transactions")))


def generate_labelled_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Labelled purchases of all households, with merchants and dates."""
    sizes = G.purchase_sizes(load(spark, base, "labelled_transactions"))
    return G.generate_labelled(
        load(spark, base, "survey_households"), sizes, INTERVIEW_COLUMNS, DIARY_COLUMNS, DIARY_WEEKS
    )

"""Sketch and model queries. Results are approximate, so tests check error bounds instead of using reference SQL."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feewright.models import (
    anomalies,
    confirmation,
    fees,
    forecast,
    segments,
    service_types,
)
from feewright.operators import sketches
from feewright.sources.tables import read_ledger
from feewright.storage.table import Table
from feewright.storage.workspace import new_temp_folder

# Training cutoff: models are trained on rows entered before this date and score the rows entered since.
LEARN_BEFORE = dt.date(2023, 2, 1)
FORECAST_ORIGIN = dt.date(2023, 4, 1)
BACKTEST_ORIGIN = dt.date(2022, 10, 1)


def approx_participant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct participants per study by month, by year and overall, from stored monthly sketches."""
    monthly_sketches = Table(
        spark,
        new_temp_folder(spark, "participant-sketches"),
        key=["study", "service_month"],
    )
    monthly_sketches.write(
        sketches.build_monthly_participant_sketches(read_ledger(spark, data_dir))
    )
    return sketches.estimate_participant_counts(monthly_sketches.read())


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fee quartiles and 99th percentile per service type and year."""
    return sketches.estimate_fee_quantiles(read_ledger(spark, data_dir))


def approx_heavy_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter payees, whose statements will be very large, without computing a count for every payee."""
    return sketches.find_heavy_hitter_payees(read_ledger(spark, data_dir))


def site_fee_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's fee premium or discount, controlling for study, service type and year."""
    return fees.site_premiums(read_ledger(spark, data_dir))


def missing_fee_estimates(
    spark: SparkSession, data_dir: str, learn_before: dt.date = LEARN_BEFORE
) -> DataFrame:
    """Predict fees to suggest for missing values and to compare with recent entries."""
    return fees.estimate_fees(read_ledger(spark, data_dir), learn_before)


def missing_service_types(
    spark: SparkSession, data_dir: str, learn_before: dt.date = LEARN_BEFORE
) -> DataFrame:
    """Predict service types to suggest for missing values and to compare with recent entries."""
    return service_types.suggest_service_types(
        read_ledger(spark, data_dir), learn_before
    )


def confirmation_scores(
    spark: SparkSession, data_dir: str, learn_before: dt.date = LEARN_BEFORE
) -> DataFrame:
    """Predict the probability that each recent entry will be confirmed."""
    return confirmation.confirmation_scores(read_ledger(spark, data_dir), learn_before)


def study_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each study's fees for the next three months, with a backtest to measure accuracy."""
    return forecast.forecast_study_costs(
        read_ledger(spark, data_dir), FORECAST_ORIGIN, [BACKTEST_ORIGIN]
    )


def payee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster doctors into six peer groups by service mix, for like-for-like fee comparisons."""
    return segments.payee_segments(read_ledger(spark, data_dir))


def unusual_billing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payees by anomaly score, based on their fees, daily workload, duplicates and entry delays."""
    return anomalies.unusual_billing_scores(read_ledger(spark, data_dir))

"""Compare sketches with exact results and evaluate models on holdout data."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feewright.cli import get_all_queries
from feewright.functions.flags import is_billed
from feewright.models import (
    anomalies,
    confirmation,
    fees,
    forecast,
    segments,
    service_types,
)
from feewright.operators import sketches
from feewright.queries import estimates
from feewright.sources.tables import read_ledger
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_df, read_table_rows, make_visit

TRAINING_CUTOFF = dt.datetime(2023, 2, 1)


@pytest.fixture(scope="module")
def ledger(medium_data):
    return pd.DataFrame(read_table_rows(medium_data, "visit_ledger")).astype(
        {"fee": float, "performed_on": "datetime64[s]"}
    )


def overwrite_holdout_rows(ledger, column, value):
    """Set `column` to `value` in all rows entered on or after the training cutoff."""
    is_holdout = F.expr(f"entered_at >= TIMESTAMP_NTZ '{TRAINING_CUTOFF}'")
    return ledger.withColumn(
        column, F.when(is_holdout, F.lit(value)).otherwise(F.col(column))
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_participant_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    participant_ids = defaultdict(list)
    for row in read_table_rows(data_dir, "visit_ledger"):
        if None not in (row["study"], row["participant_id"], row["performed_on"]):
            for period in (
                f"{row['performed_on']:%Y-%m}",
                f"{row['performed_on']:%Y}",
                "all",
            ):
                participant_ids[row["study"], period].append(row["participant_id"])
    result = estimates.approx_participant_counts(spark, data_dir).collect()
    assert {(row.study, row.period): row.visit_count for row in result} == {
        key: len(ids) for key, ids in participant_ids.items()
    }
    assert all(
        row.participants
        == pytest.approx(len(set(participant_ids[row.study, row.period])), rel=0.05)
        for row in result
    )


def test_fee_quantiles_are_accurate_beyond_sketch_capacity(spark):
    row_count = 400_000
    min_fee = Decimal("9000000000000000.00")
    columns = [
        "'s' AS service_type",
        "DATE '2023-01-01' AS performed_on",
        f"{min_fee} + id * 0.01 AS fee",
    ]
    ledger = spark.range(row_count).selectExpr(*columns)
    (row,) = sketches.estimate_fee_quantiles(ledger).collect()
    assert (row.visit_count, row.min_fee, row.max_fee) == (
        row_count,
        min_fee,
        min_fee + Decimal(row_count - 1) / 100,
    )
    for name, rank in sketches.QUANTILES.items():
        assert float(row[name] - min_fee) * 100 / row_count == pytest.approx(
            rank, abs=0.002
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    payee_expr = "IF(id % 3 = 0, 'team', IF(id % 300 = 1, 'busy', IF(id % 1200 = 2, 'modest', string(id))))"
    ledger = spark.range(300_000).selectExpr(
        f"{payee_expr} AS payee", "'NAO' AS sent", "'SIM' AS confirmed"
    )
    heavy_hitters = sketches.find_heavy_hitter_payees(ledger).collect()
    assert {row.payee: row.estimated_rows for row in heavy_hitters} == pytest.approx(
        {"team": 100_000, "busy": 1_000}, abs=300
    )
    assert {row.total_rows for row in heavy_hitters} == {300_000}


def test_site_premiums_match_row_level_backfitting(spark, medium_data, ledger):
    visits = ledger[ledger.fee > 0].dropna(
        subset=["site", "study", "service_type", "performed_on"]
    )
    log_fee, site_effect = np.log(visits.fee), 0.0
    for _ in range(10):
        log_price = (
            (log_fee - site_effect)
            .groupby([visits.study, visits.service_type, visits.performed_on.dt.year])
            .transform("mean")
        )
        site_effect = (log_fee - log_price).groupby(visits.site).transform("mean")
    expected = [
        (site, len(effects), math.exp(effects.iloc[0]))
        for site, effects in site_effect.groupby(visits.site)
    ]
    assert_rows_equal(estimates.site_fee_premiums(spark, medium_data), expected)


def test_fee_estimates_outperform_median_baseline(spark, medium_data, ledger):
    result = (
        estimates.missing_fee_estimates(spark, medium_data).toPandas().astype(float)
    )
    assert sorted(result.row_id) == sorted(
        ledger[ledger.fee.isna() | (ledger.entered_at >= TRAINING_CUTOFF)].row_id
    )
    assert (result.estimated_fee > 0).all()
    holdout = result[result.fee > 0]
    median = ledger[
        (ledger.fee > 0) & (ledger.entered_at < TRAINING_CUTOFF)
    ].fee.median()
    error, baseline_error = (
        np.abs(np.log(prediction / holdout.fee)).mean()
        for prediction in (holdout.estimated_fee, median)
    )
    assert error < baseline_error / 4


def test_service_types_outperform_majority_class_baseline(spark, medium_data):
    result = estimates.missing_service_types(spark, medium_data).toPandas()
    assert result.suggested_type.notna().all() and result.confidence.between(0, 1).all()
    holdout = result.dropna()
    baseline_accuracy = holdout.service_type.value_counts(normalize=True).max()
    assert (
        holdout.suggested_type == holdout.service_type
    ).mean() > baseline_accuracy + 0.5


def test_confirmed_visits_score_higher(spark, medium_data):
    result = estimates.confirmation_scores(spark, medium_data).toPandas()
    assert result.score.between(0, 1).all()
    labelled = result.dropna().astype({"is_confirmed": bool})
    positive_ranks = labelled.score.rank()[labelled.is_confirmed]
    assert (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    ) > 0.7


@pytest.mark.parametrize(
    ("model", "column", "value", "outputs"),
    [
        (fees.estimate_fees, "fee", Decimal("9.99"), ["estimated_fee"]),
        (
            service_types.suggest_service_types,
            "service_type",
            "Outro",
            ["suggested_type", "confidence"],
        ),
        (confirmation.confirmation_scores, "confirmed", "NAO", ["score"]),
    ],
)
def test_models_handle_edge_cases_without_label_leakage(
    spark, awkward_data, model, column, value, outputs
):
    ledger = read_ledger(spark, awkward_data)
    predictions = (
        model(ledger, TRAINING_CUTOFF.date()).select("row_id", *outputs).collect()
    )
    assert predictions and all(None not in row.asDict().values() for row in predictions)
    assert_rows_equal(
        model(
            overwrite_holdout_rows(ledger, column, value), TRAINING_CUTOFF.date()
        ).select("row_id", *outputs),
        predictions,
    )


def test_service_type_falls_back_to_majority_class_without_known_features(spark):
    rows = [
        make_visit(n, service_type=label, entered_at=dt.datetime(2022, 1, 1))
        for n, label in enumerate("aab")
    ]
    rows.append({"row_id": 3})
    suggestions = service_types.suggest_service_types(
        create_df(spark, "visit_ledger", rows), TRAINING_CUTOFF.date()
    )
    assert_rows_equal(suggestions, [(3, None, "a", 2 / 3)])


def test_backtest_error_is_comparable_to_naive_forecast(spark, medium_data, ledger):
    result = estimates.study_cost_forecast(spark, medium_data).collect()
    paid = ledger[ledger.fee > 0]
    monthly_costs = Counter(
        paid.groupby([paid.study, paid.performed_on.dt.strftime("%Y-%m")])
        .fee.sum()
        .to_dict()
    )
    backtest = [row for row in result if row.origin_month == "2022-10"]
    assert {(row.study, row.target_month) for row in backtest} == {
        (study, target)
        for study, month in monthly_costs
        if month <= "2022-10"
        for target in ("2022-11", "2022-12", "2023-01")
    }
    assert all(
        float(row.actual) == pytest.approx(monthly_costs[row.study, row.target_month])
        for row in backtest
    )
    assert all(
        row.forecast >= 0 and (row.actual is None) == (row.origin_month == "2023-04")
        for row in result
    )
    error = sum(abs(row.forecast - float(row.actual)) for row in backtest)
    assert error <= 1.25 * sum(
        abs(monthly_costs[row.study, "2022-10"] - float(row.actual)) for row in backtest
    )


def test_forecast_adjusts_for_late_arriving_visits(spark):
    days = [dt.datetime(2023, 4, 30) - dt.timedelta(days=n) for n in range(700)]
    entries = [(day, day + dt.timedelta(days=lag)) for day in days for lag in (0, 25)]
    rows = [
        make_visit(n, performed_on=day.date(), entered_at=ts)
        for n, (day, ts) in enumerate(entries)
        if ts <= days[0]
    ]
    result = forecast.forecast_study_costs(
        create_df(spark, "visit_ledger", rows), dt.date(2023, 4, 1)
    ).collect()
    assert [row.forecast for row in result] == pytest.approx(
        [2 * 150 * 30.4] * 3, rel=0.05
    )


def test_segments_have_low_within_cluster_variance(spark, medium_data, ledger):
    result = (
        estimates.payee_segments(spark, medium_data)
        .toPandas()
        .set_index("payee")
        .sort_index()
    )
    confirmed = ledger[ledger.confirmed == "SIM"]
    counts = pd.crosstab(confirmed.payee, confirmed.service_type).loc[
        lambda table: table.sum(axis=1) >= 10
    ]
    assert result.visit_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.main_service.to_dict() == counts.idxmax(axis=1).to_dict()

    features = counts.div(counts.sum(axis=1), axis=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        distances[np.arange(len(features)), result.segment].sum()
        <= 0.6 * ((features - features.mean()) ** 2).sum().sum()
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95


def test_injected_anomalies_rank_highest_for_review(spark):
    rng, rows = random.Random(4), []
    for payee in [*anomalies.SIGNALS, *(f"usual {n}" for n in range(80))]:
        for n in range(60):
            day = dt.datetime(2022, 1, 1) + dt.timedelta(
                days=rng.randrange(4 if payee == "daily_load" else 360)
            )
            row = make_visit(
                len(rows),
                payee=payee,
                participant_id=f"P{n}",
                performed_on=day.date(),
                entered_at=day
                + dt.timedelta(
                    days=rng.randrange(200 if payee == "entry_delay" else 6)
                ),
                fee=rng.randrange(140, 400 if payee == "overpricing" else 160),
            )
            row["fee"] *= 1000 if (payee, n) == ("largest_markup", 0) else 1
            rows.append(
                {**rows[-1], "row_id": len(rows)}
                if payee == "repeats" and n % 4 == 1
                else row
            )
    top_ranked = anomalies.unusual_billing_scores(
        create_df(spark, "visit_ledger", rows)
    ).where("review_rank <= 5")
    assert_rows_equal(
        top_ranked.select("payee", "main_reason"),
        zip(anomalies.SIGNALS, anomalies.SIGNALS),
    )


def test_single_outlier_fee_flags_typical_payee_for_review(spark, medium_data):
    ledger = read_ledger(spark, medium_data)
    ranked = anomalies.unusual_billing_scores(ledger).orderBy("review_rank").collect()
    typical_payee = next(
        row.payee for row in ranked[len(ranked) // 2 :] if row.amount_due > 0
    )
    row_id = (
        ledger.where(
            is_billed() & (F.col("payee") == typical_payee) & (F.col("fee") > 0)
        )
        .first()
        .row_id
    )
    ledger_with_outlier = ledger.withColumn(
        "fee", F.expr(f"fee * IF(row_id = {row_id}, 1000, 1)")
    )
    rescored = (
        anomalies.unusual_billing_scores(ledger_with_outlier)
        .where(F.col("payee") == typical_payee)
        .first()
    )
    assert rescored.review_rank <= 0.05 * len(ranked)


def test_sole_payee_at_site_is_compared_with_other_sites(spark):
    rows = [
        make_visit(n, payee=f"usual {n % 20}", participant_id=f"P{n}")
        for n in range(200)
    ]
    rows += [
        make_visit(-n, payee="alone", site="Ilha", participant_id=f"P{n}", fee="600.00")
        for n in range(1, 11)
    ]
    top_ranked = (
        anomalies.unusual_billing_scores(create_df(spark, "visit_ledger", rows))
        .where("review_rank = 1")
        .first()
    )
    assert top_ranked.payee == "alone" and top_ranked.overpricing > 3


def test_rare_service_types_form_separate_segments(spark):
    common_visits = spark.range(1000 * 200).selectExpr(
        "'usual ' || id DIV 200 AS payee", "'s' || id % 200 AS service_type"
    )
    rare_visits = spark.range(20 * 10).selectExpr(
        "'rare ' || id DIV 10 AS payee", "'r' || id DIV 40 AS service_type"
    )
    result = segments.payee_segments(
        common_visits.union(rare_visits).withColumn("confirmed", F.lit("SIM"))
    )
    assert sorted(
        row["count"] for row in result.groupBy("segment").count().collect()
    ) == [4, 4, 4, 4, 4, 1000]


def test_confidence_accounts_for_rare_classes(spark):
    labels = ["usual"] * 200 + [f"rare {n}" for n in range(3)]
    rows = [
        make_visit(n, service_type=label, entered_at=dt.datetime(2022, 1, 1))
        for n, label in enumerate(labels)
    ]
    rows.append({"row_id": -1, "payee": "Ana Souza"})
    (row,) = service_types.suggest_service_types(
        create_df(spark, "visit_ledger", rows), TRAINING_CUTOFF.date()
    ).collect()
    assert (row.suggested_type, row.confidence) == (
        "usual",
        pytest.approx(200 / 203, abs=1e-3),
    )


def test_forecast_adjusts_for_entry_lag_over_one_year(spark):
    days = [dt.datetime(2023, 4, 30) - dt.timedelta(days=n) for n in range(4000)]
    entries = [
        (day, day + dt.timedelta(days=lag))
        for day in days
        for lag in (0, 400, 400, 400)
    ]
    rows = [
        make_visit(n, performed_on=day.date(), entered_at=ts)
        for n, (day, ts) in enumerate(entries)
        if ts <= days[0]
    ]
    result = forecast.forecast_study_costs(
        create_df(spark, "visit_ledger", rows), dt.date(2023, 4, 1)
    ).collect()
    assert [row.forecast for row in result] == pytest.approx(
        [4 * 150 * 30.4] * 3, rel=0.12
    )


def test_heavy_hitter_sketch_is_sized_from_min_share(spark):
    ledger = spark.range(12_000).selectExpr(
        "string(id) AS payee", "'NAO' AS sent", "'SIM' AS confirmed"
    )
    assert (
        sketches.find_heavy_hitter_payees(ledger, min_share=0.00008).count() == 12_000
    )
    with pytest.raises(ValueError, match="a sketch can find shares"):
        sketches.find_heavy_hitter_payees(ledger, min_share=1e-7)


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if hasattr(estimates, name)]
)
def test_empty_ledger_returns_empty_result(spark, empty_data, name):
    assert get_all_queries()[name](spark, empty_data).collect() == []


def test_identical_service_mixes_share_segment_with_few_payees(spark):
    services = {"a": "xy", "b": "yx" * 2, "c": "z"}
    rows = [
        make_visit(0, payee=payee, service_type=service)
        for payee in services
        for service in services[payee] * 10
    ]
    segment_by_payee = {
        row.payee: row.segment
        for row in segments.payee_segments(
            create_df(spark, "visit_ledger", rows)
        ).collect()
    }
    assert segment_by_payee["a"] == segment_by_payee["b"] != segment_by_payee["c"]

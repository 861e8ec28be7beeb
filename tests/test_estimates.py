"""Test sketches against exact counts, and models against brute force and held-out months."""

import math
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from parcelmill import PARCEL, Run, Settings
from parcelmill.functions.weights import WeightClasses
from parcelmill.plans.accounts import dormancy, forecast, volume_index
from parcelmill.plans.accounts import queries as accounts
from parcelmill.plans.weights import queries as weights
from parcelmill.plans.weights import segments, sketches
from parcelmill.sources.tables import Sources
from tests.comparing import run_sql
from tests.helpers import rows

REFERENCE_DATE = date(2024, 5, 1)


@pytest.fixture(params=["small", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def perturb_volumes_after(volumes, cutoff_month):
    """Alter the counts after the cutoff month, leave other rows unchanged, and repartition."""
    is_after_cutoff = col("jahr").cast("long") * 100 + col("monat") > cutoff_month
    count = when(is_after_cutoff, col("num_sendung") % 2 * 1000).otherwise(
        col("num_sendung")
    )
    return volumes.withColumn("num_sendung", count).repartition(5)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        """
        SELECT verf, h, count(*), count(DISTINCT sendungs_code), count(DISTINCT auftraggeber_ekp)
        FROM parcel_scans, (VALUES (1), (3), (6), (9), (12)) horizons(h)
        WHERE gewicht > 0 AND verf IN ('01', '62')
            AND date_diff('month', ereignis_datum, DATE '2024-05-01') BETWEEN 1 AND h
        GROUP BY ALL ORDER BY ALL
        """,
        folder,
    ).to_pandas()
    estimates = rows(weights.approx_distinct_parcels(spark, folder))
    for estimated, expected in zip(
        estimates, exact.itertuples(index=False), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_weights_within_rank_error(spark, folder):
    exact = run_sql(
        """
        SELECT auftraggeber_ekp AS customer, list(gewicht::DOUBLE ORDER BY gewicht) AS weights
        FROM parcel_scans
        WHERE gewicht > 0 AND ereignis_datum BETWEEN '2023-06-01' AND '2024-06-30'
            AND auftraggeber_ekp BETWEEN 5000000000 AND 7000000000
        GROUP BY 1 ORDER BY 1
        """,
        folder,
    ).to_pylist()
    estimates = rows(weights.approx_weight_quantiles(spark, folder))
    for (customer, count, *quantiles), expected in zip(estimates, exact, strict=True):
        assert (customer, count) == (expected["customer"], len(expected["weights"]))
        for probability, weight in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert weight in expected["weights"][max(min_rank - 1, 0) : max_rank + 1]


def test_finds_heavy_hitters_with_more_customers_than_counters(spark):
    bucket = col("id") % 1000
    customer = (
        when(bucket < 300, -1)
        .when(bucket < 310, -2)
        .when(bucket < 317, -3)
        .otherwise(col("id"))
    )
    scans = spark.range(300_000, numPartitions=7).select(
        lit(REFERENCE_DATE).alias("ereignis_datum"),
        when(bucket != 999, customer).alias("auftraggeber_ekp"),
    )
    assert rows(sketches.find_heavy_hitters(scans)) == [
        (202405, -2, pytest.approx(3000, abs=599), 299_700),
        (202405, -1, pytest.approx(90_000, abs=599), 299_700),
    ]


def test_heavy_shippers_match_exact_counts(spark, folder):
    exact = run_sql(
        """
        SELECT strftime(ereignis_datum, '%Y%m')::INT AS monat, auftraggeber_ekp AS customer,
            count(*) AS scans, (sum(count(*)) OVER (PARTITION BY monat))::BIGINT AS total
        FROM parcel_scans WHERE monat IS NOT NULL AND customer IS NOT NULL GROUP BY 1, 2
        """,
        folder,
    ).to_pandas()
    joined = exact.merge(
        weights.approx_heavy_shippers(spark, folder).toPandas(), how="right"
    )
    assert (joined.scans >= 0.01 * joined.total).sum() == (
        exact.scans >= 0.01 * exact.total
    ).sum()
    assert (joined.scans >= 0.008 * joined.total).all() and (
        joined.month_scans == joined.total
    ).all()
    assert ((joined.scans_est - joined.scans).abs() <= 0.002 * joined.total).all()


def test_volume_index_matches_iterative_proportional_fitting(spark, folder):
    raw_volumes = pd.read_parquet(Path(folder) / "monthly_volume.parquet")
    volumes = raw_volumes.drop(columns="vol_ber").dropna()
    volumes["month"] = volumes.jahr * 100 + volumes.monat
    parcels = volumes.query("num_sendung > 0 and auftraggeber_verfahren == '01'")
    in_window = parcels.query("202205 <= month <= 202404 and 1 <= monat <= 12")
    account_key = ["auftraggeber_ekp", "auftraggeber_teilnahme"]
    counts = in_window.pivot_table("num_sendung", account_key, "month", "sum")
    observed = counts.ffill(axis=1).notna() & counts.bfill(axis=1).notna()
    mask = observed.values.astype(float)
    account_totals = counts.sum(axis=1).values
    month_totals = counts.sum().values
    factors = np.ones(len(month_totals))
    previous_factors = 0
    while not np.allclose(factors, previous_factors, rtol=1e-11, atol=0):
        previous_factors = factors
        for _ in range(1000):
            factors = month_totals / (account_totals / (mask @ factors) @ mask)
    expected = np.c_[
        counts.columns, observed.sum(), counts.sum(), factors / factors.mean()
    ]
    index = rows(accounts.like_for_like_index(spark, folder))
    np.testing.assert_allclose(index, expected, rtol=1e-8)


def test_volume_index_links_periods_through_single_low_volume_account(frame):
    counts = {
        "early": {1: 10**8, 2: 10**8},
        "link": {2: 1, 3: 3},
        "late": {3: 10**7, 4: 10**7},
    }
    volumes = frame(
        "monthly_volume",
        *[
            (name, "01", "01", 2024, m, None, n)
            for name in counts
            for m, n in counts[name].items()
        ],
    )
    index = rows(volume_index.like_for_like_index(volumes, PARCEL, REFERENCE_DATE))
    assert [row[3] for row in index] == pytest.approx([0.5, 0.5, 1.5, 1.5], rel=1e-5)


@pytest.mark.parametrize("model", ["forecast", "dormancy"])
def test_training_includes_oldest_months(spark, small, model):
    def fit(volumes):
        if model == "forecast":
            return rows(forecast.volume_forecast(volumes, REFERENCE_DATE))
        return dormancy.fit_dormancy_model(
            dormancy.build_account_snapshots(volumes, 202401)
        )

    volumes = Sources(spark, small)["monthly_volume"]
    backdated_volumes = volumes.where("jahr = 2022").withColumn("jahr", lit(2015))
    assert fit(volumes.union(backdated_volumes)) != fit(volumes)


def test_forecast_beats_yearly_mean_baseline_without_leakage(spark, folder):
    result = accounts.volume_forecast(spark, folder)
    pdf = result.toPandas()
    assert (pdf.forecast - pdf.actual).abs().sum() < (
        pdf.baseline - pdf.actual
    ).abs().sum()
    volumes = perturb_volumes_after(Sources(spark, folder)["monthly_volume"], 202404)
    perturbed_result = forecast.volume_forecast(volumes, REFERENCE_DATE)
    assert rows(perturbed_result.drop("actual")) == rows(result.drop("actual"))


def test_every_account_active_in_last_year_gets_valid_forecast(spark, folder):
    exact = run_sql(
        """
        SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr, ahead,
            coalesce(sum(num_sendung) FILTER (jahr * 100 + monat = ahead), 0)::BIGINT,
            sum(num_sendung) FILTER (jahr * 100 + monat BETWEEN 202305 AND 202404) / 12 AS baseline
        FROM monthly_volume, (VALUES (202405), (202406)) months(ahead)
        WHERE abrnr IS NOT NULL AND num_sendung > 0
            AND jahr IN (2023, 2024) AND monat BETWEEN 1 AND 12
        GROUP BY 1, 2 HAVING baseline > 0 ORDER BY 1, 2
        """,
        folder,
    ).to_pylist()
    result = rows(accounts.volume_forecast(spark, folder))
    assert [row[:4] for row in result] == [tuple(row.values()) for row in exact]
    assert all(0 <= row[4] < math.inf for row in result)


def test_forecast_captures_seasonality_and_handles_outliers_and_churn(frame):
    months = [(year, month) for year in (2022, 2023, 2024) for month in range(1, 13)][
        :28
    ]
    volumes = frame(
        "monthly_volume",
        *[("stays", "", "", *ym, None, 300 if ym[1] == 5 else 100) for ym in months],
        *[("left", "", "", *ym, None, 30 if ym[1] == 5 else 10) for ym in months[:-3]],
        ("stays", "", "", 2024, 3, None, 10**9),
    )
    expected = [0, 0, 300, 100]
    forecasts = [
        row[4] for row in rows(forecast.volume_forecast(volumes, REFERENCE_DATE))
    ]
    assert forecasts == pytest.approx(expected)


def test_dormancy_model_meets_auc_threshold_without_leakage(spark, small, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    scores = accounts.dormancy_risk(spark, small, settings)
    pdf = scores.toPandas()
    pairwise_diffs = (
        pdf.risk[pdf.went_dormant].values[:, None] - pdf.risk[~pdf.went_dormant].values
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.8

    volumes = perturb_volumes_after(Sources(spark, small)["monthly_volume"], 202401)
    snapshots = dormancy.build_account_snapshots(volumes, 202401)
    model_df = Run(spark, small, settings).store.read("dormancy_model")
    stored_model = dormancy.DormancyModel.from_table(model_df)
    assert dormancy.fit_dormancy_model(snapshots) == stored_model
    rescored = dormancy.score_accounts(snapshots, stored_model, 202401)
    assert rows(rescored) == rows(scores.drop("went_dormant"))


def test_every_recently_active_account_gets_risk_score_and_label(spark, folder):
    exact = run_sql(
        """
        SELECT auftraggeber_ekp || auftraggeber_verfahren || auftraggeber_teilnahme AS abrnr,
            (sum(num_sendung) FILTER (jahr * 100 + monat BETWEEN 202311 AND 202401))::BIGINT
                AS recent,
            NOT bool_or(jahr * 100 + monat BETWEEN 202402 AND 202404)
        FROM monthly_volume
        WHERE abrnr IS NOT NULL AND num_sendung > 0
            AND jahr IN (2023, 2024) AND monat BETWEEN 1 AND 12
        GROUP BY 1 HAVING recent > 0 ORDER BY 1
        """,
        folder,
    ).to_pylist()
    result = rows(accounts.dormancy_risk(spark, folder))
    assert [row[:3] for row in result] == [tuple(row.values()) for row in exact]
    assert all(0 <= row[3] <= 1 for row in result)


def test_declining_volume_increases_dormancy_risk(frame):
    def make_account_rows(name, counts):
        return [
            (name, "", "", 2022 + n // 12, n % 12 + 1, None, c)
            for n, c in enumerate(counts)
        ]

    history = [
        make_account_rows(f"left {n}", [80] * n + [40, 20, 10]) for n in range(9, 20)
    ]
    history += [make_account_rows(f"steady {n}", [80] * 25) for n in range(10)]
    history += [
        make_account_rows("fading", [80] * 22 + [40, 20, 10]),
        make_account_rows("odd", [0, -5, None] * 8),
    ]
    volumes = frame(
        "monthly_volume", *(row for account_rows in history for row in account_rows)
    )
    snapshots = dormancy.build_account_snapshots(volumes, 202401)
    scores = dormancy.score_accounts(
        snapshots, dormancy.fit_dormancy_model(snapshots), 202401
    )
    risks = dict(rows(scores, "abrnr", "risk"))
    assert len(risks) == 11 and risks["steady 0"] < 0.1 < 0.5 < risks["fading"]


def test_risk_defaults_to_one_half_without_training_examples(frame):
    one_month = frame("monthly_volume", ("a", "", "", 2024, 1, 1, 7))
    snapshots = dormancy.build_account_snapshots(one_month, 202401)
    model = dormancy.fit_dormancy_model(snapshots)
    assert rows(dormancy.score_accounts(snapshots, model, 202401)) == [("a", 7, 0.5)]


def test_segments_are_compact_deterministic_and_stored(spark, small, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    classes = WeightClasses()
    result = weights.weight_profile_segments(spark, small, settings)
    customers = result.toPandas()
    points = customers[classes.share_columns].values
    centroids = customers.groupby("segment")[classes.share_columns].mean()
    distances = np.linalg.norm(points[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4] and customers.scans.min() >= 20
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    np.testing.assert_allclose(
        customers.distance, distances[customers.index, customers.segment]
    )
    assert (customers.distance**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 3

    stored_df = Run(spark, small, settings).store.read("weight_segments")
    assert (
        dict(rows(stored_df, "segment", "customers"))
        == customers.segment.value_counts().to_dict()
    )
    reassigned_df = segments.assign_segments(
        result.drop("segment").repartition(3), classes
    )
    assert rows(reassigned_df, "customer", "segment") == rows(
        result, "customer", "segment"
    )


def test_every_customer_with_enough_scans_gets_a_segment(spark, folder):
    exact = run_sql(
        """
        SELECT auftraggeber_ekp, count(*) AS scans,
            count(*) FILTER (gewicht <= 1) / scans, count(*) FILTER (gewicht > 20) / scans
        FROM parcel_scans
        WHERE gewicht > 0 AND verf = '01' AND ereignis_datum BETWEEN '2023-06-01' AND '2024-06-30'
            AND auftraggeber_ekp BETWEEN 5000000000 AND 7000000000
        GROUP BY 1 HAVING scans >= 20 ORDER BY 1
        """,
        folder,
    ).to_pylist()
    result = weights.weight_profile_segments(spark, folder).dropna()
    columns = ["customer", "scans", "anteil_gewicht_bis01kg", "anteil_gewicht_ue20kg"]
    assert rows(result, *columns) == [tuple(row.values()) for row in exact]


def test_handles_fewer_distinct_profiles_than_segments(frame):
    schema = (
        "customer long, anteil_gewicht_bis01kg double, anteil_gewicht_ue01kg double"
    )
    profiles = frame(schema, (1, 0.0, 1.0), (2, 1.0, 0.0), (3, 1.0, 0.0))
    assigned_df = segments.assign_segments(profiles, WeightClasses((1,)))
    assert rows(assigned_df, "customer", "segment") == [(1, 1), (2, 0), (3, 0)]

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_input_df,
    raw_user,
    parse_utc,
)
from userlake.defaults import FORECAST_START, TRAINING_CUTOFF
from userlake.duckdb_sql import load_sql
from userlake.models.forecast import forecast_signups
from userlake.models.imputation import SALARY_MODEL_ERRORS, impute_salaries
from userlake.models.segments import segment_cities
from userlake.models.synthesis import fit_distributions, synthesize_users
from userlake.registry import QUERIES
from userlake.sources.tables import read_table


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def min_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(1), []
    for _ in range(60):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_city_segments_are_near_optimal_and_deterministic(spark, any_dir):
    result = QUERIES["city_segments"](spark, any_dir)
    expected_stats = (
        connect_duckdb(any_dir)
        .sql(load_sql("city_stats"))
        .filter("salario_medio IS NOT NULL")
    )
    assert_same_rows(result.select(expected_stats.columns), expected_stats)
    assert_same_rows(
        segment_cities(read_table(spark, any_dir, "raw_users").repartition(3)), result
    )

    cities = result.toPandas()
    points = np.column_stack([np.log1p(cities.total_usuarios), cities.salario_medio])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cities.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = squared_distances(points, centroids)
    assert (np.diff(centroids[:, 1]) >= 0).all()
    assert (sq_distances.argmin(axis=1) == cities.segment).mean() >= 0.95
    assert sq_distances[
        np.arange(len(cities)), cities.segment
    ].sum() <= 1.05 * min_kmeans_cost(points, 5)


def test_cities_with_extreme_salaries_get_distinct_segments(spark):
    salaries = [-1.7e308, 1.0, 1e307, 1e308, 1.7e308]
    users = create_input_df(
        spark,
        "raw_users",
        [raw_user(i, cidade=str(i), salario=x) for i, x in enumerate(salaries)] * 2,
    )
    assert [row.segment for row in sorted(segment_cities(users).collect())] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_salary_model_outperforms_city_mean_baseline_on_test_set(spark, data_dir, lake):
    result = impute_salaries(
        read_table(spark, data_dir, "raw_users"), lake, TRAINING_CUTOFF
    ).toPandas()
    records = result.merge(
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT record_id, cidade FROM raw_users")
        .df()
    )
    records["log"] = np.log(records.salario)
    train = records[records.role == "train"]
    test = records[records.role == "test"]
    baseline = test.cidade.map(train.groupby("cidade").log.mean()).fillna(
        train.log.mean()
    )
    rmses = [
        math.sqrt(((predicted - test.log) ** 2).mean())
        for predicted in (np.log(test.salario_previsto), baseline)
    ]
    assert rmses[0] < 0.95 * rmses[1]
    assert list(lake.read(SALARY_MODEL_ERRORS).first()) == pytest.approx(
        [len(test), *rmses]
    )


def test_imputation_predicts_every_record_without_test_set_leakage(
    spark, any_dir, lake
):
    result = QUERIES["salary_imputation"](spark, any_dir)
    expected_splits = connect_duckdb(any_dir).sql(f"""
        SELECT DISTINCT record_id,
               CASE WHEN usable IS NULL THEN 'missing'
                    WHEN fetched_at < '2024-12-01' THEN 'train' ELSE 'test' END AS role,
               usable AS salario
        FROM (SELECT *, if(isfinite(salario) AND salario > 0, salario, NULL) AS usable FROM ({load_sql("raw_rows")}))
    """)
    assert_same_rows(result.select(expected_splits.columns), expected_splits)
    assert all(0 < row.salario_previsto < math.inf for row in result.collect())

    scale_factor = F.when(F.col("fetched_at") < TRAINING_CUTOFF, 1).otherwise(9)
    perturbed_df = read_table(spark, any_dir, "raw_users").withColumn(
        "salario", F.col("salario") * scale_factor
    )
    assert_same_rows(
        impute_salaries(perturbed_df, lake, TRAINING_CUTOFF).drop("salario"),
        result.drop("salario"),
    )


def test_unseen_cities_do_not_inherit_other_city_effects(spark, lake):
    id_col = F.col("id")
    constant_cols = {
        name: F.lit(value) for name, value in raw_user(0).items() if name != "id"
    }
    salary = F.when(
        id_col < 20_000, 1000.0 + F.floor(id_col / 2) % 50 * 100 + id_col % 2
    )
    overrides = {
        "record_id": id_col,
        "cidade": F.floor(id_col / 2).cast("string"),
        "salario": salary,
    }
    predictions = impute_salaries(
        spark.range(40_000).withColumns(constant_cols | overrides),
        lake,
        TRAINING_CUTOFF,
    )
    assert (
        predictions.where("role = 'missing'")
        .select("salario_previsto")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize(
    ("n_training", "prediction"), [(0, None), (1, pytest.approx(4000.0))]
)
def test_imputation_handles_zero_or_one_training_record(
    spark, lake, n_training, prediction
):
    records = [
        raw_user(9, cidade=None, email=None, fetched_at=parse_utc("2024-12-01")),
        *map(raw_user, range(n_training)),
    ]
    result = impute_salaries(
        create_input_df(spark, "raw_users", records), lake, TRAINING_CUTOFF
    ).collect()
    assert [row.salario_previsto for row in result] == [prediction] * len(records)


def assert_forecast_accurate(forecast, signups):
    """Assert that the forecast is complete and its squared error is at most 10% above the best baseline's.

    ``signups`` has one row per user, with ``estado`` and ``day`` (the offset in days from the forecast start).
    """
    states = sorted(set(signups.estado[signups.day < 0]))
    counts = pd.crosstab(signups.estado, signups.day).reindex(
        index=states, columns=range(-28, 28), fill_value=0
    )
    history, actual = np.hsplit(counts.to_numpy(), 2)
    rows = forecast.orderBy("estado", "signup_date").toPandas()
    forecast_dates = [FORECAST_START + timedelta(days=day) for day in range(28)]
    assert list(zip(rows.estado, rows.signup_date)) == [
        (state, day) for state in states for day in forecast_dates
    ]
    assert rows.n_actual.tolist() == actual.ravel().tolist()
    assert np.isfinite(rows.n_forecast).all() and (rows.n_forecast >= 0).all()

    baselines = history.mean(axis=1, keepdims=True), np.tile(
        history.reshape(-1, 4, 7).mean(axis=1), 4
    )
    squared_error = ((rows.n_forecast - rows.n_actual) ** 2).sum()
    assert squared_error <= 1.1 * min(
        ((baseline - actual) ** 2).sum() for baseline in baselines
    )


def test_forecast_is_competitive_with_recent_mean_baselines(spark, any_dir):
    signups = connect_duckdb(any_dir).sql(f"""
        SELECT coalesce(estado, '') AS estado, CAST(data_cadastro AS DATE) - DATE '2024-12-04' AS day
        FROM ({load_sql("stream_latest_users")})
        WHERE data_cadastro IS NOT NULL
    """)
    assert_forecast_accurate(QUERIES["signup_forecast"](spark, any_dir), signups.df())


DAILY_RATES = {
    "flat": lambda state, day: 5,
    "growing": lambda state, day: 20 + day / 5,
    "own rhythm per state": lambda state, day: 30 if day % 7 == state % 7 else 2,
    "new level": lambda state, day: 20 if day >= -40 else 2,
    "new rhythm": lambda state, day: 30 if day % 7 == (day >= -35) else 5,
    "one state takes off": lambda state, day: 60 if state == 0 and day >= -30 else 5,
    "one campaign day": lambda state, day: 500 if day == -10 else 5,
}


@pytest.mark.parametrize("shape", DAILY_RATES)
def test_forecast_is_accurate_across_signup_patterns(spark, shape):
    rng = np.random.default_rng(0)
    daily_counts = [
        (state, day, rng.poisson(DAILY_RATES[shape](state, day)))
        for state in range(12)
        for day in range(-90, 28)
    ]
    users = [
        ("S" + "ABCDEFGHIJKL"[state], day)
        for state, day, n in daily_counts
        for _ in range(n)
    ]
    signups = pd.DataFrame(users, columns=["estado", "day"])
    records = [
        raw_user(
            user_id,
            cidade=f"X/{state}",
            data_cadastro=str(FORECAST_START + timedelta(days=day)),
        )
        for user_id, state, day in signups.itertuples()
    ]
    assert_forecast_accurate(
        forecast_signups(create_input_df(spark, "raw_users", records), FORECAST_START),
        signups,
    )


def test_future_signups_do_not_leak_into_forecast(spark):
    records = [
        raw_user(i, data_cadastro=str(date(2024, 10, 1) + timedelta(days=i * i % 90)))
        for i in range(300)
    ]
    history = [
        record for record in records if record["data_cadastro"] < str(FORECAST_START)
    ]
    with_future_df = forecast_signups(
        create_input_df(spark, "raw_users", records), FORECAST_START
    )
    history_only_df = forecast_signups(
        create_input_df(spark, "raw_users", history), FORECAST_START
    )
    assert_same_rows(with_future_df.drop("n_actual"), history_only_df.drop("n_actual"))


def test_old_signups_affect_forecast_with_decaying_weight(spark):
    def forecast_first_state(extra_signup_age):
        signup_ages = [
            ("AA", age) for age in [*range(1, 29), *[extra_signup_age] * 3]
        ] + [("BB", age) for age in range(1, 29)]
        signups = [
            (f"X/{state}", str(FORECAST_START - timedelta(days=age)))
            for state, age in signup_ages
        ]
        records = [
            raw_user(user_id, cidade=city, data_cadastro=day)
            for user_id, (city, day) in enumerate(signups)
        ]
        return (
            forecast_signups(
                create_input_df(spark, "raw_users", records), FORECAST_START
            )
            .sort("estado")
            .first()
            .n_forecast
        )

    assert (
        forecast_first_state(200)
        > forecast_first_state(900)
        > forecast_first_state(20_000)
        == pytest.approx(1)
    )


def assert_similar_distributions(synthetic, source):
    pooled_values = np.concatenate([synthetic, source])
    ecdfs = [
        np.searchsorted(np.sort(values), pooled_values, "right") / len(values)
        for values in (synthetic, source)
    ]
    assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.03 + 3 / math.sqrt(len(source))


def test_synthetic_users_follow_source_distributions(spark, any_dir):
    valid_filter = "cidade IS NOT NULL AND isfinite(salario) AND salario > 0"
    source = (
        connect_duckdb(any_dir)
        .sql(
            f"SELECT DISTINCT record_id, cidade, salario FROM raw_users WHERE {valid_filter}"
        )
        .df()
    )
    users = QUERIES["fitted_user_synthesis"](spark, any_dir).toPandas()
    assert sorted(users.synthetic_no) == list(range(1, len(source) + 1))
    assert (
        users.cidade.value_counts().to_dict() == source.cidade.value_counts().to_dict()
    )
    assert (users.salario > 0).all() and users.salario.equals(users.salario.round(2))
    assert not users.salario.isin(source.salario).all()
    assert_similar_distributions(users.salario, source.salario)
    for city, salaries in source.groupby("cidade").salario:
        if len(salaries) >= 100:
            assert_similar_distributions(users.salario[users.cidade == city], salaries)


def test_synthetic_salaries_differ_from_source_and_are_deterministic_per_seed(spark):
    salaries = np.random.default_rng(0).lognormal(8, 0.5, 400).round(2).tolist()
    rows = [
        raw_user(i, cidade="Large" if i % 2 else f"Tiny {i}", salario=salary)
        for i, salary in enumerate(salaries)
    ]
    records = create_input_df(spark, "raw_users", rows)
    distributions = fit_distributions(records)
    users = synthesize_users(distributions)
    assert users.where(F.col("salario").isin(salaries)).count() < 10
    assert_same_rows(synthesize_users(fit_distributions(records.repartition(5))), users)
    assert synthesize_users(distributions, seed=1).intersect(users).count() < 3


def test_small_cities_partially_preserve_salary_level_without_copying_values(spark):
    salaries = np.random.default_rng(0).uniform(1000, 2000, 3000).round(2) * np.repeat(
        [1, 10], 1500
    )
    rows = [
        raw_user(i, cidade=f"{'rich' if x > 2000 else 'poor'} {i // 5}", salario=x)
        for i, x in enumerate(salaries)
    ]
    users = synthesize_users(
        fit_distributions(create_input_df(spark, "raw_users", rows))
    ).toPandas()
    assert_similar_distributions(users.salario, salaries)
    assert (
        users.cidade.str.startswith("rich") == (users.salario > 5000)
    ).mean() == pytest.approx(0.75, abs=0.03)
    assert users.salario.isin(salaries).mean() < 0.03

import pytest

from larder.operators import features
from larder.plans import features as jobs
from larder.plans import sql
from tests.oracle import assert_same, duck

JOBS = {
    "calendar_features": jobs.calendar_features_job,
    "cyclical_features": jobs.cyclical_features_job,
    "price_features": jobs.price_features_job,
    "demand_lags": jobs.demand_lags_job,
    "demand_moving_averages": jobs.demand_moving_averages_job,
    "center_encoding": jobs.center_encoding_job,
    "feature_matrix": jobs.feature_matrix_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, tables), duck(tables), sql.load(name))


def _series(spark, demands):
    rows = [(1, 1, i + 1, 10, 100, 120.0, 100.0, 0, 0, None, None if d is None else float(d)) for i, d in enumerate(demands)]
    schema = ("file_id long, user_id long, week long, center_id long, meal_id long, checkout_price double, "
              "base_price double, emailer_for_promotion int, homepage_featured int, date date, demand double")
    return spark.createDataFrame(rows, schema)


def test_moving_average_example(spark):
    df = features.demand_moving_averages(_series(spark, [10, 20, None, 40, 50, 60, 70, 80]))
    got = [r.demand_ma_3 for r in df.orderBy("week").collect()]
    assert got[:5] == pytest.approx([330 / 7] * 5)
    assert got[5:] == pytest.approx([50.0, 60.0, 70.0])


def test_feature_sample(spark):
    rows = [(1, 1, 1, 1, 100, 100.0, 120.0, 0, 0, None, 150.0),
            (1, 1, 2, 1, 101, 110.0, 120.0, 0, 0, None, 160.0),
            (1, 1, 3, 2, 100, 105.0, 115.0, 0, 0, None, 155.0)]
    schema = ("file_id long, user_id long, week long, center_id long, meal_id long, checkout_price double, "
              "base_price double, emailer_for_promotion int, homepage_featured int, date date, demand double")
    df = spark.createDataFrame(rows, schema)
    # Empty series keys treat the whole input as one series ordered by week.
    out = features.demand_windows(df, keys=()).orderBy("week").collect()
    assert [r.demand_lag_1 for r in out] == [155.0, 150.0, 160.0]
    assert [r.demand_lag_2 for r in out] == [155.0, 155.0, 150.0]
    assert all(r.demand_ma_3 == 155.0 and r.demand_lag_7 == 155.0 for r in out)
    priced = features.price_features(df).orderBy("week").collect()
    assert [r.price_diff for r in priced] == [-20.0, -10.0, -10.0]
    assert [round(r.discount_percent, 4) for r in priced] == [-16.6667, -8.3333, -8.6957]
    codes = [r.center_encoded for r in features.center_encoding(df).orderBy("week").collect()]
    assert codes == [0, 0, 1]


def test_zero_base_price_gives_null_discount(spark):
    df = _series(spark, [1.0]).withColumn("base_price", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(0.0))
    assert features.price_features(df).first().discount_percent is None


def test_center_codes_have_no_gaps(spark):
    df = spark.createDataFrame([(c,) for c in [109, 11, 5, None, 11, 2000, 7]], "center_id long")
    coded = features.center_encoding(df).collect()
    got = {r.center_id: r.center_encoded for r in coded}
    assert got == {5: 0, 7: 1, 11: 2, 109: 3, 2000: 4, None: -1}

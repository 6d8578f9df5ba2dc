"""The native fold equals a plain statement of the daily rule across dates, levels and horizons."""

import datetime as dt

from larder.operators import items

# The daily rule, written out directly for the comparison.
DAY = [0.85, 0.90, 0.95, 0.95, 1.0, 1.15, 1.20]
SEASON = [1.0, 1.0, 1.1, 1.2, 1.1, 1.0, 1.0, 1.0, 1.0, 1.1, 1.2, 1.3]


def rule(level, meal_id, as_of, horizon):
    out = []
    for i in range(1, horizon + 1):
        d = as_of + dt.timedelta(days=i)
        weekend = 1.3 if d.weekday() >= 5 else 1.0
        variation = 0.92 + ((meal_id * (i + 1)) % 17) / 100
        p = int(level * weekend * DAY[d.weekday()] * SEASON[d.month - 1] * variation)
        p = max(20, min(500, p))
        m = int(p * 0.15)
        out.append((d, p, max(0, p - m), p + m, d.isocalendar().week))
        level = level * 0.7 + p * 0.3
    return out


def test_fold_matches_rule(spark):
    levels = [50.0, 60.0, 123.4, 250.0, 300.0, 17.0 * 5 / 3]
    meals = [1, 17, 1885, 2539, 999983]
    rows = [(m * 1000 + j, float(lv)) for m in meals for j, lv in enumerate(levels)]
    df = spark.createDataFrame(rows, "meal_id long, level double")
    for as_of in (dt.date(2024, 1, 7), dt.date(2026, 12, 25), dt.date(2025, 2, 27), dt.date(2024, 11, 28)):
        for horizon in (1, 7, 30):
            got = {}
            for r in items.forecast_from_levels(df, as_of, horizon).collect():
                got.setdefault(r.meal_id, []).append((r.date, r.predicted_demand, r.confidence_lower, r.confidence_upper, r.week))
            for meal_id, level in rows:
                assert sorted(got[meal_id]) == rule(level, meal_id, as_of, horizon), (meal_id, as_of, horizon)

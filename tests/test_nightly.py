"""The nightly job: the same tables as its parts run one by one, also after a stop at any step."""

import os

import pytest
from pyspark.sql import functions as F

from larder.plans import  nightly
from larder.sources.tables import table_path

# Columns that depend on when a job ran or on the order in which rows were written.
OWN = {"id", "created_at", "processed_at", "parameters_used", "entity_id", "details"}


def _contents(table):
    """Rows without new ids and times, with the number of times each occurs."""
    kept = [c for c in table.columns if c not in OWN]
    return {tuple(r) for r in table.groupBy(*kept).count().collect()}


def _refreshed(spark, store):
    return {name: _contents(nightly.refreshed_table(spark, store, name)) for name in nightly.REFRESHED}


@pytest.fixture(scope="module")
def unbroken(spark, sf_mid, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("night") / "store")
    return store, {r.user_id: r for r in nightly.nightly_refresh_job(spark, sf_mid, store_dir=store).collect()}


def test_ids_stay_unique_and_series_do_not_retire_each_other(spark, unbroken):
    for name in nightly.REFRESHED:
        table = nightly.refreshed_table(spark, unbroken[0], name)
        assert table.count() == table.select("id").distinct().count()
    made = nightly.refreshed_table(spark, unbroken[0], "forecasts").where("target_type LIKE 'center %'")
    assert made.count() == made.select("input_file_id", "target_type", "forecast_date").distinct().count() > 0


def test_a_night_stopped_at_every_step_ends_like_an_unbroken_one(spark, sf_mid, tmp_path, unbroken, monkeypatch):
    store, step, stops = str(tmp_path / "store"), nightly._step, []

    def stops_once(spark, store_dir, name, work):
        """Stops after the work of each step is written but before the step counts as finished."""
        def interrupted(path):
            work(path)
            if name not in stops:
                stops.append(name)
                raise KeyboardInterrupt
        return step(spark, store_dir, name, interrupted)

    monkeypatch.setattr(nightly, "_step", stops_once)
    for _ in range(len(nightly.REFRESHED) + 2):
        with pytest.raises(KeyboardInterrupt):
            nightly.nightly_refresh_job(spark, sf_mid, store_dir=store)
        with pytest.raises(ValueError, match="not finished"):
            nightly.refreshed_table(spark, store, "forecasts")
    found = {r.user_id: r for r in nightly.nightly_refresh_job(spark, sf_mid, store_dir=store).collect()}
    assert len(stops) == len(nightly.REFRESHED) + 2
    assert found == unbroken[1]
    assert _refreshed(spark, store) == _refreshed(spark, unbroken[0])


def test_a_second_night_without_waiting_files(spark, sf_mid, tmp_path, unbroken):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("users", "demand_history", "stock_changes"):
        os.symlink(table_path(sf_mid, name), table_path(str(tables), name))
    for name in nightly.REFRESHED:
        nightly.refreshed_table(spark, unbroken[0], name).write.parquet(table_path(str(tables), name))
    found = nightly.nightly_refresh_job(spark, str(tables), store_dir=str(tmp_path / "store")).agg(
        *[F.sum(c).alias(c) for c in ("runs_completed", "runs_failed", "forecasts_stored", "new_alerts")]).first()
    assert tuple(found) == (0, 0, 0, 0)

"""Backfill plans, drift of the feed and CSV panels on small tables."""

import csv
from datetime import date, datetime, timedelta

import pytest

from tidemark.plans.drift import factor_drift
from tidemark.sources.backfill import open_days, plan_requests
from tidemark.sources.factors import FACTOR_COLUMNS, TARGET_COLUMNS
from tidemark.sources.factors_csv import feature_choice, ingest_panel_csv, read_panel_csv


def test_requests_cover_open_days_from_the_latest_back(spark):
    days = [date(2024, 1, 1), date(2025, 1, 1), date(2025, 1, 3), date(2025, 1, 3)]
    plan = plan_requests(spark.createDataFrame([("A", d) for d in days], "market string, day date"))
    assert {tuple(r) for r in plan.collect()} == {
        ("A", "2025-01-04T00:00:00+09:00", 2, date(2025, 1, 1), date(2025, 1, 3)),
        ("A", "2024-01-02T00:00:00+09:00", 1, date(2024, 1, 1), date(2024, 1, 1)),
    }


def test_a_request_covers_200_days(spark):
    last = date(2025, 6, 1)
    days = [last, last - timedelta(199), last - timedelta(200)]
    plan = plan_requests(spark.createDataFrame([("A", d) for d in days], "market string, day date"))
    assert sorted(r.n_days for r in plan.collect()) == [1, 2]


def test_missing_and_interim_days_are_open(spark):
    rows = [
        ("A", date(2025, 1, 1), datetime(2025, 1, 2)),
        ("A", date(2025, 1, 4), datetime(2025, 1, 4, 23, 59)),
        ("B", date(2025, 1, 1), datetime(2025, 2, 1)),
    ]
    found = open_days(spark.createDataFrame(rows, "market string, date_kst date, fetched_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [("A", date(2025, 1, d)) for d in (2, 3, 4)]


def _rows(spark, values, series="a"):
    schema = "series string, " + ", ".join(f"{c} double" for c in FACTOR_COLUMNS)
    return spark.createDataFrame([(series, v, *[1.0] * (len(FACTOR_COLUMNS) - 2), None) for v in values], schema)


def test_drift_of_a_known_sample(spark):
    out = factor_drift(_rows(spark, [1.0, 2.0, 3.0, 4.0]).union(_rows(spark, [9.0], "b")), _rows(spark, [3.0, 5.0, None]))
    rows = {r.column_name: r for r in out.collect()}
    assert set(rows) == set(FACTOR_COLUMNS) and out.count() == len(FACTOR_COLUMNS)
    moved, still, empty = (rows[FACTOR_COLUMNS[i]] for i in (0, 1, -1))
    assert (moved.n_panel, moved.n_feed, moved.ks) == (4, 2, 0.5)
    assert moved.mean_shift == pytest.approx(1.341641, abs=1e-6) and moved.null_feed == pytest.approx(1 / 3)
    assert (still.ks, still.mean_shift) == (0.0, None)
    assert (empty.ks, empty.mean_shift, empty.null_panel, empty.null_feed) == (None, None, 1.0, 1.0)


def test_drift_of_a_series_without_panel(spark):
    row = factor_drift(_rows(spark, []), _rows(spark, [1.0])).where("column_name = 'M1'").first()
    assert (row.n_panel, row.n_feed, row.null_panel, row.ks) == (0, 1, None, None)


def _write(path, header, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_csv_panel_by_name(spark, tmp_path):
    names = [' a,"b"\\', "two\nlines", "", "it's\r"]
    header = ["T1", "row_id", "series", *TARGET_COLUMNS, "M1", "date_id"]
    rows = [["1e1", i, name, 0.5, "", "NaN", " 2.5\t", i] for i, name in enumerate(names)]
    _write(tmp_path / "a.csv", header, rows)
    _write(tmp_path / "b.csv", header, rows[:1])
    fields = read_panel_csv(spark, str(tmp_path))
    found = {r.date_id: r for r in ingest_panel_csv(fields).collect()}
    assert [found[i].series for i in range(len(names))] == names and len(found) == len(names)
    assert (found[1].M1, found[1].T1, found[1].E1) == (2.5, 10.0, None)
    assert [found[1][c] for c in TARGET_COLUMNS] == [0.5, None, None]
    chosen = {r.column_name: tuple(r)[1:] for r in feature_choice(fields).collect()}
    assert chosen["T1"] == (True, False, True) and chosen["M1"] == (False, True, True)
    assert chosen["row_id"] == (False, False, True) and chosen["date_id"] == (False, False, False)


def test_csv_panel_without_a_target(spark, tmp_path):
    _write(tmp_path / "a.csv", ["series", "date_id", "M1"], [["a", 1, 2]])
    with pytest.raises(ValueError, match="forward_returns"):
        ingest_panel_csv(read_panel_csv(spark, str(tmp_path)))

"""Approximate reports against exact answers, within their stated bounds."""

import math

import duckdb
import pytest

from starload.jobs import reports as jobs


def _exact(sql):
    return {r[0]: r[1:] for r in duckdb.sql(sql).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    src = f"'{folder}/entry_rows.parquet'"
    checks = [
        (jobs.approx_athletes_per_team, "country", "athletes_estimate",
         f"SELECT team, count(DISTINCT id) FROM {src} GROUP BY team"),
        (jobs.approx_events_per_sport, "sport", "events_estimate",
         f"SELECT sport, count(DISTINCT event) FROM {src} WHERE sport IS NOT NULL GROUP BY sport"),
        (jobs.approx_daily_athletes, "Date_ID", "athletes_estimate",
         f"SELECT Date_ID, count(DISTINCT id) FROM {src} WHERE Date_ID IS NOT NULL GROUP BY 1"),
    ]
    for job, key, value, sql in checks:
        exact = _exact(sql)
        got = {r[key]: r[value] for r in job(spark, folder).collect()}
        assert set(got) == set(exact)
        for k, est in got.items():
            assert abs(est - exact[k][0]) <= 0.05 * exact[k][0], (k, est, exact[k])


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_estimates_within_rank_bound(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    src = f"'{folder}/entry_rows.parquet'"
    bmi = duckdb.sql(
        f"SELECT sport, weight / ((height / 100) * (height / 100)) FROM {src} "
        "WHERE sport IS NOT NULL AND height <> 0 AND weight IS NOT NULL").fetchall()
    by_sport = {}
    for sport, value in bmi:
        by_sport.setdefault(sport, []).append(value)
    got = {r["sport"]: r for r in jobs.approx_bmi_quantiles_by_sport(spark, folder).collect()}
    assert set(got) == set(by_sport)
    for sport, row in got.items():
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert any(math.isclose(row[col], v, rel_tol=1e-12) for v in by_sport[sport])
            near = min(by_sport[sport], key=lambda v: abs(v - row[col]))
            assert _rank_ok(by_sport[sport], near, q), (sport, col)
    ages = duckdb.sql(f"SELECT event, age FROM {src} WHERE event IS NOT NULL AND age IS NOT NULL"
                      ).fetchall()
    by_event = {}
    for event, age in ages:
        by_event.setdefault(event, []).append(age)
    got = {r["event"]: r["median_age"] for r in jobs.approx_median_age_by_event(spark, folder).collect()}
    assert set(got) == set(by_event)
    for event, median in got.items():
        assert _rank_ok(by_event[event], median, 0.5), event


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    counts = _exact(
        f"SELECT team, count(*) FROM '{folder}/entry_rows.parquet' "
        "WHERE lower(trim(medal)) IN ('gold', 'silver', 'bronze') AND team IS NOT NULL GROUP BY team")
    total = duckdb.sql(
        f"SELECT count(*) FROM '{folder}/entry_rows.parquet' "
        "WHERE lower(trim(medal)) IN ('gold', 'silver', 'bronze')").fetchall()[0][0]
    got = {r["country"]: r["medals_estimate"] for r in
           jobs.approx_medal_heavy_hitters(spark, folder).collect()}
    for team, (n,) in counts.items():
        if n > 0.02 * total:
            assert team in got
        if n <= 0.01 * total:
            assert team not in got
    for team, est in got.items():
        assert abs(est - counts[team][0]) <= 0.005 * total

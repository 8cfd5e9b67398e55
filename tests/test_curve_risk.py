"""Tail figures and calendar returns of the curves against pandas."""

import math

import pandas as pd

from revertex.plans import curve_jobs


def close(got, want):
    if want is None or pd.isna(want):
        return got is None
    return math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-12)


def test_risk_profile_matches_pandas(spark, odd):
    days = curve_jobs.period_returns(spark, odd).where("kind = 'day'").toPandas()
    index = curve_jobs.Tables(spark, odd).index_returns.where("index_code = 'LGX' and ret is not null").toPandas()
    index = index.drop_duplicates("session").set_index("session")["ret"]
    depth = curve_jobs.drawdown_episodes(spark, odd).toPandas().groupby("portfolio_id")["depth"].mean()
    got = {r.portfolio_id: r for r in curve_jobs.risk_profile(spark, odd).collect()}
    assert set(got) == set(days["portfolio_id"])
    for portfolio, rows in days.groupby("portfolio_id"):
        r, row = rows.set_index("period_start")["ret"].dropna(), got[portfolio]
        var = r.mean() - 1.6448536269514722 * r.std()
        both = pd.concat([r, index], axis=1, join="inner").to_numpy()
        beta = pd.Series(both[:, 0]).cov(pd.Series(both[:, 1])) / both[:, 1].var(ddof=1)
        assert row.n_days == len(r) and close(row.value_at_risk, var)
        assert close(row.expected_shortfall, r[r < var].mean() if (r < var).any() else var)
        assert close(row.skew, r.skew()) and close(row.kurtosis, r.kurt())
        assert close(row.avg_drawdown, depth.get(portfolio, 0.0))
        assert close(row.alpha, 252 * (both[:, 0].mean() - beta * both[:, 1].mean()))


def test_calendar_returns_over_a_year_end(spark):
    """A made-up curve: 100 at first, 110 at the end of 2023, 99 in March 2024."""
    curves = spark.sql("""
        select 'p' portfolio_id, cast(ts as timestamp_ntz) ts, cast(equity as double) equity from values
        ('2023-11-30 10:00:00', 100), ('2023-12-29 16:00:00', 110), ('2024-03-01 10:00:00', 99) t(ts, equity)""")
    index = spark.sql("""
        select 'LGX' index_code, cast(d as date) session, cast(r as double) ret from values
        ('2023-11-30', 0.1), ('2023-12-29', 0.1), ('2023-12-29', 0.1), ('2023-12-28', 0.5), ('2024-03-01', null) t(d, r)""")
    first, second = curve_jobs.oc.calendar_returns(curves, index).orderBy("year").collect()
    assert (first.year, first.m11, first.m10, first.profitable_months) == (2023, 0.0, None, 1)
    assert close(first.m12, 0.1) and close(first.year_return, 0.1) and close(first.index_return, 0.21)
    assert first.beats_index is False
    assert close(second.m03, -0.1) and close(second.year_return, -0.1)
    assert second.index_return is None and second.beats_index is None

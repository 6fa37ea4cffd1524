"""Profiling jobs without a SQL statement, checked against brute-force pandas."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators import profile as pr
from quarry.plans import profiling


def _shells(sf_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf_dir, "shell_measures.parquet"))


def test_rank_correlation_matches_pairwise_spearman(spark, odd_dir):
    got = profiling.rank_correlation_matrix(spark, odd_dir).toPandas()
    pdf = _shells(odd_dir)[profiling.NUMERIC].astype("float64")
    assert len(got) == 64
    for r in got.itertuples():
        pair = pdf[[r.column_a]].copy()
        pair["other"] = pdf[r.column_b]
        both = pair.dropna()
        assert r.rows == len(both)
        ra = both[r.column_a].rank(method="average")
        rb = both["other"].rank(method="average")
        if len(both) < 2 or ra.std() == 0 or rb.std() == 0:
            assert r.corr is None or math.isnan(r.corr)
        else:
            assert r.corr == pytest.approx(np.corrcoef(ra, rb)[0, 1], abs=1e-9)


def test_rank_correlation_handles_ties_and_a_constant_column(spark):
    # Made-up rows: ties in both columns, a constant column and a NaN.
    rows = [(1.0, 5.0, 2.0), (1.0, 4.0, 2.0), (2.0, 4.0, 2.0), (3.0, float("nan"), 2.0), (4.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): r for r in pr.spearman_matrix(df, ["a", "b", "c"]).collect()}
    sub = pd.DataFrame(rows, columns=["a", "b", "c"]).dropna()
    exp = np.corrcoef(sub["a"].rank(), sub["b"].rank())[0, 1]
    assert got[("a", "b")].corr == pytest.approx(exp)
    assert got[("b", "a")].corr == pytest.approx(exp)
    assert got[("a", "b")].rows == 4
    assert got[("a", "c")].corr is None and got[("c", "c")].corr is None
    assert got[("a", "a")].corr == pytest.approx(1.0)


def test_approximate_quartiles_are_within_rank_tolerance(spark, odd_dir):
    got = profiling.summary_stats_approx(spark, odd_dir).toPandas().set_index("column_name")
    pdf = _shells(odd_dir)[profiling.NUMERIC].astype("float64")
    for col in profiling.NUMERIC:
        vals = np.sort(pdf[col].dropna().to_numpy())
        n = len(vals)
        assert got.loc[col, "count"] == n
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = got.loc[col, name]
            target = math.ceil(p * n)
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo <= hi, "reported value must be a present value"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_schema_info_counts_present_values(spark, odd_dir):
    got = profiling.schema_info(spark, odd_dir).toPandas()
    pdf = _shells(odd_dir)
    assert list(got["column_name"]) == list(pdf.columns)
    assert list(got["position"]) == list(range(1, len(pdf.columns) + 1))
    assert dict(zip(got["column_name"], got["data_type"]))["rings"] == "int"
    for name, nn in zip(got["column_name"], got["non_null"]):
        assert nn == pdf[name].notna().sum()


def test_quality_alerts_follow_their_rules(spark, odd_dir):
    got = profiling.quality_alerts(spark, odd_dir).toPandas()
    pdf = _shells(odd_dir)
    rows = len(pdf)
    alerts = {(r.column_name, r.alert): r.value for r in got.itertuples()}
    for col in profiling.ALERT_NUMERIC + profiling.TEXT:
        s = pdf[col]
        present = s.dropna()
        share = 1 - len(present) / rows
        assert ((col, "MISSING") in alerts) == (share > 0.05)
        assert ((col, "CONSTANT") in alerts) == (present.nunique() == 1)
        assert ((col, "UNIQUE") in alerts) == (len(present) > 0 and present.nunique() == len(present))
        if col in profiling.ALERT_NUMERIC:
            x = present.astype("float64")
            assert ((col, "ZEROS") in alerts) == ((x == 0).sum() / rows > 0.10)
            m2 = ((x - x.mean()) ** 2).mean()
            skew = ((x - x.mean()) ** 3).mean() / m2 ** 1.5 if m2 > 0 else None
            assert ((col, "SKEWED") in alerts) == (skew is not None and abs(skew) > 1)
            if skew is not None and abs(skew) > 1:
                assert alerts[(col, "SKEWED")] == pytest.approx(skew)
    num = pdf[profiling.NUMERIC].astype("float64")
    for col in profiling.NUMERIC:
        best = max(abs(num[[col, o]].dropna().corr().iloc[0, 1]) for o in profiling.NUMERIC if o != col)
        assert ((col, "HIGH_CORRELATION") in alerts) == (best > 0.9)


def test_histogram_counts_sum_to_present_values(spark, odd_dir):
    got = profiling.column_histogram(spark, odd_dir).toPandas()
    pdf = _shells(odd_dir)
    for col, part in got.groupby("column_name"):
        assert part["count"].sum() == pdf[col].astype("float64").notna().sum()
        assert len(part) == 10

"""Approximate jobs stay within their stated error on the given tables, checked by brute force."""

import os

import numpy as np

from tidemark import catalog
from tidemark.sources.factors import FACTOR_COLUMNS


def test_approx_medians_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = catalog.approx_factor_medians(spark, folder).toPandas()
    panel = catalog.panel(spark, folder).toPandas()
    for series, g in panel.groupby("series"):
        for c in FACTOR_COLUMNS:
            vals = np.sort(g[c].dropna().to_numpy(dtype=float))
            row = got[(got.series == series) & (got.column_name == c)].iloc[0]
            assert row.n_values == len(vals)
            if len(vals) == 0:
                assert row.median_approx is None or np.isnan(row.median_approx)
                continue
            lo = np.searchsorted(vals, row.median_approx, side="left") + 1
            hi = np.searchsorted(vals, row.median_approx, side="right")
            assert hi >= lo, "the value must be one of the column's values"
            mid = (len(vals) + 1) / 2
            assert min(abs(r - mid) for r in (lo, hi)) <= 0.01 * len(vals) or lo <= mid <= hi


def test_approx_auc_close_to_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = catalog.signal_quality(spark, folder).toPandas().set_index("market")
    approx = catalog.approx_signal_auc(spark, folder).toPandas().set_index("market")
    assert set(exact.index) == set(approx.index)
    for m in exact.index:
        assert approx.loc[m, "n_rows"] == exact.loc[m, "n_rows"]
        if exact.loc[m, "auc"] is None or np.isnan(exact.loc[m, "auc"]):
            assert approx.loc[m, "auc_approx"] is None or np.isnan(approx.loc[m, "auc_approx"])
        else:
            assert abs(approx.loc[m, "auc_approx"] - exact.loc[m, "auc"]) < 0.01

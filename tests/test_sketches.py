"""Approximate reports checked against exact brute-force answers."""

import numpy as np

from cellar.plans import sample_profile as sp
from cellar.functions.samples import FEATURES
from oracle import duckdb_frame


def _current_values(tables_dir, column, grade=None):
    where = f"AND quality = {grade}" if grade is not None else ""
    frac = column not in ("free_sulfur_dioxide", "total_sulfur_dioxide")
    nan = f'AND NOT isnan("{column}")' if frac else ""
    sql = f"""
    SELECT CAST("{column}" AS DOUBLE) AS v FROM {sp.LATEST_SQL}
    WHERE "{column}" IS NOT NULL {nan} {where}"""
    return np.sort(duckdb_frame(tables_dir, sql)["v"].to_numpy())


def _rank_ok(values, value, p, eps=0.01):
    n = len(values)
    le = np.searchsorted(values, value, side="right")
    ge = n - np.searchsorted(values, value, side="left")
    return value in set(values) and le >= (p - eps) * n and ge >= (1 - p - eps) * n


def test_feature_quantiles_within_rank_error(spark, sf001):
    rows = sp.feature_quantiles_approx(spark, sf001).collect()
    assert len(rows) == 11 * 7
    by = {}
    for r in rows:
        by.setdefault(r.feature, []).append(r)
    for feature, rs in by.items():
        vals = _current_values(sf001, feature)
        assert all(r.n_values == len(vals) for r in rs)
        rs.sort(key=lambda r: r.p)
        assert all(a.value <= b.value for a, b in zip(rs, rs[1:]))
        for r in rs:
            assert _rank_ok(vals, r.value, r.p), (feature, r.p, r.value)


def test_approx_median_by_grade(spark, sf001):
    for r in sp.approx_median_by_grade(spark, sf001).collect():
        vals = _current_values(sf001, r.feature, r.quality)
        assert r.n_values == len(vals)
        assert _rank_ok(vals, r.median, 0.5)


def test_approx_distinct_measurements(spark, sf001, odd):
    for tables in (sf001, odd):
        cond = " AND ".join(
            f'"{c}" IS NOT NULL' + ("" if c in ("free_sulfur_dioxide", "total_sulfur_dioxide") else f' AND NOT isnan("{c}")')
            for c in FEATURES
        )
        cols = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)
        exact = duckdb_frame(
            tables,
            f"SELECT winery_id, count(*) AS n, count(DISTINCT ({cols})) AS d FROM wine_samples WHERE {cond} GROUP BY 1",
        )
        want = {int(r.winery_id): (int(r.n), int(r.d)) for r in exact.itertuples()}
        got = {r.winery_id: r for r in sp.approx_distinct_measurements(spark, tables).collect()}
        assert set(got) == set(want)
        for w, (n, d) in want.items():
            g = got[w]
            assert g.n_rows == n and g.approx_distinct <= n
            assert abs(g.approx_distinct - d) <= (3 if d < 100 else 0.1 * d)


def test_schema_check(spark, sf001):
    rows = {r.column_name: r for r in sp.training_holdout_schema_check(spark, sf001).collect()}
    assert len(rows) == 12
    assert rows["pH"].status == "same"
    assert rows["free_sulfur_dioxide"].status == "widen"
    assert rows["free_sulfur_dioxide"].train_type == "int" and rows["free_sulfur_dioxide"].holdout_type == "double"
    assert rows["quality"].status == "same"

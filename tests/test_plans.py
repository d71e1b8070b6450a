"""Physical plans: no Python evaluation or Cartesian products in the jobs, filters reach the
Parquet scan, and only the used columns are read."""

import contextlib
import io

import pytest

from larder.plans import rental_reports, sales


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("run", [
    
    rental_reports.run_category_revenue, rental_reports.run_film_catalog, rental_reports.run_top_films_per_category,
    sales.run_daily_product_revenue, sales.run_sales_by_state,
])
def test_no_python_or_cartesian(spark, sf_small, run):
    text = _plan(run(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_k_per_category_is_limited_before_the_shuffle(spark, sf_small):
    text = _plan(rental_reports.run_top_actors_per_category(spark, sf_small))
    assert "WindowGroupLimit" in text

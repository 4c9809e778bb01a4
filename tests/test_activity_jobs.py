"""Approximate measures against exact counts, and the flag model on held-out pages."""

from __future__ import annotations

import pytest

from pagetide.operators import imputation
from pagetide.plans import activity_jobs as a
from pagetide.plans import inputs
from pagetide.plans.store_sql import STORED_PAGES_CTE
from tests.conftest import duck

STORED_ONLY = "WITH" + STORED_PAGES_CTE[: STORED_PAGES_CTE.index(",\nwin AS")]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_user_estimates_within_five_percent(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    exact = dict(
        ((h, d), n) for h, d, n in duck(tables_dir).execute(
            STORED_ONLY + "\nSELECT date_hour, domain, count(DISTINCT user_id) FROM stored GROUP BY 1, 2").fetchall()
    )
    got = {(r.date_hour, r.domain): r.approx_users for r in a.approx_distinct_users_by_domain_hour(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_heavy_users_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = duck(tables_dir).execute(
        STORED_ONLY + "\nSELECT user_id, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM stored GROUP BY 1"
    ).fetchall()
    exact = {u: (n, share) for u, n, share in rows}
    got = {r.user_id: r.approx_pages for r in a.approx_top_users(spark, tables_dir).collect()}
    assert {u for u, (_, s) in exact.items() if s >= 0.01} <= got.keys()
    assert all(exact[u][1] >= 0.005 for u in got)
    assert all(abs(got[u] - exact[u][0]) <= 0.02 * exact[u][0] for u in got)


def test_flag_model_beats_majority_on_held_out_pages(spark, sf_dir):
    stored = inputs.stored(spark, sf_dir)
    accuracy, majority = imputation.held_out_accuracy(stored)
    assert accuracy >= 0.95 and accuracy > majority


def test_imputation_covers_every_unflagged_page(spark, sf_dir):
    predicted = a.bot_flag_imputation(spark, sf_dir)
    unflagged = inputs.stored(spark, sf_dir).where("is_bot IS NULL").count()
    assert predicted.count() == unflagged
    assert predicted.where("bot_probability < 0 OR bot_probability > 1").count() == 0

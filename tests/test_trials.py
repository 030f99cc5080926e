import pytest

from table_helpers import assert_same_rows, duck_views, scale_dir
from lotwise.plans import trials

CASES = [
    (trials.best_automl_trial, trials.BEST_TRIAL_PER_SEARCH_SQL),
    (trials.register_best_trial, trials.BEST_TRIAL_IN_BUDGET_SQL),
    (trials.trial_leaderboard, trials.TRIAL_LEADERBOARD_SQL),
    (trials.search_budget_report, trials.SEARCH_BUDGET_SQL),
    (trials.estimator_summary, trials.ESTIMATOR_SUMMARY_SQL),
    (trials.retrained_version_lineage, trials.VERSION_LINEAGE_SQL),
]


@pytest.mark.parametrize("sf", ["0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trial_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql)

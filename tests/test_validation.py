import pytest

from table_helpers import assert_same_rows, duck_views, scale_dir
from lotwise.plans import validation

CASES = [
    (validation.champion_challenger_report, validation.CHAMPION_CHALLENGER_SQL),
    (validation.promotion_gate, validation.PROMOTION_GATE_SQL),
    (validation.validate_model_version, validation.VERSION_VALIDATION_SQL),
    (validation.batch_score_staged_model, validation.STAGED_BATCH_SCORES_SQL),
    (validation.dashboard_price_summary, validation.DASHBOARD_SUMMARY_SQL),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_validation_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql)


def test_batch_scoring_rerun_appends_once(spark):
    root = scale_dir("0.001")
    first = validation.batch_score_staged_model(spark, root, run_id="rerun-check").count()
    again = validation.batch_score_staged_model(spark, root, run_id="rerun-check").count()
    assert first == again

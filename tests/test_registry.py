import pytest

from table_helpers import assert_same_rows, duck_views, scale_dir
from lotwise.plans import registry

CASES = [
    (registry.dedupe_registry_events, registry.FIRST_DELIVERIES_SQL),
    (registry.audit_model_versions, registry.VERSION_AUDIT_SQL),
    (registry.current_model_stages, registry.CURRENT_STAGES_SQL),
    (registry.stage_intervals, registry.STAGE_INTERVALS_SQL),
    (registry.latest_version_per_stage, registry.LATEST_VERSION_PER_STAGE_SQL),
]


@pytest.mark.parametrize("sf", ["0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_registry_jobs_match_sql(spark, duck, sf, job, sql):
    root = scale_dir(sf)
    duck_views(duck, root)
    assert_same_rows(job(spark, root), duck, sql)

import math

import pytest

from lotwise.plans import promotion
from lotwise.plans.lake import open_lake
from lotwise.plans.registry import CURRENT_STAGES_SQL
from lotwise.plans.validation import PROMOTION_GATE_SQL
from table_helpers import duck_views, scale_dir


def promote_one_by_one(stages, passed):
    """The expected stages after promotion, model by model."""
    after = dict(stages)
    for model in {m for m, _ in stages}:
        live = [v for (m, v), stage in stages.items() if m == model and stage == "Production"]
        good = [v for (m, v), ok in passed.items() if m == model and ok]
        if good and max(good) > max(live, default=-math.inf):
            after |= {(model, v): "Archived" for v in live} | {(model, max(good)): "Production"}
    return after


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_newest_passing_versions_go_live_once(spark, duck, tmp_path, sf):
    root = scale_dir(sf)
    duck_views(duck, root)
    stages = {(m, v): stage for m, v, stage in duck.sql(f"SELECT model_name, version, stage FROM ({CURRENT_STAGES_SQL})").fetchall()}
    gate = {(m, v): list(flags) for m, v, *flags in duck.sql(
        f"SELECT model_name, version, predicts, has_signature, has_description, has_artifacts FROM ({PROMOTION_GATE_SQL})").fetchall()}
    trees = duck.sql("""SELECT model_name, version FROM model_trees SEMI JOIN model_versions USING (model_name, version)
                        ANTI JOIN model_weights USING (model_name, version) GROUP BY ALL HAVING bool_and(isfinite(value))""").fetchall()
    for version in set(trees) & set(gate):
        gate[version][0] = 1
    passed = {version: all(flags) for version, flags in gate.items()}
    after = promote_one_by_one(stages, passed)

    lake = open_lake(spark, f"promotion_{sf.replace('.', '_')}", str(tmp_path / "lake"))
    first = promotion.promote_validated(lake, root).collect()
    assert sorted(map(tuple, first), key=str) == sorted(((*k, stages[k], after[k], passed.get(k)) for k in stages), key=str)
    again = promotion.promote_validated(lake, root).collect()
    assert {(r.model_name, r.version): r.stage_before for r in again} == after
    assert all(r.stage_before == r.stage_after for r in again)


def test_older_versions_stay_and_failures_are_named(spark):
    stages = [("a", 1, "Staging"), ("a", 2, "Production"), ("b", 1, "Production"), ("b", 2, "Production"), ("b", 3, "Staging"), ("b", 4, "Staging"),
              ("c", 1, "Staging"), ("d", 1, "Staging"), ("d", 2, "None")]
    failed = {("b", 4): ["predicts"], ("d", 1): ["has_signature", "has_artifacts"]}
    checks = [(m, v, failed.get((m, v), [])) for m, v, stage in stages if stage == "Staging"]
    found = promotion.choose_promotions(spark.createDataFrame(stages, "model_name string, version int, stage string"),
                                        spark.createDataFrame(checks, "model_name string, version int, failed array<string>"))
    moved = {(r.model_name, r.version): r.stage_after for r in found.collect() if r.stage_after != r.stage_before}
    assert moved == {("b", 1): "Archived", ("b", 2): "Archived", ("b", 3): "Production", ("c", 1): "Production"}


def test_trees_must_give_finite_prices(spark):
    leaves = [("m", 1, 0, 0, 5.0, []), ("m", 2, 0, 0, math.inf, []), ("m", 3, 0, 0, math.nan, []), ("other", 1, 0, 0, 1.0, [])]
    trees = spark.createDataFrame(leaves, "model_name string, version int, tree int, leaf int, value double, "
                                          "path array<struct<feature string, op string, threshold double, level string>>")
    versions = trees.where("model_name = 'm'").select("model_name", "version")
    assert promotion.trees_that_predict(spark.range(3), trees, versions).collect() == [("m", 1)]


def test_finite_trees_are_not_scored(spark, monkeypatch):
    leaves = [("m", v, 0, 0, value, []) for v, value in [(1, 5.0), (2, None), (3, math.inf)]]
    trees = spark.createDataFrame(leaves, "model_name string, version int, tree int, leaf int, value double, "
                                          "path array<struct<feature string, op string, threshold double, level string>>")
    scored, read_leaves = [], promotion.read_leaves
    monkeypatch.setattr(promotion, "read_leaves", lambda trees, *version: scored.append(version) or read_leaves(trees, *version))
    good = promotion.trees_that_predict(spark.range(3), trees, trees.select("model_name", "version")).collect()
    assert sorted(good) == [("m", 1), ("m", 2)] and scored == [("m", 3)]

"""Stage queries against a plain sequential replay of the moves, one at a time."""

import pyarrow.parquet as pq
import pytest

from table_helpers import scale_dir
from lotwise.plans import registry


def replay(transitions, versions):
    stage = {}
    last = {}
    intervals = []
    open_interval = {}
    for key in versions:
        stage.setdefault(key, "None")
        last.setdefault(key, None)
    for t in sorted(transitions, key=lambda r: r["seq"]):
        key = (t["model_name"], t["version"])
        stage.setdefault(key, "None")
        last.setdefault(key, None)
        changes = []
        if t["archive_existing"] and t["to_stage"] != "Archived":
            for other, s in stage.items():
                if other[0] == key[0] and other != key and s == t["to_stage"]:
                    changes.append((other, "Archived"))
        changes.append((key, t["to_stage"]))
        for k, s in changes:
            stage[k] = s
            last[k] = t["seq"]
            if k in open_interval:
                intervals[open_interval[k]][5] = t["transitioned_at"]
            open_interval[k] = len(intervals)
            intervals.append([k[0], k[1], s, t["seq"], t["transitioned_at"], None])
    return stage, last, intervals


@pytest.mark.parametrize("sf", ["0.01", "0.1", "odd"])
def test_current_stages_equal_sequential_replay(spark, sf):
    root = scale_dir(sf)
    transitions = pq.read_table(f"{root}/stage_transitions.parquet").to_pylist()
    versions = {(r["model_name"], r["version"]) for r in pq.read_table(f"{root}/model_versions.parquet").to_pylist()}
    stage, last, intervals = replay(transitions, versions)
    got = {(r.model_name, r.version): (r.stage, r.last_seq)
           for r in registry.current_model_stages(spark, root).collect()}
    assert got == {k: (stage[k], last[k]) for k in stage}

    got_intervals = sorted(tuple(r) for r in registry.stage_intervals(spark, root).collect())
    assert got_intervals == sorted(tuple(i) for i in intervals)

"""Jobs over the whole change log deal its rows out as few times as they need to."""

import pytest

from changetide.plans import history_jobs
from changetide.sources.tables import SCHEMAS


@pytest.fixture
def plan_of(spark, tmp_path, capsys):
    for name in ("adjustment_base", "adjustment_changes", "lsn_time_mapping"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    def plan(job):
        capsys.readouterr()
        job(spark, str(tmp_path)).explain()
        return capsys.readouterr().out

    return plan


def test_undo_works_out_both_states_of_a_key_in_one_aggregate(plan_of):
    plan = plan_of(history_jobs.undo_changes)
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_history_deals_versions_out_by_key_once(plan_of):
    plan = plan_of(history_jobs.adjustment_history)
    assert plan.count("Exchange hashpartitioning(client_id") == 1 and plan.count("Join") == 1

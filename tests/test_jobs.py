"""Tests for invariants shared by all jobs and for the query plans the main jobs need to scale."""

import re
from pathlib import Path

import pytest

from gridtriage.jobs import discover_jobs
from gridtriage.plans import queries as plans
from gridtriage.reports import queries as reports
from gridtriage.sources.tables import NoPartitionError
from tests.support import get_final_plan, get_sample_dir

JOBS = discover_jobs()
LOAD_PLANS = {
    plans.criticality_scores,
    plans.typed_customers,
    plans.typed_survey,
    plans.registered_customer_impact,
    plans.registered_survey_scores,
    plans.quality_of_supply,
    plans.rated_survey,
    plans.newest_extracts,
}
# These jobs report on every input table, even when it is empty.
EMPTY_INPUT_ROW_COUNTS = {"plans.fresh_rows_gate": 8, "quality.distinct_equipment": 4}


def test_documented_jobs_match_discovered_jobs():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `([\w.]+)` \|", text, re.MULTILINE)) == sorted(JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_fails_loads_and_gives_empty_reports(spark, empty_dir, name):
    if JOBS[name] in LOAD_PLANS:
        with pytest.raises(NoPartitionError):
            JOBS[name](spark, empty_dir)
    else:
        assert len(
            JOBS[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_scorecard_pushes_down_filters_and_prunes_columns(
    spark, as_if_large, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(reports.load_scorecard(spark, get_sample_dir("sf0.001")))
    scans = [
        line.partition("PushedFilters")[2]
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert scans
    assert all(
        "EqualTo(file_month" in scan or "EqualTo(execution_date" in scan
        for scan in scans
    )
    assert not any("asset_dx" in scan or "bank_dx" in scan for scan in scans)
    assert not any(node in plan for node in ("Python", "Cartesian", "Broadcast"))


def test_top_per_substation_applies_limit_before_shuffle(spark, as_if_large):
    plan = get_final_plan(reports.top_per_substation(spark, get_sample_dir("sf0.001")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )

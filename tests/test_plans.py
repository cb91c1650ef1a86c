"""Plan shape: built-in expressions only, pruned index reads, bounded top-k."""

from __future__ import annotations

import re

import pytest

from quarry import jobs
from quarry.plans import search as search_plan
from quarry.sources import dump

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", ["search", "build_index", "doc_frequency", "load_posts", "validate_rows"])
def test_no_python_in_plans(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [jobs.corpus, jobs.validate_rows, lambda spark, root: dump.load_dump(jobs.lines(spark, root), dump.POSTS)],
    ids=["corpus", "validate_rows", "load_dump"],
)
def test_attributes_of_a_line_are_parsed_once(spark, root, job):
    plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_top_k_is_limited_before_the_shuffle(spark, root):
    found = search_plan.search(jobs.corpus(spark, root), jobs.query_log(spark, root))
    plan = plan_of(found)
    assert "WindowGroupLimit" in plan and "Partial" in plan

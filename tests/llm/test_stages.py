"""Tests that an interrupted pipeline resumes after its last completed stage."""

import pytest
from pyspark.errors import PySparkException

from tillhouse.llm.stages import run_stages


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that transforms IDs 0-3 in stages and returns the executed stage names and final IDs."""

    def run_pipeline(**expressions: str) -> tuple[list[str], list[int]]:
        executed_stages = []

        def make_stage(name: str):
            return name, lambda _, df, __: executed_stages.append(
                name
            ) or df.selectExpr(f"{expressions[name]} AS id")

        result_df = run_stages(
            list(map(make_stage, expressions)),
            spark.range(4),
            "",
            str(tmp_path / "stages"),
        )
        return executed_stages, sorted(row.id for row in result_df.collect())

    return run_pipeline


def test_restart_runs_only_incomplete_stages(run):
    with pytest.raises(PySparkException, match="stopped"):
        run(
            first="id + 1", second="IF(id = 4, raise_error('stopped'), id)", third="-id"
        )
    assert run(first="id + 1", second="id * 10", third="-id") == (
        ["second", "third"],
        [-40, -30, -20, -10],
    )
    assert run(first="id + 1", second="id * 10", third="-id") == (
        [],
        [-40, -30, -20, -10],
    )


def test_inserting_stage_reruns_downstream_stages(run):
    assert run(first="id + 1", last="-id") == (["first", "last"], [-4, -3, -2, -1])
    assert run(first="id + 1", added="id * 10", last="-id") == (
        ["added", "last"],
        [-40, -30, -20, -10],
    )

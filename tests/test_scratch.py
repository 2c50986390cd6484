from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stridebeat.operators.graphs import connected_components
from stridebeat.scratch import materialize, get_checkpoint_dir, temporary_results
from stridebeat.session import run_concurrently


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_fake_cluster_session(checkpoint_dir):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_fake_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session(None))


def test_temporary_results_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(3))
    assert get_input_dir(outer_df).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )
    with temporary_results(spark):
        (inner_dir,) = run_concurrently(
            spark, lambda: get_input_dir(materialize(outer_df))
        )
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_temporary_results_can_promote_result_to_outer_scope(spark):
    with temporary_results(spark):
        with temporary_results(spark) as retain:
            retained_df = retain(materialize(spark.range(3)))
        retained_dir = get_input_dir(retained_df)
        assert retained_df.count() == 3
    assert not retained_dir.exists()


def test_connected_components_cleans_up_intermediate_results(spark):
    edges = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    labels = connected_components(edges)
    assert set(checkpoint_dir.iterdir()) - paths_before == {get_input_dir(labels)}


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

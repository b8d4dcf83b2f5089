from pathlib import Path
from types import SimpleNamespace

import pytest

from tillmark.workspace import disposable_intermediates, materialize, get_shared_dir


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert {
        path.is_relative_to(checkpoint_dir) for path in get_input_files(materialized_df)
    } == {True}


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_cleans_up_only_its_own_intermediates(spark):
    existing_files = get_input_files(materialize(spark.range(1)))
    with disposable_intermediates(spark):
        temp_files = get_input_files(materialize(spark.range(1)))
    assert {path.exists() for path in existing_files} == {True}
    assert {path.exists() for path in temp_files} == {False}

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tierline.files import Location
from tierline.session import (
    cached,
    materialize,
    releasing_intermediates,
    materialize_if_needed,
    settings,
    get_checkpoint_dir,
    run_concurrently,
)


def session_without_checkpoint_dir(spark, master: str, warehouse_dir: str):
    """Return a stub SparkSession for `master` with no checkpoint directory configured."""
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    conf = {"spark.sql.warehouse.dir": warehouse_dir}
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(spark, tmp_path, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_dir(spark, master, str(tmp_path)))


def test_local_mode_reuses_one_checkpoint_dir_in_warehouse(spark, tmp_path):
    session = session_without_checkpoint_dir(spark, "local[2]", str(tmp_path))
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == f"file:{next(tmp_path.iterdir())}"
    )


def test_only_intermediates_created_in_context_are_released(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    paths_before = checkpoint_dir.glob("intermediate-*")
    with releasing_intermediates():
        assert materialize_if_needed(materialized_df) is materialized_df
        run_concurrently(
            spark,
            [lambda: materialize_if_needed(materialized_df.groupBy("id").count())],
        )
        assert len(checkpoint_dir.glob("intermediate-*")) == len(paths_before) + 1
    assert checkpoint_dir.glob("intermediate-*") == paths_before


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    count_before = len(checkpoint_dir.glob("intermediate-*"))
    assert materialize(spark.range(10)).count() == 10
    assert len(checkpoint_dir.glob("intermediate-*")) == count_before + 1


def test_settings_are_restored_and_cache_is_released_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError):
        with settings(
            spark, {"spark.sql.shuffle.partitions": "3", "some.new.key": "1"}
        ), cached(df):
            assert df.storageLevel.useMemory
            raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("some.new.key", None) is None
    assert df.storageLevel == StorageLevel.NONE


def test_run_concurrently_completes_all_actions_and_propagates_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]


def test_staged_write_is_atomic(spark, tmp_path):
    target = Location(spark, str(tmp_path / "target"))
    with pytest.raises(ZeroDivisionError), target.staged() as staging_dir:
        (staging_dir / "half").write_text("é")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())

    with target.staged() as staging_dir:
        (staging_dir / "whole").write_text("é")
        assert not target.exists()
    with pytest.raises(FileExistsError), target.staged() as staging_dir:
        (staging_dir / "other").write_text("x")
    assert [(file.name, file.read_text()) for file in target.glob("*")] == [
        ("whole", "é")
    ]

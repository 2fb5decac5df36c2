"""Tests for safe output overwrites and for scratch directory configuration and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcensus.session import run_concurrently
from shelfcensus.storage import (
    is_complete,
    materialize,
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
    checkpoint_to_scratch,
    write_table,
)
from tests.support import assert_rows, simulate_incomplete_write


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for wrong_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(wrong_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_is_not_marked_complete(spark, tmp_path):
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            spark.range(1).selectExpr("string(raise_error('on purpose')) AS never"),
            str(tmp_path),
        )
    assert not is_complete(spark, str(tmp_path))


def test_materialize_computes_only_if_missing_incomplete_or_forced(spark, tmp_path):
    def materialize_value(value: int, rebuild: bool = False):
        return materialize(
            spark, str(tmp_path), lambda: spark.range(value, value + 1), rebuild
        )

    assert_rows(materialize_value(1), [(1,)])
    assert_rows(materialize_value(2), [(1,)])
    assert_rows(materialize_value(3, rebuild=True), [(3,)])
    simulate_incomplete_write(tmp_path)
    assert_rows(materialize_value(4), [(4,)])


def test_scratch_scope_deletes_only_its_own_directories(spark):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    (scratch_root / "other-application").mkdir()
    assert Path(create_scratch_folder(spark, "earlier")).parent == scratch_root
    existing_dirs = set(scratch_root.iterdir())
    with scratch_scope(spark):
        run_concurrently(spark, [lambda: checkpoint_to_scratch(spark.range(3))] * 2)
        assert len(set(scratch_root.iterdir()) - existing_dirs) == 2
    assert set(scratch_root.iterdir()) == existing_dirs


def test_releases_scratch_keeps_only_directories_referenced_by_result(spark):
    @releases_scratch
    def build_result():
        numbers = checkpoint_to_scratch(checkpoint_to_scratch(spark.range(3)))
        return numbers.select(
            numbers.id + checkpoint_to_scratch(spark.range(5, 6)).scalar()
        )

    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(scratch_root.iterdir())
    with scratch_scope(spark):
        result = build_result()
        assert len(set(scratch_root.iterdir()) - existing_dirs) == 2
        assert_rows(result, [(5,), (6,), (7,)])
    assert set(scratch_root.iterdir()) == existing_dirs


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "table")

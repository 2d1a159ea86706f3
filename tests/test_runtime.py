"""Tests for the shared checkpoint directory, session configuration and concurrent actions."""

from unittest.mock import Mock

import pytest

from panelrisk.errors import ConfigurationError
from panelrisk.runtime import run_concurrently, get_shared_folder
from panelrisk.session import apply_tuning_defaults
from tests.support import settings


def make_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))


def test_tuning_defaults_do_not_override_user_settings(spark):
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": "12345"}):
        assert (
            apply_tuning_defaults(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
            == "12345"
        )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(count).count for count in (5000, 1, 30)]
    ) == [5000, 1, 30]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])

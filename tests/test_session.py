"""Tests for temporary Spark config overrides and concurrent actions."""

from __future__ import annotations

import time
from functools import partial

import pytest

from twinreel.session import settings, run_concurrently

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def test_config_is_restored_after_concurrent_overrides(spark):
    def read_with_override(delay_seconds, hold_seconds):
        time.sleep(delay_seconds)
        with settings(spark, {AQE_ENABLED_KEY: "false"}):
            time.sleep(hold_seconds)
            return spark.conf.get(AQE_ENABLED_KEY)

    assert run_concurrently(
        spark,
        [partial(read_with_override, 0, 0.2), partial(read_with_override, 0.1, 0.2)],
    ) == ["false", "false"]
    assert spark.conf.get(AQE_ENABLED_KEY, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed == ["slow"]

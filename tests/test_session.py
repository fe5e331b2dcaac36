from types import SimpleNamespace

import pytest

from spendloom.session import (
    ADAPTIVE_SETTINGS,
    SKEWED_BLOCK_FACTOR,
    apply_defaults,
    map_concurrently,
)


def test_apply_defaults_preserves_explicit_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(config_key, "128MB")
    apply_defaults(session)
    assert {
        name: session.conf.get(name) for name in ADAPTIVE_SETTINGS
    } == ADAPTIVE_SETTINGS | {config_key: "128MB"}


def test_warns_when_skewed_block_factor_is_unset_with_many_shuffle_partitions(spark):
    assert spark.conf.get(SKEWED_BLOCK_FACTOR) == "5"
    stub_session = SimpleNamespace(
        conf=ADAPTIVE_SETTINGS | {"spark.sql.shuffle.partitions": "20000"}
    )
    with pytest.warns(UserWarning, match=SKEWED_BLOCK_FACTOR):
        apply_defaults(stub_session)


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor):
        results.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [5, 10]

"""Test that temporary option overrides restore the original session config."""

from contextlib import ExitStack

import pytest

from tablelearn.operators.options import session_option, cap_size_option

PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(
    "own, inside", [("64MB", 8 << 20), ("16k", 16 << 10), ("900b", 900)]
)
def test_size_option_is_only_lowered_and_is_restored_on_error(
    spark, configure, own, inside
):
    configure(PARTITION_SIZE_KEY, own)
    with pytest.raises(KeyError), cap_size_option(spark, PARTITION_SIZE_KEY, 8 << 20):
        assert spark.conf.get(PARTITION_SIZE_KEY) == str(inside)
        raise KeyError
    assert spark.conf.get(PARTITION_SIZE_KEY) == own


def test_override_persists_until_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session_option(spark, PARTITION_SIZE_KEY, 1_000))
        with session_option(spark, PARTITION_SIZE_KEY, 2_000):
            outer_stack.close()
            assert spark.conf.get(PARTITION_SIZE_KEY) == "2000"
    assert spark.conf.getAll == original_conf

from unittest.mock import patch

import pytest

from stocktide.session import (
    get_shuffle_partitions,
    tune_shuffle_partitions,
    with_defaults,
)
from stocktide.storage.files import FileSystem


@pytest.fixture
def untuned(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    return session


def test_small_input_uses_one_partition_per_core(untuned, awkward_dir):
    tune_shuffle_partitions(untuned, awkward_dir)
    assert get_shuffle_partitions(untuned) == untuned.sparkContext.defaultParallelism


@pytest.mark.parametrize(("terabytes", "partitions"), [(1, 8192), (100, 50_000)])
def test_partitions_scale_with_input_size_up_to_limit(
    untuned, awkward_dir, terabytes, partitions
):
    with patch.object(FileSystem, "size", return_value=terabytes * 2**40):
        tune_shuffle_partitions(untuned, awkward_dir)
    assert get_shuffle_partitions(untuned) == partitions


def test_explicit_partition_count_is_preserved(spark, awkward_dir):
    tune_shuffle_partitions(spark, awkward_dir)
    assert get_shuffle_partitions(spark) == 4


def test_defaults_apply_only_to_unset_configs_and_revert_on_exit(spark, untuned):
    defaults = {"spark.sql.shuffle.partitions": "7"}
    with with_defaults(spark, defaults), with_defaults(untuned, defaults):
        assert (get_shuffle_partitions(spark), get_shuffle_partitions(untuned)) == (
            4,
            7,
        )
    assert (get_shuffle_partitions(spark), get_shuffle_partitions(untuned)) == (4, 200)

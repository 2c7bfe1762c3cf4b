"""Tests for disk cleanup of intermediate tables."""

from homelake.sources.scratch import _SHUFFLE_CLEANUP_KEY, store, stored
from homelake.sources.storage import Folder
from tests.comparing import values


def test_stored_context_deletes_only_its_own_table_and_preserves_config(spark):
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    with stored(spark.range(3).repartition(2), "numbers") as numbers_df:
        files = numbers_df.inputFiles()
        doubled_df = store(numbers_df.selectExpr("2 * id AS id"), "numbers")
    assert files and not any(Folder(spark, file).exists() for file in files)
    assert values(doubled_df, "id") == [0, 2, 4]
    assert spark.conf.get(_SHUFFLE_CLEANUP_KEY) == original_setting

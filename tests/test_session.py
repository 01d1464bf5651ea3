"""Settings that keep one task's share of the data small."""

from receivo.session import configure


def test_tasks_do_not_grow_with_the_input(spark):
    """A task groups or sorts rows in about seven times their shuffled size, and Parquet files unpack to several times theirs."""
    configure(spark, large_scale=False)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"

"""Tests for salted joins, scratch storage and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quilate.core import scratch, skew
from quilate.core.folders import ReadOnlyPath, NumberedFolders
from quilate.core.parallel import run_concurrently, repartition_if_few_files
from quilate.core.skew import hot_key_slices, many_to_many_left_join, skew_safe_join
from quilate.errors import ConfigurationError, MissingInputError
from quilate.sources.sinks import write_version
from quilate.sources.versioned import VersionedTable
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    get_physical_plan,
    session_settings,
    collect_tuples,
)


def create_skewed_df(spark, num_rows, value_col):
    """Create a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id END AS key"
    return spark.range(num_rows, numPartitions=1 + num_rows // 1000).selectExpr(
        key_expr, f"id AS {value_col}"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = create_skewed_df(spark, 400, "fact")
    lookup_df = create_skewed_df(spark, 6, "value")
    salted_df = skew_safe_join(facts_df, lookup_df, ["key"], how, spread_by=["fact"])
    assert to_multiset(salted_df) == to_multiset(facts_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_keeps_all_pairs_when_both_sides_are_skewed(spark):
    left_df = create_skewed_df(spark, 100, "a")
    right_df = create_skewed_df(spark, 60, "b")
    salted_df = many_to_many_left_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert to_multiset(salted_df) == to_multiset(left_df.join(right_df, "key", "left"))


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_detects_hot_keys_once_per_side(spark, monkeypatch):
    profiled_dfs = []
    monkeypatch.setattr(
        skew, "hot_key_slices", lambda df, key: profiled_dfs.append(df) or {}
    )
    left_df = create_skewed_df(spark, 100, "a")
    right_df = create_skewed_df(spark, 60, "b")
    many_to_many_left_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert profiled_dfs == [left_df, right_df]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "spread_by", ["fact", "key"], ids=["distinct rows", "identical rows"]
)
def test_salting_distributes_hot_key_across_partitions(spark, spread_by):
    facts_df = create_skewed_df(spark, 64_000, "fact")
    lookup_df = spark.range(10).toDF("key")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, settings):
        assert len(hot_key_slices(facts_df, ["key"])) == 2
        joined_df = skew_safe_join(
            facts_df, lookup_df, ["key"], "left", spread_by=[spread_by]
        )
        rows_per_partition = to_multiset(joined_df.select(spark_partition_id()))
    assert (
        rows_per_partition.total() == 64_000
        and max(rows_per_partition.values()) < 64_000 / 10
    )


def test_small_lookup_is_explicitly_broadcast(spark):
    facts_df = create_skewed_df(spark, 10, "fact")
    lookup_df = spark.range(10).toDF("key")
    joined_df = skew_safe_join(
        facts_df, lookup_df, ["key"], "left_semi", spread_by=["fact"]
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    facts_df = create_skewed_df(spark, 10, "fact")
    materialized_df = scratch.materialize(
        spark.range(100).selectExpr("id AS key", "space(1000000) AS text")
    )
    for lookup_df, expect_broadcast in [
        (materialized_df, False),
        (materialized_df.select("key"), True),
    ]:
        joined_df = skew.size_aware_join(
            facts_df, lookup_df, ["key"], "left", spread_by=["fact"]
        )
        assert (
            scratch.is_broadcastable(lookup_df)
            and ("Broadcast" in get_physical_plan(joined_df)) == expect_broadcast
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).inputFiles()
        )
    assert not ReadOnlyPath(spark, scoped_files[0]).exists()
    assert unscoped_df.count() == 3


def test_scratch_does_not_fall_back_to_local_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert versioned_table.read().isEmpty()
    versioned_table.publish(spark.range(3))
    fail_on_last_row_expr = "if(id < 99, id, raise_error('made up for the test')) AS id"
    failing_df = spark.range(100).selectExpr(fail_on_last_row_expr)
    with pytest.raises(Exception, match="made up for the test"):
        versioned_table.publish(failing_df)
    assert versioned_table.versions() == [1] and versioned_table.read().count() == 3


def test_new_version_can_be_derived_from_current_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    versioned_table.publish(spark.range(1))
    versioned_table.publish(versioned_table.read().selectExpr("id + 1 AS id"))
    assert [
        collect_tuples(versioned_table.read(n)) for n in versioned_table.versions()
    ] == [[(0,)], [(1,)]]
    with pytest.raises(MissingInputError):
        versioned_table.read(9)


def test_conflicting_write_fails_without_corrupting_committed_version(spark, tmp_path):
    folders = NumberedFolders(spark, str(tmp_path), "version")
    with pytest.raises(FileExistsError), folders.adding(1) as staging_path:
        spark.range(5).write.parquet(staging_path)
        write_version(spark.range(2), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_write_version_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    assert [
        write_version(spark.range(1), str(tmp_path), "csv")[-1] for _ in range(2)
    ] == ["1", "2"]
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_is_correct_with_hot_keys_from_another_dataframe(spark):
    facts_df = create_skewed_df(spark, 400, "fact")
    lookup_df = create_skewed_df(spark, 6, "value")
    hot_key_source_df = spark.range(50).select(lit(3).cast("long").alias("key"))
    salted_df = skew_safe_join(
        facts_df, lookup_df, ["key"], "left", ["fact"], hot_as=hot_key_source_df
    )
    assert to_multiset(salted_df) == to_multiset(
        facts_df.join(lookup_df, "key", "left")
    )


def test_repartitions_only_when_input_has_too_few_splits(spark, tmp_path):
    def create_parquet_df(num_files):
        spark.range(500, numPartitions=num_files).write.parquet(
            str(tmp_path / str(num_files))
        )
        return spark.read.parquet(str(tmp_path / str(num_files)))

    parallelism = spark.sparkContext.defaultParallelism
    single_file_df = create_parquet_df(1)
    multi_file_df = create_parquet_df(parallelism + 1)
    repartitioned_df = repartition_if_few_files(single_file_df)
    assert to_multiset(repartitioned_df) == to_multiset(single_file_df)
    assert (
        2 * repartitioned_df.select(spark_partition_id()).distinct().count()
        >= parallelism
    )
    assert repartition_if_few_files(multi_file_df) is multi_file_df
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        assert repartition_if_few_files(single_file_df) is single_file_df

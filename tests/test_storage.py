"""Tests for shared directories, partitioned tables and warehouse storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows_equal
from wardledger import workspace
from wardledger.folders import Folder
from wardledger.hospital import STAFFS, TABLES
from wardledger.sinks.catalog import register_tables
from wardledger.sinks.parts import AppendTable, SnapshotTable, UpsertTable, write_table
from wardledger.sinks.warehouse import Warehouse, create_warehouse
from wardledger.sources.files import many_small_files


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_directory_is_cleaned_up_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(KeyError), workspace.stage(spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and list(checkpoint_dir.glob("staged-*"))
        raise KeyError
    assert not list(checkpoint_dir.glob("staged-*"))


def test_many_small_files_restores_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.openCostInBytes"
    with many_small_files(session):
        assert session.conf.get(config_key, None)
    assert session.conf.get(config_key, None) is None

    session.conf.set(config_key, "1m")
    with many_small_files(session):
        pass
    assert session.conf.get(config_key) == "1m"


def test_partition_is_hidden_until_published_and_publish_is_idempotent(spark, tmp_path):
    table = AppendTable(Folder(spark, str(tmp_path)), "id bigint")
    table.append(spark.range(1), "first")
    draft = table.draft(spark.range(1, 3))
    retry_draft = table.draft(spark.range(7, 9))
    before_df = table.read()
    assert spark.read.parquet(str(tmp_path)).count() == 1

    table.publish(draft, "007")
    table.publish(retry_draft, "007")
    table.append(spark.range(5), "first")

    assert_rows_equal(table.read(), [(0, "first"), (1, "007"), (2, "007")])
    assert_rows_equal(
        before_df.groupBy().count().union(table.read().groupBy().count()), [(1,), (3,)]
    )
    assert not list(tmp_path.glob("_draft*"))


def test_append_rejects_path_traversal_in_partition_name(spark, tmp_path):
    with pytest.raises(ValueError):
        AppendTable(Folder(spark, str(tmp_path)), "id bigint").append(
            spark.range(1), "../other"
        )


def test_snapshot_can_be_replaced_by_self_referencing_query(spark, tmp_path):
    table = SnapshotTable(Folder(spark, str(tmp_path)), "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(1), 9)
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert (table.versions(), table.read().first().id, table.read(9).first().id) == (
        [9, 10],
        1,
        0,
    )


def test_upserts_are_compacted_to_limit_partitions_read(spark, tmp_path):
    schema = "id int, batch int"
    expected = {}
    history = []
    table = UpsertTable(Folder(spark, str(tmp_path)), schema, ["id"], fan_in=3)

    def build_updates(batch_id):
        return spark.sql(
            f"FROM VALUES (-1, {batch_id}), ({batch_id % 7}, {batch_id}) AS t(id, batch)"
        )

    assert table.read().isEmpty()
    for batch_id in range(13):
        history.append(list(expected.items()))
        table.update(build_updates(batch_id), batch_id)
        expected |= {-1: batch_id, batch_id % 7: batch_id}
    table.update(build_updates(8), 8)

    assert_rows_equal(table.read(), list(expected.items()))
    partitions_read = {Path(file).parent.name for file in table.read().inputFiles()}
    assert partitions_read == {"part=0-8", "part=9-11", "part=12"}
    for batch_id in (0, 2, 8, 9, 11):
        assert_rows_equal(table.read(before=batch_id), history[batch_id])


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), Folder(spark, str(tmp_path)))


def test_warehouse_lifecycle(spark, tmp_path):
    location, database = str(tmp_path), "life_cycle"
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, location)

    staff_df = spark.sql("SELECT 'An' AS staff_name, 1 AS staff_id, 'ignored' AS other")
    create_warehouse(spark, TABLES, location).append_rows(staff_df, STAFFS, "first")
    register_tables(create_warehouse(spark, TABLES, location), database)
    assert_rows_equal(spark.table(f"{database}.Staffs"), [(1, "An")])
    with pytest.raises(ValueError, match="other tables or rules"):
        create_warehouse(spark, [replace(STAFFS, assigned_key=False)], location)

    register_tables(
        create_warehouse(spark, TABLES, location, reset=True), database, replace=True
    )
    assert spark.table(f"{database}.Staffs").isEmpty()
    assert len(spark.catalog.listTables(database)) == 7


def test_register_tables_does_not_drop_existing_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.Staffs")
    with pytest.raises(ValueError, match="would lose data"):
        register_tables(
            create_warehouse(spark, TABLES, str(tmp_path)), "occupied", replace=True
        )
    assert spark.table("occupied.Staffs").count() == 3

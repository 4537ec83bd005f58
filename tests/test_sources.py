"""Tests for input discovery and reading, job output, the checkpoint directory and TableStore commits."""

from pathlib import Path

import pytest

from staywise.sources import scratch
from staywise.sources.output import JobOutput
from staywise.sources.schemas import CUSTOMERS, MEMBERS, USER_LOGS
from staywise.sources.store import TableStore
from staywise.sources.tables import find_table, read_table, create_small_dataframe
from tests.helpers import settings


def create_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_find_table_prefers_latest_versioned_export(spark, tmp_path):
    for filename in ("members.csv", "members_v2.csv", "members_v3.csv"):
        (tmp_path / filename).touch()
        assert find_table(spark, tmp_path, MEMBERS) == str(tmp_path / filename)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No user_logs table"):
        read_table(spark, tmp_path, USER_LOGS)


def test_missing_columns_are_reported_in_sorted_order(spark, tmp_path):
    (tmp_path / "members.csv").write_text("msno,gender\na,male\n")
    with pytest.raises(ValueError, match=r"\['bd', 'city', 'registered_via'\]"):
        read_table(spark, tmp_path, MEMBERS)


def test_csv_headers_and_values_are_conformed_to_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "customerID, MonthlyCharges ,tenure,is_churn,visits\nb,1.5,3.0,1,7\na,30d,2.5,0,8\n"
    )
    df = (
        read_table(spark, path, CUSTOMERS, required=["churn"])
        .orderBy("row_id")
        .drop("row_id")
    )
    assert df.columns == ["customer_id", "monthly_charges", "tenure", "churn", "visits"]
    assert df.collect() == [("b", 1.5, 3, "1", 7), ("a", None, None, "0", 8)]


def test_legacy_column_name_is_used_only_as_fallback(spark, tmp_path):
    (tmp_path / "both.csv").write_text("num_uniq,num_unq\n1,2\n")
    (tmp_path / "older.csv").write_text("num_uniq\n1\n")
    assert (
        read_table(spark, tmp_path / "both.csv", USER_LOGS, required=[]).first().num_unq
        == 2
    )
    assert (
        read_table(spark, tmp_path / "older.csv", USER_LOGS, required=[])
        .first()
        .num_unq
        == 1
    )


def test_csv_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    table_dir = tmp_path / "user_logs.csv"
    table_dir.mkdir()
    (table_dir / "1.csv").write_text("num_25,num_50\n1,2\n")
    (table_dir / "2.csv").write_text("num_50,num_25\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, table_dir, USER_LOGS, required=[]).collect()


def test_csv_row_ids_follow_file_order_regardless_of_file_size(spark, tmp_path):
    table_dir = tmp_path / "members.csv"
    table_dir.mkdir()
    for part, cities in enumerate([range(2), range(2, 900), range(900, 950)]):
        (table_dir / f"part-{part}.csv").write_text(
            "msno,city\n" + "".join(f"same,{city}\n" for city in cities)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        rows = (
            read_table(spark, table_dir, MEMBERS, required=[])
            .select("row_id", "city")
            .collect()
        )
    assert sorted(rows) == [(row_id, str(row_id)) for row_id in range(950)]


def test_write_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    job_output = JobOutput(spark, tmp_path, "job")
    job_output.write("table", create_key_value_df(spark, ("a", 1), ("b", 2)))
    assert job_output.write(
        "table", create_key_value_df(spark, ("c", 3))
    ).collect() == [("c", 3)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.get_checkpoint_dir(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_stage_and_measure_reports_uncompressed_size(spark):
    _, size_bytes = scratch.stage_and_measure(
        spark.range(1000).selectExpr("repeat('x', 1000) AS text")
    )
    assert size_bytes > 1_000_000


def test_upserts_keep_latest_row_per_key_after_compaction(spark, tmp_path):
    expected = {}
    for value in range(11):
        updates = {None: value, f"k{value % 4}": value}
        with TableStore(spark, tmp_path).change() as txn:
            txn.upsert("table", create_key_value_df(spark, *updates.items()), ["key"])
        expected |= updates
    stored_df = TableStore(spark, tmp_path).read("table")
    assert dict(stored_df.collect()) == expected
    assert stored_df.count() == len(expected)
    assert len({Path(path).parent for path in stored_df.inputFiles()}) < 5


def test_small_appends_are_compacted_without_rewriting_large_directory(spark, tmp_path):
    def get_data_dirs():
        return {
            Path(path).parent
            for path in TableStore(spark, tmp_path).read("table").inputFiles()
        }

    for df in [
        spark.range(100_000).selectExpr("xxhash64(id) AS id"),
        *[spark.range(1, numPartitions=1)] * 18,
    ]:
        with TableStore(spark, tmp_path).change() as txn:
            txn.append("table", df)
        assert len(get_data_dirs()) <= 8
    assert min(get_data_dirs()).name.startswith("0000000001-")
    assert TableStore(spark, tmp_path).read("table").count() == 100_018


def test_failed_transaction_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.change() as txn:
        txn.append("first", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.change("delivery") as txn:
        txn.append("first", create_key_value_df(spark, ("b", 2)))
        txn.append("second", create_key_value_df(spark, ("c", 3)))
        raise KeyboardInterrupt
    for snapshot in (store, TableStore(spark, tmp_path)):
        assert snapshot.read("first").collect() == [("a", 1)]
        assert not snapshot.has_table("second")
        assert not snapshot.has_applied("delivery")


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    with first_writer.change() as txn:
        txn.append("table", create_key_value_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError), second_writer.change() as txn:
        txn.append("table", create_key_value_df(spark, ("b", 2)))
    assert TableStore(spark, tmp_path).read("table").collect() == [("a", 1)]

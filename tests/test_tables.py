import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_from_unix_date, raise_error, when

from plumeline import scratch
from plumeline.folders import Folder
from plumeline.sinks.tables import DailyTable, Table
from tests.rows import values


def make_daily_df(spark, rows):
    df = spark.createDataFrame(rows, "id int, value string, day int")
    return df.withColumn("day", date_from_unix_date("day"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    entries_before = [entry.name for entry in tmp_path.iterdir()]
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(
                when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
            )
        )
    assert values(table.read(), "id") == [0, 1]
    assert [entry.name for entry in tmp_path.iterdir()] == entries_before


def test_parquet_read_returns_current_rows_and_writer_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("not the table's")
    Table(spark, str(tmp_path)).replace(spark.range(100, 101))
    previous_writer_files = {file.name for file in tmp_path.glob("part-*")}
    table = Table(spark, str(tmp_path))
    for size in range(6):
        table.replace(spark.range(size))
    assert (
        spark.read.parquet(str(tmp_path)).orderBy("id").collect()
        == spark.range(5).collect()
    )
    assert {
        file.name for file in tmp_path.glob("_superseded/*/old/part-*")
    } == previous_writer_files
    assert (tmp_path / "_notes.txt").exists()


@pytest.mark.parametrize("moves", range(7))
def test_write_interrupted_between_moves_is_recovered_or_has_no_effect(
    spark, tmp_path, moves
):
    DailyTable(spark, str(tmp_path)).replace(
        make_daily_df(spark, [(1, "old", 1), (2, "old", 2), (3, "old", 3)])
    )
    original_move = Folder.move_to
    allowed_moves = iter(range(moves))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "move_to",
            lambda folder, target: (next(allowed_moves), original_move(folder, target)),
        )
        DailyTable(spark, str(tmp_path)).replace_days(
            make_daily_df(spark, [(1, "new", 1), (2, "new", 2)])
        )
    DailyTable(spark, str(tmp_path)).append(
        make_daily_df(spark, [(4, "added", 2)]), "next"
    )
    expected_value = "new" if moves else "old"
    stored_rows = values(spark.read.parquet(str(tmp_path)), "id", "value")
    assert stored_rows == [
        (1, expected_value),
        (2, expected_value),
        (3, "old"),
        (4, "added"),
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_replace_days_overwrites_only_given_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.replace_days(make_daily_df(spark, []))
    assert table.read().columns == ["id", "value", "day"] and table.read().isEmpty()
    table.replace_days(
        make_daily_df(spark, [(1, "old", 1), (2, "old", 2), (3, "old", 2)])
    )
    table.replace_days(make_daily_df(spark, [(2, "new", 2), (4, "new", 3)]))
    assert values(table.read(), "id", "value") == [(1, "old"), (2, "new"), (4, "new")]


def test_merge_upserts_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.replace_days(
        make_daily_df(spark, [(1, "old", 1), (2, "old", 2), (3, "old", 2)])
    )
    files_before = set(tmp_path.glob("day=*/part-*"))
    table.merge(make_daily_df(spark, [(2, "new", 2), (4, "new", 2)]), ["id"])
    assert values(table.read(), "id", "value") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (4, "new"),
    ]
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.glob("day=*/part-*"))
    } == {"day=1970-01-03"}


def test_missing_partitions_read_as_empty_and_unpartitioned_files_are_rejected(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path / "daily"))
    df = make_daily_df(spark, [(1, "kept", 1)])
    table.append(df, "first")
    assert [
        table.read_days(days).count()
        for days in (["1970-01-02", "1999-01-01"], ["1999-01-01"])
    ] == [1, 0]
    df.write.parquet(str(tmp_path / "loose"))
    with pytest.raises(ValueError, match="must be partitioned by day"):
        DailyTable(spark, str(tmp_path / "loose")).append(df, "first")


def test_append_is_idempotent_per_entry(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for entry in ("a", "b", "a"):
        table.append(spark.range(2), entry)
    assert values(table.read(), "id") == [0, 0, 1, 1]


def test_materialize_writes_to_shared_root(spark):
    root = scratch.get_shared_root(spark).removeprefix("file:")
    assert all(
        root in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_root_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(spark)

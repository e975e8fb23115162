from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, when

from monthwise.operators.merge import LatestVersionTable, insert_new_rows
from monthwise.operators.skew import narrowed_to
from monthwise.storage.folders import Journal
from monthwise.storage.scratch import materialize, create_scratch_folder
from monthwise.storage.tables import SavedTable, collect_partition_values, save_table
from tests.support.build import make_df, month
from tests.support.compare import assert_rows_equal

JANUARY = month("2020-01")
FEBRUARY = month("2020-02")


def make_dated_df(spark, *rows):
    return make_df(spark, "date date, n int", rows)


def test_save_table_overwrites_previous_run(spark, folder):
    first_df = save_table(make_dated_df(spark, (JANUARY, 1)), folder.path, "t")
    assert_rows_equal(
        save_table(make_dated_df(spark, (FEBRUARY, 2)), folder.path, "t"),
        [(FEBRUARY, 2)],
    )
    assert_rows_equal(first_df, [(JANUARY, 1)])
    assert len(SavedTable(folder / "t").unused_folders()) == 1


def test_direct_parquet_read_cannot_mix_table_versions(spark, folder):
    for n in (1, 2):
        save_table(make_dated_df(spark, (JANUARY, n)), folder.path, "t")
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet((folder / "t").path, recursiveFileLookup=True)
    assert pyarrow.dataset.dataset((folder / "t").path).files == []
    assert_rows_equal(
        spark.read.parquet(*SavedTable(folder / "t").paths()), [(JANUARY, 2)]
    )


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_append_batch_compacts_and_is_idempotent(
    spark, folder, monkeypatch, partition_by
):
    monkeypatch.setattr("monthwise.storage.tables.WRITES_PER_MERGE", 3)
    table = SavedTable(folder, partition_by)
    rows = [(JANUARY if n else None, n) for n in range(11)]
    for batch_id in [*range(11), 10]:
        table.append_batch(make_dated_df(spark, rows[batch_id]), batch_id)
        assert len(table.paths()) <= 5
    assert len(table.paths()) == 3
    assert_rows_equal(table.read(), rows)


def test_journal_returns_latest_entry(folder):
    journal = Journal(folder)
    for number in range(1, 20):
        journal.add({}, after=journal.latest())
        assert journal.latest() == {"number": number}


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = SavedTable(folder)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).select(
                when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
            )
        )
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_partitions_are_read_and_overwritten_independently(spark, folder):
    table = SavedTable(folder, partition_by="date")
    early_date = date(202, 3, 1)
    df = make_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3), (early_date, 4))
    table.replace(df)
    assert_rows_equal(
        table.read(collect_partition_values(df.filter("n > 2"), "date")),
        [(None, 3), (early_date, 4)],
    )
    files_before = table.read({"0202-03-01"}).inputFiles()

    table.replace_partitions(
        make_dated_df(spark, (JANUARY, 10)), {"2020-01-01", "2020-02-01"}
    )
    assert_rows_equal(table.read(), [(JANUARY, 10), (None, 3), (early_date, 4)])
    assert table.read({"0202-03-01"}).inputFiles() == files_before
    assert table.read({"2020-02-01"}).dtypes == df.dtypes


def test_write_rejects_mismatched_schema_or_partitioning(spark, folder):
    SavedTable(folder).replace(make_dated_df(spark, (JANUARY, 1)))
    with pytest.raises(ValueError, match="holds struct<date:date,n:int>"):
        SavedTable(folder).append(spark.range(1))
    with pytest.raises(ValueError, match="is partitioned by None"):
        SavedTable(folder, partition_by="date").replace(
            make_dated_df(spark, (JANUARY, 1))
        )


def test_journal_rejects_conflicting_commit(folder):
    journal = Journal(folder)
    journal.add({"by": "first"}, after=None)
    with pytest.raises(FileExistsError):
        journal.add({"by": "second"}, after=None)
    assert journal.latest()["by"] == "first"


def mock_cluster_session(settings: dict):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert create_scratch_folder(configured_session).path.startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session({}))


def test_materialize_reads_back_from_parquet(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert Path(materialized_df.inputFiles()[0]).suffix == ".parquet"


def test_insert_new_rows_skips_duplicates(spark, folder):
    table = SavedTable(folder, partition_by="date")
    insert_new_rows(
        table, make_dated_df(spark, (JANUARY, 1), (JANUARY, 1), (None, None)), load=1
    )
    for load_id in (2, 3):
        insert_new_rows(
            table,
            make_dated_df(spark, (JANUARY, 1), (JANUARY, None), (None, None)),
            load=load_id,
        )
    assert_rows_equal(
        table.read(), [(JANUARY, 1, 1), (JANUARY, None, 2), (None, None, 1)]
    )


def test_upsert_keeps_all_rows_of_latest_version_per_key(spark, folder):
    store = LatestVersionTable(folder, ["key"], ["version"])
    schema = "key string, version int, value int"
    store.upsert(
        make_df(
            spark, schema, [("a", 1, 10), ("a", 1, 11), ("b", 5, 20), (None, 1, 30)]
        )
    )
    store.upsert(
        make_df(
            spark,
            schema,
            [("a", 2, None), ("b", 4, 21), (None, 2, 31), ("c", 1, 40), ("c", 1, 41)],
        )
    )
    assert_rows_equal(
        store.read(),
        [("a", 2, None), ("b", 5, 20), (None, 2, 31), ("c", 1, 40), ("c", 1, 41)],
    )

    files_before = sorted(store.read().inputFiles())
    store.upsert(make_df(spark, schema, [("a", 1, 10), ("b", 5, 20)]))
    assert sorted(store.read().inputFiles()) == files_before


def test_upsert_writes_only_newer_rows_and_compaction_drops_superseded_rows(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("monthwise.storage.tables.WRITES_PER_MERGE", 3)
    store = LatestVersionTable(folder, ["id"], ["version"])
    store.upsert(spark.range(100).selectExpr("id", "1 AS version"))
    initial_paths = set(store.table.paths())
    store.upsert(spark.range(100).selectExpr("id", "if(id = 7, 2, 1) AS version"))
    assert_rows_equal(
        spark.read.parquet(*set(store.table.paths()) - initial_paths), [(7, 2)]
    )

    store.upsert(spark.range(7, 8).selectExpr("id", "3 AS version"))
    assert_rows_equal(
        store.table.read().drop("bucket"),
        [(key, 3 if key == 7 else 1) for key in range(100)],
    )


def test_small_insert_prefilters_existing_rows(spark, folder, monkeypatch):
    table = SavedTable(folder, partition_by="date")
    prefiltered_dfs = []
    insert_new_rows(
        table, make_dated_df(spark, *[(JANUARY, n) for n in [*range(500), None]])
    )

    def spy_narrowed_to(*args):
        prefiltered_dfs.append(narrowed_to(*args))
        return prefiltered_dfs[-1]

    monkeypatch.setattr("monthwise.operators.merge.narrowed_to", spy_narrowed_to)
    insert_new_rows(
        table, make_dated_df(spark, (JANUARY, 3), (JANUARY, None), (JANUARY, 900))
    )
    assert_rows_equal(prefiltered_dfs[0], [(JANUARY, 3), (JANUARY, None)])

    monkeypatch.setattr("monthwise.operators.skew.fits_in_broadcast", lambda _: False)
    insert_new_rows(table, make_dated_df(spark, (JANUARY, 900), (JANUARY, 901)))
    assert table.read().count() == 503

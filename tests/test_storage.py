"""Tests for scratch folders, file staging and stored tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortloom.operators.salting import balanced_join
from cohortloom.sources.csv_exports import stage_files
from cohortloom.storage.folders import materialize, scratch_scope, shared_folder
from cohortloom.storage.tables import (
    COMPACTION_FOLDERS,
    KeyedTable,
    StoredTable,
    current_version,
    new_version,
)
from tests.building import table
from tests.comparing import assert_same_rows


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(unscoped_df).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists() and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_stage_files_round_trips_urls_and_content(spark, tmp_path):
    urls = [
        "",
        ".",
        "../../x",
        "_hidden",
        "a b+c%2F*[1]",
        "é/url=",
        "a.gz",
        "x.bin",
        "y" * 160,
        "y" * 160 + "._" * 300,
    ]
    rows = [(url, bytes([index, 0, 255])) for index, url in enumerate(urls)] + [
        ("null", None),
        ("empty", b""),
    ]
    files_df = table(spark, "export_files", rows)
    assert_same_rows(stage_files(files_df, str(tmp_path / "files")), files_df)
    staged_contents = [
        path.read_bytes() for path in (tmp_path / "files").rglob("*") if path.is_file()
    ]
    assert sorted(staged_contents) == [content for _, content in rows if content]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (1, 2, 1):
        StoredTable(spark, str(tmp_path)).append(spark.range(3), batch_id)
    assert StoredTable(spark, str(tmp_path)).read().count() == 6


def test_failed_replace_preserves_previous_data(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        stored_table.replace(
            spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()), batch=1
        )
    assert stored_table.read().count() == 3 and not stored_table.has_batch(1)


def test_merge_rewrites_only_affected_shards(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), shard=F.col("id") % 3)
    stored_table.replace(spark.range(6))
    folders_before = stored_table.folders()
    stored_table.merge(
        spark.range(4, 8, 3),
        lambda existing_df, new_df: existing_df.union(new_df).distinct(),
    )
    assert sorted(
        Path(folder).name
        for folder in stored_table.folders()
        if folder in folders_before
    ) == ["shard=0", "shard=2"]
    assert sorted(key for (key,) in stored_table.read().collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
    ]


def test_compaction_merges_small_folders_and_skips_full_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortloom.storage.tables.COMPACTION_FOLDERS", 2)
    stored_table = StoredTable(spark, str(tmp_path))
    added_folders = []
    total_rows = 0
    for batch_id, batch_size in enumerate([300_000, 1, 300_000, 100, 300_000]):
        batch_df = spark.range(total_rows, total_rows + batch_size).withColumn(
            "text", F.sha2(F.col("id").cast("string"), 512)
        )
        stored_table.append(batch_df, batch_id)
        added_folders.append(stored_table.folders()[-1])
        total_rows += batch_size
    assert [folder in stored_table.folders() for folder in added_folders] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert len(stored_table.folders()) == 4
    assert stored_table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        total_rows,
        total_rows,
    )


def test_compaction_includes_full_folders_when_combine_is_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortloom.storage.tables.COMPACTION_FOLDERS", 2)
    monkeypatch.setattr("cohortloom.storage.tables.FULL_FOLDER_BYTES", 1)
    stored_table = StoredTable(spark, str(tmp_path), combine=lambda df: df.distinct())
    for batch_id in range(3):
        stored_table.append(spark.range(3), batch_id)
    assert (
        spark.read.parquet(*stored_table.folders()).count() == 6
        and stored_table.read().count() == 3
    )


def test_compacts_small_batches_without_rewriting_base_or_restoring_deleted_rows(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], cluster=F.col("id"))
    expected = dict.fromkeys(range(20_000), -1)
    keyed_table.upsert(spark.range(20_000).withColumn("batch", F.lit(-1)))
    (base_folder,) = keyed_table.folders()
    for batch_id in range(COMPACTION_FOLDERS + 2):
        keyed_table.upsert(
            spark.range(batch_id, batch_id + 3).withColumn("batch", F.lit(batch_id)),
            batch_id,
            F.col("id") == batch_id,
        )
        expected |= {batch_id + 1: batch_id, batch_id + 2: batch_id}
        del expected[batch_id]
    assert sorted(keyed_table.read().collect()) == sorted(expected.items())
    assert sorted(
        keyed_table.lookup(materialize(spark.range(0, 30, 10)), ["id"]).collect()
    ) == [(10, 9), (20, -1)]
    assert keyed_table.folders()[0] == base_folder and len(keyed_table.folders()) == 4
    assert len(list(tmp_path.glob("_commits/*.json"))) == 4 and keyed_table.has_batch(0)


def test_lookup_deduplicates_keys_before_join(spark, tmp_path, monkeypatch):
    stored_table = StoredTable(spark, str(tmp_path), cluster=F.col("id"))
    key_counts = []

    def spy_join(df, keys_df, *args):
        key_counts.append(keys_df.count())
        return balanced_join(df, keys_df, *args)

    monkeypatch.setattr("cohortloom.storage.tables.balanced_join", spy_join)
    stored_table.append(spark.range(10))
    lookup_keys_df = materialize(
        spark.range(50_000).select((F.col("id") % 2).alias("id"))
    )
    assert sorted(stored_table.lookup(lookup_keys_df, ["id"]).collect()) == [
        (0,),
        (1,),
    ] and key_counts == [2]


def test_large_lookup_filters_most_unmatched_rows_before_shuffle(
    unassisted, tmp_path, monkeypatch
):
    stored_table = StoredTable(unassisted, str(tmp_path), cluster=F.hash("id"))
    shuffled_row_counts = []

    def spy_join(df, *args):
        shuffled_row_counts.append(df.count())
        return balanced_join(df, *args)

    monkeypatch.setattr("cohortloom.storage.tables.balanced_join", spy_join)
    stored_table.append(unassisted.range(120_000))
    lookup_keys_df = materialize(
        unassisted.range(0, 120_000, 20).select(F.col("id").cast("int"))
    )
    assert sorted(
        key for (key,) in stored_table.lookup(lookup_keys_df, ["id"]).collect()
    ) == list(range(0, 120_000, 20))
    assert shuffled_row_counts[0] < 7000


def test_failed_write_preserves_previous_version(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as first_version:
        spark.range(3).write.parquet(first_version)
    with pytest.raises(InterruptedError), new_version(spark, str(tmp_path)):
        raise InterruptedError
    assert current_version(spark, str(tmp_path)) == first_version


def test_writer_removes_only_its_own_superseded_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortloom.storage.tables.READER_GRACE_SECONDS", 0)
    previous_writer, current_writer, folders = (
        StoredTable(spark, str(tmp_path)),
        StoredTable(spark, str(tmp_path)),
        [],
    )
    for writer in (previous_writer, current_writer, current_writer, current_writer):
        writer.replace(spark.range(3))
        folders += writer.folders()
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]

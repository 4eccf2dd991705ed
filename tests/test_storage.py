"""Snapshots survive a stop at any step; reads notice files that lack a column."""

import pytest
from pyspark.sql import DataFrameWriter

from fileledger.plans import snapshot
from fileledger.sources import snapshots
from fileledger.sources.readers import SchemaMismatch, load_ledger_database, read_table
from fileledger.sources.snapshots import commit_version, current_version, read_current, read_version
from tests.builders import O1, P1, U1, U2, base_ledger, frame, inbound_row, ledger


@pytest.mark.parametrize("step", ["parquet", "text"])
def test_a_stop_loses_no_committed_row(spark, scratch, monkeypatch, step):
    root = f"{scratch}/inbound"
    rows = [inbound_row(f"K{i}", O1, P1) for i in range(4)]
    feeds = [ledger(spark, inbound_files=part).inbound_files for part in (rows[:2], rows[2:])]
    assert snapshot.upsert_into(root, feeds[0], "inbound") == 1
    write = getattr(DataFrameWriter, step)

    def stopped(self, path, *args, **options):
        if step == "parquet":
            write(self, path, *args, **options)
        raise RuntimeError("stopped")

    with monkeypatch.context() as during:
        during.setattr(DataFrameWriter, step, stopped)
        with pytest.raises(RuntimeError):
            snapshot.upsert_into(root, feeds[1], "inbound")
    assert current_version(spark, root) == 1 and read_current(spark, root).count() == 2
    assert snapshot.upsert_into(root, feeds[1], "inbound") == 2
    assert read_current(spark, root).count() == 4
    assert read_version(spark, root, 1).count() == 2


def test_readers_see_all_ledger_tables_of_one_version(spark, scratch, monkeypatch):
    first, second = (base_ledger(spark, user_grants=[(user, O1, False)], inbound_files=[inbound_row(user, O1, P1)])
                     for user in (U1, U2))
    root, rejects = f"{scratch}/snapshot", f"{scratch}/rejects"

    def state():
        return [read_current(spark, f"{root}/{table}").first()[column] for table, column in (
            ("user_grants", "NaesbUserKey"), ("inbound_files", "InboundFileKey"))]

    assert snapshot.write_ledger_snapshot(first, root, rejects) == 1
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **options):
        if f"{root}/outbound_files" in path:
            raise RuntimeError("stopped")
        write(self, path, *args, **options)

    with monkeypatch.context() as during:
        during.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(RuntimeError):
            snapshot.write_ledger_snapshot(second, root, rejects)
    assert state() == [U1, U1]
    assert snapshot.write_ledger_snapshot(second, root, rejects) == 2
    assert state() == [U2, U2]
    # An upsert into one table makes a version that keeps the others.
    assert snapshot.upsert_into(f"{root}/inbound_files", first.inbound_files, "inbound") == 3
    assert read_current(spark, f"{root}/inbound_files").count() == 2
    assert read_current(spark, f"{root}/user_grants").first()["NaesbUserKey"] == U2


def test_no_writer_undoes_what_another_committed_meanwhile(spark, scratch, monkeypatch):
    root = f"{scratch}/inbound"
    feeds = [ledger(spark, inbound_files=[inbound_row(f"K{i}", O1, P1)]).inbound_files for i in range(3)]
    snapshot.upsert_into(root, feeds[0], "inbound")
    recorded, others = snapshots._recorded, [feeds[1]]

    def overtaken(*args):
        if others:
            snapshot.upsert_into(root, others.pop(), "inbound")
        return recorded(*args)

    monkeypatch.setattr(snapshots, "_recorded", overtaken)
    assert snapshot.upsert_into(root, feeds[2], "inbound") == 3
    assert {row["InboundFileKey"] for row in read_current(spark, root).collect()} == {"K0", "K1", "K2"}
    with pytest.raises(snapshots.SnapshotConflict):
        commit_version(feeds[0], root, after=2)


def test_only_a_missing_folder_means_no_snapshot(spark, scratch):
    assert read_current(spark, f"{scratch}/none") is None
    commit_version(spark.range(3), f"{scratch}/some")
    with pytest.raises(Exception, match="nosuchstore"):
        read_current(spark, f"nosuchstore://{scratch}/some")


@pytest.mark.parametrize("files", [1, 40])
def test_a_late_file_without_a_column_is_noticed(spark, scratch, monkeypatch, files):
    grants = frame(spark, "user_grants", [(U1, O1, False)])
    path = f"{scratch}/user_grants.parquet"
    spark.range(files).join(grants).drop("id").repartition(files).write.option("maxRecordsPerFile", 1).parquet(path)
    if files > 1:  # Executors read the footers, with no call to Spark for each file.
        monkeypatch.setattr("fileledger.sources.readers.ThreadPoolExecutor", None)
    assert read_table(spark, scratch, "user_grants").count() == files
    grants.drop("Inactive").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="Inactive is missing"):
        read_table(spark, scratch, "user_grants")


def test_the_ledger_is_loaded_from_a_database_in_one_call(spark, scratch):
    # Derby runs inside Spark's own process, so this works without executors elsewhere.
    url = f"jdbc:derby:{scratch}/ledger;create=true"
    given = base_ledger(spark, ledger_users=[(U1, "Ünïcode  ", "a@x.test ", "made-up", None)],
                        inbound_files=[inbound_row(f"K{i}", O1, P1, file_id=i, plaintext="é" * 9000)
                                       for i in range(9)])
    from fileledger.sources.readers import DATABASE_TABLES

    options = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    for name in DATABASE_TABLES:
        given.table(name).write.format("jdbc").options(url=url, dbtable=name, **options).save()
    pieces = {"inbound_files": dict(partition_column="InboundFileId", lower_bound=0, upper_bound=9,
                                    num_partitions=3)}
    loaded = load_ledger_database(spark, url, properties=options, partitioning=pieces)
    for name in DATABASE_TABLES:
        assert loaded.table(name).schema.simpleString() == given.table(name).schema.simpleString()
        assert sorted(map(str, loaded.table(name).collect())) == sorted(map(str, given.table(name).collect()))

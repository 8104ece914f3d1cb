"""A table that a stream appends to while its files are merged."""

import pytest

from pulseboard.streaming import jobs
from pulseboard.streaming.compaction import CompactedTable

SCHEMA = "id bigint, month int"


def arrive(spark, folder, ids):
    """Two input files: months 0 and 1, and rows without a month."""
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in ids], SCHEMA)
    rows.repartition(2).write.mode("append").parquet(folder)


def run_stream(spark, scratch):
    source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    jobs.start_table_stream(source, f"{scratch}/table", f"{scratch}/ckpt", ["month"], available_now=True).awaitTermination()


def test_merged_files_hold_every_row_once(spark, scratch, monkeypatch):
    table = CompactedTable(spark, f"{scratch}/table", f"{scratch}/merged", ("month",))
    ids = lambda: sorted((r["id"], r["month"]) for r in table.read().collect())
    expected = lambda n: [(i, None if i % 5 == 0 else i % 2) for i in range(n)]
    counts = lambda: {r["month"]: r["files"] for r in table.files().collect()}
    arrive(spark, f"{scratch}/in", range(40))
    run_stream(spark, scratch)
    assert ids() == expected(40) and min(counts().values()) >= 2

    def broken_off(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(CompactedTable, "_publish", broken_off)
        with pytest.raises(RuntimeError, match="made up"):
            table.compact()
    assert ids() == expected(40) and min(counts().values()) >= 2

    reading = table.read()  # begun before the files are merged
    table.compact()
    assert ids() == expected(40) and reading.count() == 40
    assert counts() == {0: 1, 1: 1, None: 1}
    before = table.file_list()
    table.compact()
    assert table.file_list() == before

    arrive(spark, f"{scratch}/in", range(40, 60))
    run_stream(spark, scratch)
    assert ids() == expected(60) and max(counts().values()) > 1
    table.compact()
    assert ids() == expected(60) and counts() == {0: 1, 1: 1, None: 1}


def test_large_partitions_keep_several_files(spark, scratch, monkeypatch):
    """Without the merging of small partitions, which would put rows this few into one file."""
    monkeypatch.setattr("pulseboard.streaming.compaction.FILE_BYTES", 1500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for i in range(6):
        spark.range(i * 100, i * 100 + 100).selectExpr("id", "0 month").coalesce(1).write.mode("append").partitionBy("month").parquet(f"{scratch}/table")
    table = CompactedTable(spark, f"{scratch}/table", f"{scratch}/merged", ("month",))
    allowed = table.files().first()["allowed"]
    table.compact()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 1 < table.files().first()["files"] <= allowed < 6
    assert table.read().select("id").distinct().count() == table.read().count() == 600

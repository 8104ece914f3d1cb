"""Merging the small files of a table that a stream keeps appending to.

The stream's own folder is never changed, as its commit log names its files. Merged files
go to a second folder, and a list there says which files they are and which of the
stream's files they replace. A new list is one new file, so it is there whole or not at
all. Readers take the newest list and add whatever else the stream has written: they see
every row once at any moment. A run that breaks off leaves files that no list names.
Nothing is deleted.
"""

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A partition may keep one more file for every full so many bytes.
FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class FileList:
    """The merged files of one version, and the stream's files that they replace."""

    version: int = 0
    merged: frozenset = frozenset()
    replaced: frozenset = frozenset()


@dataclass(frozen=True)
class CompactedTable:
    """A stream's Parquet table in `source`, partitioned by `keys`, and its merged files in `target`.

    Any number of readers, but one compaction at a time."""

    spark: SparkSession
    source: str
    target: str
    keys: tuple

    def file_list(self) -> FileList:
        try:
            lists = self.spark.read.parquet(f"{self.target}/lists")
        except AnalysisException:
            return FileList()
        newest = lists.agg(F.max("version")).first()[0]
        rows = lists.where(F.col("version") == newest).collect()  # one row per file, like Spark's own file index
        paths = {kind: frozenset(r["path"] for r in rows if r["kind"] == kind) for kind in ("merged", "replaced")}
        return FileList(newest, **paths)

    def _rows(self, among: set | None = None) -> DataFrame:
        """The table's rows with their file in `_file`: of all current files, or of those `among` them."""
        stream, known = self.spark.read.parquet(self.source), self.file_list()
        sources = [(self.source, set(stream.inputFiles()) - known.replaced), (f"{self.target}/data", known.merged)]
        rows = self.spark.createDataFrame([], stream.schema).withColumn("_file", F.lit(None).cast("struct<path:string,bytes:bigint>"))
        for base, files in sources:
            if files := sorted(files if among is None else files & among):
                part = self.spark.read.schema(stream.schema).option("basePath", base).parquet(*files)
                file = F.struct(F.input_file_name().alias("path"), F.col("_metadata.file_size").alias("bytes"))
                rows = rows.unionByName(part.select(*stream.columns, file.alias("_file")))
        return rows

    def read(self) -> DataFrame:
        """Every row of the table once, as of now."""
        return self._rows().drop("_file")

    def files(self) -> DataFrame:
        """For each partition: how many files it has, how many it may have, and their paths."""
        files = self._rows().select(*self.keys, "_file").distinct().groupBy(*self.keys)
        allowed = (1 + F.floor(F.sum("_file.bytes") / FILE_BYTES)).alias("allowed")
        return files.agg(F.count("*").alias("files"), allowed, F.collect_list("_file.path").alias("paths"))

    def compact(self) -> None:
        """Merges the files of every partition that has more of them than it may."""
        known = self.file_list()
        crowded = self.files().where("files > allowed").collect()  # one row per partition
        if not crowded:
            return
        old = {path for r in crowded for path in r["paths"]}
        rows = self._rows(among=old).drop("_file")
        sizes = self.spark.createDataFrame([(r["allowed"], *[r[k] for k in self.keys]) for r in crowded], f"_allowed bigint, {', '.join(f'_{k} {rows.schema[k].dataType.simpleString()}' for k in self.keys)}")
        same = [rows[k].eqNullSafe(sizes[f"_{k}"]) for k in self.keys]
        # A large partition is dealt over as many tasks as it may have files.
        dealt = rows.join(sizes, same).withColumn("_part", F.pmod(F.xxhash64(*rows.columns), "_allowed"))
        folder = f"{self.target}/data/run=r{uuid.uuid4().hex}"
        dealt.repartition(*self.keys, "_part").select(*rows.columns).write.partitionBy(*self.keys).parquet(folder)
        merged = (known.merged - old) | set(self.spark.read.parquet(folder).inputFiles())
        self._publish(FileList(known.version + 1, frozenset(merged), known.replaced | (old - known.merged)))

    def _publish(self, files: FileList) -> None:
        rows = [(files.version, kind, path) for kind in ("merged", "replaced") for path in sorted(getattr(files, kind))]
        self.spark.createDataFrame(rows, "version bigint, kind string, path string").coalesce(1).write.mode("append").parquet(f"{self.target}/lists")

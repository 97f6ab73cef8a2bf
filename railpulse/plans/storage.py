"""Writing and publishing Parquet tables.

A table lives in a folder with one sub-folder per written version
(``v<time>-<id>``).  A version is complete once Spark's committer has written
its ``_SUCCESS`` marker, which happens only after every task committed, so
readers that pick the newest complete version never see a partial table.
Nothing is renamed or deleted: a stopped write leaves an incomplete version
that readers ignore and the next run supersedes.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{SUCCESS_MARKER}")


def layout(df: DataFrame, partition_by: Sequence[str] = (),
           cluster_by: Sequence[str] = ()) -> DataFrame:
    """Arrange rows for a partitioned, clustered write.

    ``rebalance`` lets adaptive execution split large or skewed partitions
    and merge small ones, so each task writes a bounded number of files;
    the sort then keeps each cluster key's rows contiguous within a file.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if partition_by or cluster_by:
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    return df


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  cluster_by: Sequence[str] = (), mode: str = "overwrite",
                  max_records_per_file: int | None = None) -> None:
    writer = layout(df, partition_by, cluster_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def new_version_name() -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest complete version folder of a table, or None."""
    for name in reversed(list_dirs(spark, table_dir)):
        if name.startswith(VERSION_PREFIX) and is_complete(spark, f"{table_dir}/{name}"):
            return f"{table_dir}/{name}"
    return None


def publish_table(df: DataFrame, table_dir: str, partition_by: Sequence[str] = (),
                  cluster_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    spark = df.sparkSession
    version = f"{table_dir.rstrip('/')}/{new_version_name()}"
    write_parquet(df, version, partition_by, cluster_by, mode="errorifexists")
    if not is_complete(spark, version):
        raise RuntimeError(f"write of {version} did not commit")
    return version


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def read_published(spark: SparkSession, table_dir: str, schema=None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no complete version of {table_dir}")
    return read_parquet(spark, version, columns, schema)


def partition_file_counts(spark: SparkSession, path: str,
                          partition_by: Sequence[str]) -> DataFrame:
    """Rows and data files per partition of a stored table, from the files' metadata."""
    return (
        spark.read.parquet(path)
        .select(*partition_by, F.col("_metadata.file_path").alias("_file"))
        .groupBy(*partition_by)
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.count_distinct("_file").cast("int").alias("file_count"))
    )


def register_table(spark: SparkSession, name: str, path: str, comment: str | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Name a stored Parquet table in the session catalog, with a comment and tags
    (for example ``layer``, ``quality`` or ``source_format``), and return it.

    An earlier name for stored files is replaced and its files stay; a table
    whose files belong to the catalog is left alone and is an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a table with files of its own")
        spark.sql(f"DROP TABLE {name}")
    clauses = [f"CREATE TABLE {name} USING parquet LOCATION '{path}'"]
    if comment:
        clauses.append("COMMENT '" + comment.replace("'", "\\'") + "'")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        clauses.append(f"TBLPROPERTIES ({props})")
    spark.sql(" ".join(clauses))
    if spark.catalog.listColumns(name) and any(col.isPartition for col in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def materialize_table(df: DataFrame, name: str, path: str, comment: str | None = None,
                      properties: dict[str, str] | None = None, partition_by: Sequence[str] = (),
                      cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version under ``path`` and name it ``name`` in the catalog."""
    version = publish_table(df, path, partition_by, cluster_by)
    return register_table(df.sparkSession, name, version, comment, properties)

"""Silver-table storage helpers: atomic table versions and path checks.

A table that is rebuilt from itself (a merge or an incremental history)
cannot be overwritten in place while it is being read.  Each rebuild is
therefore written as a new numbered version folder; a version counts only
once its writer has committed it (Spark's ``_SUCCESS`` marker), so a run
stopped half-way leaves the previous version current and a rerun simply
writes the same version again.

A large table that is merged into keeps its rows in buckets by key, and a merge
replaces only the buckets that it changes.  Their new content is first written
beside the table; a run stopped while it replaces them is finished by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

BUCKETS = 16
BUCKET = "bucket"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _versions(spark: SparkSession, root: str) -> list[int]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if committed(spark, status.getPath().toString()):
                out.append(int(name[1:]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version of a versioned table, or None."""
    v = current_version(spark, root)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, v))


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    spark = df.sparkSession
    v = current_version(spark, root)
    path = version_path(root, 0 if v is None else v + 1)
    df.write.mode("overwrite").parquet(path)
    return path


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a row; a table keeps the same number of buckets for good."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of a bucketed table with their ``bucket``; none if it was never written."""
    finish_replacement(spark, root)
    whole = StructType([*schema.fields]).add(BUCKET, IntegerType())
    path = f"{root.rstrip('/')}/rows"
    return spark.read.schema(whole).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], whole)


def replace_buckets(df: DataFrame, root: str) -> None:
    """Replace every bucket that ``df`` has rows of by those rows; the other buckets' files stay."""
    spark = df.sparkSession
    changes = write_next(df.hint("rebalance", BUCKET), f"{root.rstrip('/')}/changes")
    finish_replacement(spark, root)
    path, fs = _fs(spark, changes)
    fs.delete(path, True)


def finish_replacement(spark: SparkSession, root: str) -> None:
    """Put the last written changes into their buckets, unless that was done."""
    root = root.rstrip("/")
    version = current_version(spark, f"{root}/changes")
    if version is None:
        return
    changes = version_path(f"{root}/changes", version)
    done, fs = _fs(spark, f"{changes}/_APPLIED")
    if fs.exists(done):
        return
    rows = spark.read.parquet(changes)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(f"{root}/rows")
    fs.create(done).close()

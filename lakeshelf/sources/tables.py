"""Reading the input tables and writing the pipeline's own tables.

Input tables are Parquet files named ``<name>.parquet`` inside a folder.
Tables the pipeline writes are folders of Parquet.  A table that is replaced
as a whole (customer history, current customers, gold sales) is written as a
new numbered version folder; readers take the newest version that finished
(has ``_SUCCESS``), so a failed write never replaces good data and a job never
reads and overwrites the same files in one step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{8})$")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin to the default parallelism if the input is a single split.

    For CPU-heavy work on narrow rows stored as one small file: the work is
    then shared by all cores.  Larger inputs are returned as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(cores)
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def set_file_time(spark: SparkSession, path: str, seconds: int) -> None:
    """Set a file's modification time; raise if the file system does not keep it."""
    fs, hpath = _fs(spark, path)
    fs.setTimes(hpath, seconds * 1000, -1)
    if fs.getFileStatus(hpath).getModificationTime() != seconds * 1000:
        raise OSError(f"the file system of {path} does not keep file times")


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table exists when it has at least one finished version."""
    return latest_version(spark, path) is not None


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Finished version numbers of a versioned table, oldest first."""
    out = []
    for name in list_names(spark, path):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return out


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def version_path(path: str, version: int) -> str:
    return f"{path}/v={version:08d}"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest finished version of a versioned table."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished version of table {path}")
    return spark.read.parquet(version_path(path, version))


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path``.

    The new version becomes visible only once Spark's commit writes
    ``_SUCCESS``.  An unfinished folder left by a crash is never read and
    is overwritten by the next attempt with the same number.
    """
    spark = df.sparkSession
    numbers = [int(m.group(1)) for m in map(_VERSION.match, list_names(spark, path)) if m]
    committed = committed_versions(spark, path)
    # Reuse the number of an unfinished attempt so a crash leaves no gaps.
    nxt = (committed[-1] + 1) if committed else 0
    if numbers and max(numbers) >= nxt and max(numbers) not in committed:
        nxt = max(numbers)
    df.write.mode("overwrite").parquet(version_path(path, nxt))
    return nxt


def _claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file that must not exist yet; of several writers only one succeeds."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getUri().getScheme() == "file":  # Hadoop's local file system looks first and creates later
        return bool(spark.sparkContext._jvm.java.io.File(hpath.toUri().getPath()).createNewFile())
    try:
        fs.create(hpath, False).close()
    except Exception:
        if fs.exists(hpath):
            return False
        raise
    return True


@contextmanager
def creating(spark: SparkSession, path: str) -> Iterator[None]:
    """Write a new table at ``path`` inside this context; raise ``FileExistsError`` if there is one or another writer makes one.

    If writing fails, the table can be created again.  If the program is killed meanwhile, the file
    ``_created`` stays in the folder and keeps others out until somebody has looked and deletes it.
    """
    marker = f"{path}/_created"
    if table_exists(spark, path) or not _claim(spark, marker):
        raise FileExistsError(f"table {path} already exists or is being created")
    try:
        yield
    except BaseException:
        fs, hpath = _fs(spark, marker)
        fs.delete(hpath, False)
        raise


def create_table(df: DataFrame, path: str) -> int:
    """Write the first version of a table; fail if the table already exists."""
    with creating(df.sparkSession, path):
        return write_version(df, path)


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace a table's contents by writing a new version."""
    return write_version(df, path)


def append_batch(df: DataFrame, path: str, batch_id: int, options: dict[str, str] | None = None) -> None:
    """Append one batch as its own partition folder ``batch_id=<n>``.

    Writing the same batch again replaces that folder, so a replayed batch
    never duplicates rows.
    """
    df.write.mode("overwrite").options(**(options or {})).parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None, only: list[int] | None = None) -> DataFrame | None:
    """Read the finished batches of an appended table (or ``only`` some), or None if there is none.

    An empty ``only`` gives the table's columns without rows.
    """
    done = [n for n in list_names(spark, path)
            if n.startswith("batch_id=") and path_exists(spark, f"{path}/{n}/_SUCCESS")]
    if not done:
        return None
    reader = spark.read.option("basePath", path).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if only:
        done = [n for n in done if int(n.split("=")[1]) in only]
    rows = reader.parquet(*[f"{path}/{n}" for n in done])
    return rows.limit(0) if only == [] else rows


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Finished batch ids of an appended table."""
    out = []
    for n in list_names(spark, path):
        if n.startswith("batch_id=") and path_exists(spark, f"{path}/{n}/_SUCCESS"):
            out.append(int(n.split("=", 1)[1]))
    return sorted(out)


def write_marker(spark: SparkSession, path: str, record: dict) -> None:
    """Write a one-line JSON record through the file system, replacing any old one.

    Used for tiny per-batch facts (a batch's newest date, its counts) where
    a Spark job would cost more than the data.
    """
    import json

    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(json.dumps(record, default=str).encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by :func:`write_marker` (None if absent)."""
    import json

    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)

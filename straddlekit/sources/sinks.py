"""Writers: whole-table replacement, resharding and CSV export.

Every writer replaces its target in one Spark job.  Spark's commit protocol
moves task output into place only when the job commits and then writes a
``_SUCCESS`` marker, so a stopped run leaves either no marker (the table is
rewritten next time) or a complete table -- never a partial or doubled one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that make text round-trip exactly: quotes are doubled inside
# quoted fields, surrounding spaces are kept, NULL is an empty unquoted field
# and empty text is a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without relative parts."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def is_complete(spark: SparkSession, path: str, mark: str = "_SUCCESS") -> bool:
    """True when ``path`` holds a table whose writing job committed."""
    marker, fs = _hadoop_path(spark, f"{path}/{mark}")
    return bool(fs.exists(marker))


def add_mark(spark: SparkSession, path: str, mark: str) -> None:
    """Put an empty file into a written table; its name starts with ``_``, so readers skip it."""
    marker, fs = _hadoop_path(spark, f"{path}/{mark}")
    fs.createNewFile(marker)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Put a small text file at ``path``, at once and whole."""
    target, fs = _hadoop_path(spark, path)
    draft = _hadoop_path(spark, f"{path}-{uuid.uuid4().hex}.draft")[0]
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def read_note(spark: SparkSession, path: str) -> str:
    """The text that :func:`write_note` put at ``path``."""
    p, fs = _hadoop_path(spark, path)
    note = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(note, "UTF-8")
    finally:
        note.close()


def file_uris(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The files that match ``paths``, by the name that ``_metadata.file_path`` has for them."""
    found = {}
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        for file in fs.globStatus(p) or []:
            full = fs.makeQualified(file.getPath()).toString()
            found[_hadoop_path(spark, full)[0].toUri().toString()] = full
    return found


def files_below(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of every file below ``path``."""
    p, fs = _hadoop_path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return sorted(found)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches ``pattern``."""
    p, fs = _hadoop_path(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(p) or []]


def current_version(spark: SparkSession, place: str) -> str | None:
    """The folder with the latest complete table that :func:`replace_version` wrote to ``place``."""
    written = {}
    for version in (f"{place}/a", f"{place}/b"):
        marker, fs = _hadoop_path(spark, f"{version}/_SUCCESS")
        if fs.exists(marker):
            written[version] = fs.getFileStatus(marker).getModificationTime()
    return max(written, key=written.get, default=None)


def replace_version(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill the folder that is not current, which makes it the current one.

    A place keeps two versions.  A stopped write leaves the current table as it
    was, and a table handed out stays readable while the next one is written.
    One run at a time may write to a place.
    """
    version = f"{place}/b" if current_version(spark, place) == f"{place}/a" else f"{place}/a"
    write(version)
    return version


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Data files (name, bytes) directly below ``path``, markers excluded."""
    p, fs = _hadoop_path(spark, path)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((name, int(st.getLen())))
    return out


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_and_read(spark: SparkSession, df: DataFrame, place: str) -> DataFrame:
    """Write ``df`` as the current version of ``place`` and return the written table.

    Reading back the written files cuts the lineage: later stages, and any
    recomputation after a lost executor, start from the table instead of the
    raw inputs.
    """
    return spark.read.parquet(replace_version(spark, place, lambda version: write_table(df, version)))


def reshard(df: DataFrame, path: str, files: int = 25, cluster_by: Sequence[str] = ()) -> None:
    """Rewrite ``df`` as exactly ``files`` Parquet files of similar size.

    With ``cluster_by`` each file holds one range of these columns, in order, so
    that a filter on them skips most files by their statistics.  The columns
    together should tell most rows apart, and rows be many more than files.
    Otherwise rows are dealt out in turn (Spark sorts them before, so a retried
    task produces the same split).

    Each file is written by one task, so ``files`` should grow with the table (its
    size over a target file size such as 256 MB) for the write to use the
    cluster.
    """
    if cluster_by:
        dealt = df.repartitionByRange(files, *cluster_by).sortWithinPartitions(*cluster_by)
    else:
        dealt = df.repartition(files)
    dealt.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path``; every file starts with a header line."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema."""
    # The reader gives unquoted empty fields the text ``nullValue``, then turns
    # every field with that text into NULL.  A text that no field holds keeps
    # quoted empty fields apart.
    options = CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": "true", "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    return spark.read.schema(schema).options(**options).csv(path)

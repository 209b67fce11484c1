"""The processed event dataset on disk: one folder per UTC ``event_date``.

Reads bind to the known event schema, so a column some files lack (for example
``tracking_url``) reads as null there without opening every file footer, and the
partition column comes from the folder names.  Writes append only new rows;
whole rewrites go to a sibling folder first and are swapped in with renames.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.schema import EVENT_COLUMNS, EVENT_SCHEMA, PARTITION_COLUMN, DataNotReadyError

# Rows per output file; bounds file size while a rebalance keeps files per date few.
MAX_RECORDS_PER_FILE = 5_000_000
# The file size that compaction aims at.
FILE_BYTES = 128 << 20
# Every row group has a Bloom filter of its event ids, sized to what it holds.  A load of
# 100,000 ids meets about one false alarm in ten row groups.
ID_FILTER = {
    "parquet.bloom.filter.enabled#event_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.fpp#event_id": "0.000001",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}
# Appends that one task stages, and the size of the id filter in each of their files.
APPENDS_PER_TASK = 16
SMALL_FILTER_BYTES = 64 << 10


def _fs(spark: SparkSession, path: str):
    hpath = _path(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


@cache
def _path_class(jvm):
    # Finding a class by its name takes the JVM milliseconds, too long for every single file.
    return jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    return _path_class(spark.sparkContext._jvm)(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _is_data_file(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a data file or a folder holding at least one.

    Files are listed lazily and the listing stops at the first data file, so a
    large dataset costs one listing call, not a full walk.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.getFileStatus(hpath).isFile():
        return True
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        rel = str(status.getPath().toUri().getPath())[len(str(hpath.toUri().getPath())) :]
        if all(_is_data_file(part) for part in rel.split("/") if part):
            return True
    return False


def read_dataset(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read the processed dataset from a date-partitioned folder or a single Parquet file.

    Raises :class:`DataNotReadyError` when the path is missing or holds no data
    files.  Columns beyond the known ones are kept, also where only some files have them;
    without ``merge_schema`` the file footers are not read and only known columns are.
    """
    if not has_data_files(spark, path):
        raise DataNotReadyError(f"data not ready: no processed events at {path}")
    fs, hpath = _fs(spark, path)
    if fs.getFileStatus(hpath).isFile():
        df = spark.read.parquet(path)
        return df.select(*_known_first(df.columns))
    if merge_schema:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
        extra = [f for f in found if f.name not in EVENT_COLUMNS]
        schema = T.StructType([*EVENT_SCHEMA, *extra])
        df = spark.read.schema(schema).parquet(path)
        return df.select(*_known_first(df.columns))
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def read_dataset_or_empty(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """The dataset at ``path``, or an empty frame with the event schema when none exists."""
    try:
        return read_dataset(spark, path, merge_schema)
    except DataNotReadyError:
        return spark.createDataFrame([], EVENT_SCHEMA)


def _known_first(columns: list[str]) -> list[str]:
    known = [c for c in EVENT_COLUMNS if c in columns]
    return known + [c for c in columns if c not in known]


def _writer(events: DataFrame, file_rows: int = MAX_RECORDS_PER_FILE):
    # A rebalance on the date lets adaptive execution split a hot date into several
    # files and merge small dates into one file each.
    ordered = events.select(*_known_first(events.columns))
    return (
        ordered.hint("rebalance", PARTITION_COLUMN)
        .write.options(**ID_FILTER)
        .option("maxRecordsPerFile", file_rows)
        .partitionBy(PARTITION_COLUMN)
    )


def append_events(events: DataFrame, path: str) -> None:
    """Append rows to the dataset, one folder per ``event_date``.

    The job commit makes a file visible only when its task finished, so a failed
    append leaves the dataset as it was.
    """
    _writer(events).mode("append").parquet(path)


def write_events(events: DataFrame, path: str, file_rows: int = MAX_RECORDS_PER_FILE) -> None:
    """Write rows as a new dataset at ``path`` (fails if it exists)."""
    _writer(events, file_rows).mode("errorifexists").parquet(path)


def stage_appends(events: DataFrame, path: str, key: str, appends: int) -> None:
    """Write the events of many appends in one job, as ``<path>/<key>=<append>/event_date=<date>``.

    ``appends`` is about how many there are.  :func:`add_staged` then adds one at a time.
    """
    parts = [key, PARTITION_COLUMN]
    (
        # Opening files is most of the work, so tasks share the appends, not the bytes.
        events.repartition(appends // APPENDS_PER_TASK + 1, *parts)
        .write.options(**ID_FILTER)
        # An append holds few rows per date, and a small filter is enough for them.
        .option("parquet.bloom.filter.max.bytes", SMALL_FILTER_BYTES)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        # Tasks put their files in place themselves; nobody reads the folder before the job ends.
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .partitionBy(*parts)
        .parquet(path)
    )


def add_staged(spark: SparkSession, staged: str, path: str) -> None:
    """Move the files of one staged append into the date folders of the dataset at ``path``."""
    fs, pattern = _fs(spark, f"{staged}/{PARTITION_COLUMN}=*/*")
    append = staged.rpartition("=")[2]
    for status in fs.globStatus(pattern):
        file = status.getPath()
        folder = f"{path.rstrip('/')}/{file.getParent().getName()}"
        if not fs.exists(_path(spark, folder)):
            fs.mkdirs(_path(spark, folder))
        # One task gives its files of several appends the same name.
        if not fs.rename(file, _path(spark, f"{folder}/{append}-{file.getName()}")):
            raise OSError(f"could not move {file} into {path}")


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per date folder of a written dataset, read back from disk."""
    return (
        read_dataset(spark, path)
        .groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move the one file that the pattern ``source`` names to ``target`` in a single step."""
    fs, pattern = _fs(spark, source)
    file, goal = fs.globStatus(pattern)[0].getPath(), _path(spark, target)
    fs.mkdirs(goal.getParent())
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(file), fs.makeQualified(goal), options)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run has made and finished with."""
    fs, path = _fs(spark, folder)
    fs.delete(path, True)


def sibling(path: str, tag: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}-{tag}-{uuid.uuid4().hex[:12]}"


def replace_dataset(spark: SparkSession, events: DataFrame, path: str) -> str | None:
    """Replace the dataset at ``path`` with ``events`` without exposing a partial state.

    The successor is written completely beside the dataset first.  Only then is
    the old dataset moved aside and the new one moved in; if that second move
    fails the old dataset is moved back and the error raised.  A failed write
    leaves the old dataset untouched.  Returns where the previous version was
    kept (or None when there was none); it is left for the operator to remove.
    """
    staging = sibling(path, "staging")
    write_events(events, staging)
    fs, target = _fs(spark, path)
    staged = _path(spark, staging)
    previous = None
    if fs.exists(target):
        previous = sibling(path, "previous")
        if not fs.rename(target, _path(spark, previous)):
            raise OSError(f"could not move {path} aside; the dataset is unchanged")
    try:
        if not fs.rename(staged, target):
            raise OSError(f"could not move the new dataset into {path}")
    except Exception:
        if previous is not None and not fs.exists(target):
            fs.rename(_path(spark, previous), target)
        raise
    return previous


def date_folders(spark: SparkSession, path: str) -> list[str]:
    """The dates that the dataset at ``path`` has folders for, ascending; none if it is missing."""
    fs, root = _fs(spark, path)
    prefix = f"{PARTITION_COLUMN}="
    found = fs.listStatus(root) if fs.exists(root) else []
    names = [str(status.getPath().getName()) for status in found if status.isDirectory()]
    return sorted(name[len(prefix) :] for name in names if name.startswith(prefix))


def move_dates_aside(spark: SparkSession, path: str, dates: list[str], tag: str) -> str:
    """Move date folders out of the dataset into a new folder beside it, which is returned."""
    aside = sibling(path, tag)
    fs, target = _fs(spark, aside)
    fs.mkdirs(target)
    for date in dates:
        name = f"{PARTITION_COLUMN}={date}"
        if not fs.rename(_path(spark, f"{path.rstrip('/')}/{name}"), _path(spark, f"{aside}/{name}")):
            raise OSError(f"could not move {name} out of {path}")
    return aside


def _fragmented_dates(spark: SparkSession, path: str, file_bytes: int) -> tuple[list[str], int]:
    """Dates whose folder has several files smaller than half of ``file_bytes``, and their bytes."""
    fs, root = _fs(spark, path)
    prefix, dates, size = f"{PARTITION_COLUMN}=", [], 0
    for folder in fs.listStatus(root):
        name = folder.getPath().getName()
        if folder.isDirectory() and name.startswith(prefix):
            files = [f for f in fs.listStatus(folder.getPath()) if _is_data_file(f.getPath().getName())]
            if sum(f.getLen() < file_bytes / 2 for f in files) > 1:
                dates.append(name[len(prefix) :])
                size += sum(f.getLen() for f in files)
    return dates, size


def compact_dataset(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> str | None:
    """Rewrite date folders of many small files into files of at most about ``file_bytes``.

    Folders with at most one small file are left alone.  The others are rewritten, row
    for row, into a sibling staging folder in one job.  Each is then swapped with two
    renames (old aside, new in): a reader never sees a mixture, but one that lists the
    folder between the two finds no files, so compact while no query starts.  A failed
    rewrite leaves every old file in place.  Returns the folder that keeps the replaced
    files, or None when nothing needed a rewrite.
    """
    dates, size = _fragmented_dates(spark, path, file_bytes)
    if not dates:
        return None
    events = read_dataset(spark, path).filter(F.col(PARTITION_COLUMN).isin(dates))
    staging = sibling(path, "compacting")
    file_rows = max(1, events.count() * file_bytes // size)
    write_events(events, staging, min(file_rows, MAX_RECORDS_PER_FILE))

    fs, target = _fs(spark, path)
    staged = _path(spark, staging)
    replaced = sibling(path, "replaced")
    fs.mkdirs(_path(spark, replaced))
    for status in fs.listStatus(staged):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{PARTITION_COLUMN}="):
            continue
        old = _path(spark, f"{path.rstrip('/')}/{name}")
        if fs.exists(old) and not fs.rename(old, _path(spark, f"{replaced}/{name}")):
            raise OSError(f"could not move {name} aside; it keeps its old files")
        try:
            if not fs.rename(status.getPath(), old):
                raise OSError(f"could not move the compacted {name} in; old files restored")
        except Exception:
            if not fs.exists(old):
                fs.rename(_path(spark, f"{replaced}/{name}"), old)
            raise
    return replaced

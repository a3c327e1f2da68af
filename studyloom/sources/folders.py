"""Storage layout for versioned tables and intermediate results.

A study folder holds each table as originally delivered. Overwriting a Parquet directory deletes the old rows before the
new ones are fully written, so a job that modifies a table writes a numbered version next to it instead::

    log_file.parquet            original data
    log_file/00000001-added/    appended rows
    log_file/00000002-whole/    full snapshot, superseding all earlier versions
    log_file/00000003-dropped/  tombstone: the table no longer exists

A version is committed once its `_SUCCESS` marker exists, so an interrupted job leaves the table unchanged.
Read-modify-write jobs go through `StoredTable`, which detects concurrent writers.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})-(?P<kind>whole|added|dropped)(?:-(?P<label>.+))?"
)

# Label of a version maintained by a streaming job. Its `part=<number>` partitions have no meaning to readers.
LIVE = "live"

# Table names can come from the data, so they must not allow path traversal or act as glob patterns.
TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")

# A single study folder, or several in order of precedence, each overlaying the next.
Folders = str | Sequence[str]

_scoped_scratch_dirs: ContextVar[list | None] = ContextVar(
    "scratch folders of the enclosing block", default=None
)


def table_paths(
    spark: SparkSession,
    table: str,
    *layers: Folders,
    missing_ok: bool = False,
    without_live: bool = False,
) -> list[str]:
    """Return a table's current Parquet paths, newest first: its latest full snapshot and any later appends.

    Folders are searched in the order given, so a sandbox folder can overlay the study folder. `without_live` ignores
    versions maintained by a streaming job.
    """
    folders = [
        folder
        for layer in layers
        for folder in (layer if isinstance(layer, list | tuple) else [layer])
    ]

    def iter_versions() -> Iterator[tuple[str, str]]:
        for folder in folders:
            for path in list_committed_versions(spark, table, folder):
                kind, label = _parsed(path).group("kind", "label")
                if label != LIVE:
                    yield kind, path
                elif not without_live:
                    yield kind, f"{path}/part=*"
            fs, table_dir = _resolve_table_dir(spark, table, folder)
            if fs.exists(table_dir.suffix(".parquet")):
                yield "whole", f"{table_dir}.parquet"

    paths = []
    for kind, path in iter_versions():
        if kind != "dropped" and path not in paths:
            paths.append(path)
        if kind != "added":
            break
    if not paths and not missing_ok:
        raise FileNotFoundError(f"there is no table {table} in {folders[-1]}")
    return paths


def list_committed_versions(spark: SparkSession, table: str, folder: str) -> list[str]:
    """Return the paths of all committed versions of a table in one folder, newest first."""
    return _find_versions(spark, table, folder, "/_SUCCESS")


def next_version_path(
    spark: SparkSession,
    table: str,
    folder: str,
    kind: str = "whole",
    label: str | None = None,
) -> str:
    """Return the output path for a table's next version; `kind` is 'whole', 'added' or 'dropped'.

    A `label` is committed atomically with the rows, so a job can check its progress with `has_version`.
    """
    versions = _find_versions(spark, table, folder)
    version_number = int(_parsed(versions[0])["number"]) + 1 if versions else 1
    path = f"{_resolve_table_dir(spark, table, folder)[1]}/{version_number:08d}-{kind}"
    return f"{path}-{label}" if label else path


def has_version(spark: SparkSession, table: str, folder: str, label: str) -> bool:
    """Return whether a version with this label has been committed."""
    return any(
        _parsed(path)["label"] == label
        for path in list_committed_versions(spark, table, folder)
    )


def mark_finished(
    spark: SparkSession, path: str, confirm: Callable[[], None] = lambda: None
) -> None:
    """Commit a version by creating its `_SUCCESS` marker. If `confirm` then raises, roll back by deleting the marker."""
    fs, marker_path = get_file_system(spark, f"{path}/_SUCCESS")
    fs.create(marker_path, False).close()
    try:
        confirm()
    except Exception:
        fs.delete(marker_path, False)
        raise


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in a folder."""
    fs, root = get_file_system(spark, str(folder))
    names = {
        status.getPath().getName().removesuffix(".parquet")
        for status in fs.listStatus(root)
    }
    candidates = sorted(filter(TABLE_NAME_PATTERN.fullmatch, names))
    return [
        name for name in candidates if table_paths(spark, name, folder, missing_ok=True)
    ]


def get_file_system(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system for a path, and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _resolve_table_dir(spark: SparkSession, table: str, folder: str) -> tuple:
    """Validate the table name, and return the file system and qualified path of the directory holding its versions."""
    if not TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table!r} cannot be the name of a table")
    return get_file_system(spark, f"{folder}/{table}")


def _parsed(path: str) -> re.Match | None:
    """Parse a version path into its `number`, `kind` and `label` groups."""
    return VERSION_NAME_PATTERN.fullmatch(path.rpartition("/")[2])


def _find_versions(
    spark: SparkSession, table: str, folder: str, required_subpath: str = ""
) -> list[str]:
    """Return the paths of a table's versions that contain `required_subpath`, newest first."""
    fs, table_dir = _resolve_table_dir(spark, table, folder)
    if not fs.exists(table_dir):
        return []
    # A stream may add thousands of versions, so list them with one glob and fetch them from the JVM as a single string.
    table_dir = str(table_dir)
    escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", table_dir)
    statuses = fs.globStatus(
        get_file_system(spark, f"{escaped_dir}/*{required_subpath}")[1]
    )
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        .toString(paths)
        .strip("{}")
    )
    matches = filter(
        None,
        (_parsed(path.removesuffix(required_subpath)) for path in listing.split(",")),
    )
    return sorted((f"{table_dir}/{match[0]}" for match in matches), reverse=True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `DataFrame.checkpoint` at the shared folder named in `spark.checkpoint.dir`, and return its path.

    Only a local session may leave the setting out. It gets a temporary folder that is removed at exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and configured_dir.split("://")[-1] not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="studyloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors. By default it is deleted when the application exits."""
    fs, scratch_dir = get_file_system(
        spark, f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    )
    fs.mkdirs(scratch_dir)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is None:
        fs.deleteOnExit(scratch_dir)
    else:
        scoped_dirs.append((fs, scratch_dir))
    return scratch_dir.toString()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories that this thread creates inside the `with` block when the block exits."""
    scoped_dirs = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for fs, scratch_dir in scoped_dirs:
            fs.delete(scratch_dir, True)


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage, so it is computed once, survives executor loss and has a known size."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Tables whose contents jobs can replace, whole or in part.

A stored table is a folder.  Its data files are never changed or removed; each
change writes new ones and then a new version, which lists the folders of data
files that make up the table and the files in them that no longer count.  So a
change may leave most files as they are, and older versions stay readable.

Changes to several tables take effect together: their versions all wait for one
marker, which ``commit`` writes last.  A job that stops before then leaves every
table as it was.  Two jobs must not change one table at the same time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.sources.tables import path_exists, write_table


@dataclass(frozen=True)
class Version:
    """The data files of one state of a table; folders are relative to the table's."""

    path: str
    schema: str
    folders: tuple[str, ...] = ()
    without: tuple[str, ...] = ()


def _hadoop(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, place = _hadoop(spark, folder)
    return sorted(x.getPath().getName() for x in files.listStatus(place)) if files.exists(place) else []


def _create(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; fails if it exists."""
    files, place = _hadoop(spark, path)
    stream = files.create(place, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def _load(spark: SparkSession, path: str) -> dict:
    files, place = _hadoop(spark, path)
    stream = files.open(place)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def versions(spark: SparkSession, path: str) -> list[Version]:
    """All versions of the table at ``path`` that took effect, oldest first."""
    found = [_load(spark, f"{path}/_versions/{name}") for name in _names(spark, f"{path}/_versions") if name.endswith(".json")]
    return [Version(path, x["schema"], tuple(x["folders"]), tuple(x["without"])) for x in found if path_exists(spark, x["marker"])]


def current(spark: SparkSession, path: str) -> Version:
    """The latest version of the table at ``path``."""
    found = versions(spark, path)
    if not found:
        raise FileNotFoundError(f"no stored table at {path}")
    return found[-1]


def _read(spark: SparkSession, version: Version, folders: Iterable[str], keep: Callable[[Column], Column] | None = None) -> DataFrame:
    schema, folders = T.StructType.fromJson(json.loads(version.schema)), list(folders)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*(f"{version.path}/{x}" for x in folders))
    # Spark drops files by name before it opens them.
    return rows.where(keep(F.col("_metadata.file_name"))) if keep else rows


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """The rows of one version of a table."""
    return _read(spark, version, version.folders, (lambda name: ~name.isin(*version.without)) if version.without else None)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table at ``path`` as they are now."""
    return read_version(spark, current(spark, path))


def write_data(df: DataFrame, path: str, partition_by: str | None = None) -> list[str]:
    """Write new data files for the table at ``path``; they count once a version lists the returned folders.

    ``partition_by`` gives each of that column's values a folder and leaves the column out of the files.
    """
    folder = f"_data/{uuid.uuid4().hex[:12]}"
    write_table(df, f"{path}/{folder}", partition_by=[partition_by] if partition_by else None)
    if not partition_by:
        return [folder]
    return [f"{folder}/{name}" for name in _names(df.sparkSession, f"{path}/{folder}") if "=" in name]


def replacement(df: DataFrame, path: str, partition_by: str | None = None) -> Version:
    """A version of the table at ``path`` that holds the rows of ``df`` alone."""
    schema = df.drop(partition_by).schema if partition_by else df.schema
    return Version(path, schema.json(), tuple(write_data(df, path, partition_by)))


def revision(spark: SparkSession, version: Version, where: Column, change: Callable[[DataFrame], DataFrame]) -> Version:
    """A version in which ``change`` was applied to the files that hold a row where ``where`` is true.

    ``change`` gets all rows of these files and must leave other rows alone.
    The other files stay part of the table and are not read whole: Spark looks
    only for the rows, by the columns that ``where`` names.  Returns
    ``version`` itself if there is no such row.
    """
    # One name for each file with such a row, fewer than Spark's own list of the table's files.
    touched = [r[0] for r in read_version(spark, version).where(where).select("_metadata.file_name").distinct().collect()]
    if not touched:
        return version
    rows = change(_read(spark, version, version.folders, lambda name: name.isin(*touched)))
    return replace(version, folders=(*version.folders, *write_data(rows, version.path)), without=(*version.without, *touched))


def commit(spark: SparkSession, *changes: Version) -> None:
    """Make ``changes`` the latest versions of their tables, all at once."""
    marker = f"{changes[0].path}/_versions/{uuid.uuid4().hex}.done"
    for change in changes:
        last = [int(name[:-5]) for name in _names(spark, f"{change.path}/_versions") if name.endswith(".json")]
        content = {k: v for k, v in asdict(change).items() if k != "path"} | {"marker": marker}
        _create(spark, f"{change.path}/_versions/{max(last, default=0) + 1:09d}.json", json.dumps(content))
    _create(spark, marker, "")


def store_table(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Store ``df`` as the contents of the table at ``path``, new or not; returns the path."""
    commit(df.sparkSession, replacement(df, path, partition_by))
    return path


def changed_rows(spark: SparkSession, old: Version, new: Version) -> tuple[DataFrame, DataFrame]:
    """Rows of the files that only ``old`` has, and of those that only ``new`` has.

    Files of both versions of a table hold the same rows and are left out.
    """

    def only(a: Version, b: Version) -> DataFrame:
        shared = [x for x in a.folders if a.path == b.path and x in set(b.folders)]
        own = _read(spark, a, [x for x in a.folders if x not in set(shared)], (lambda name: ~name.isin(*a.without)) if a.without else None)
        dropped = set(b.without) - set(a.without)
        return own.unionByName(_read(spark, a, shared, lambda name: name.isin(*dropped))) if shared and dropped else own

    return only(old, new), only(new, old)

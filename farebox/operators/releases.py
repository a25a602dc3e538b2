"""Sets of tables that later queries find, replaced all at once.

A release is a folder of tables built by one run below a *root*. Nobody reads it until the run creates one empty
marker file, whose name holds the release and a digest of the files that it was built from. Readers take the release
of the last marker, so all its tables change together, and a run that stops midway changes nothing. Earlier releases
stay where they are, for queries that still read them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import fs_path, path_exists, shared_dir, table_path


def default_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where the tables ``name`` built from ``tables_dir`` are kept: the same folder in every session."""
    digest = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/farebox/published/{name}-{digest}"


def sources_digest(spark: SparkSession, tables_dir: str, tables: list[str]) -> str:
    """Text that changes when a file of ``tables`` is added, removed or written again; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(tables_dir, t) for t in tables])
    each = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    count, digest = files.agg(F.count("path"), F.bit_xor(each)).first()
    return f"{count:x}.{(digest or 0) % 2**64:016x}"


def new_release(root: str) -> str:
    """A folder for the tables of a new release, not visible yet."""
    return f"{root}/releases/{uuid.uuid4().hex}"


def _markers(spark: SparkSession, root: str) -> list[str]:
    if not path_exists(spark, f"{root}/current"):
        return []
    fs, folder = fs_path(spark, f"{root}/current")
    return sorted(status.getPath().getName() for status in fs.listStatus(folder))


def switch_to(spark: SparkSession, root: str, release: str, sources: str = "") -> None:
    """Make the tables of ``release`` the current ones, in one step."""
    markers = _markers(spark, root)
    number = int(markers[-1].split("-")[0]) + 1 if markers else 1
    fs, marker = fs_path(spark, f"{root}/current/{number:010d}-{release.rsplit('/', 1)[1]}-{sources}")
    fs.create(marker, False).close()


def current_release(spark: SparkSession, root: str, sources: str | None = None) -> str | None:
    """The folder of the current release, or None if there is none or, given ``sources``, if it was built from other files."""
    markers = _markers(spark, root)
    if not markers:
        return None
    _, release, built_from = markers[-1].split("-", 2)
    return f"{root}/releases/{release}" if sources in (None, built_from) else None


def current_or_built(spark: SparkSession, root: str, sources: str, build: Callable[[], str]) -> str:
    """The current release if it was built from ``sources``, else the one that ``build`` makes and returns."""
    return current_release(spark, root, sources) or build()


def store(spark: SparkSession, release: str, name: str, df: DataFrame) -> DataFrame:
    """Write one table of a release; returns the stored rows."""
    df.write.parquet(f"{release}/{name}")
    return spark.read.schema(df.schema).parquet(f"{release}/{name}")

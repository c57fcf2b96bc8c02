"""File-system checks through Hadoop's FileSystem, so they work on any store Spark reads.

Used only for bookkeeping on folders (does it exist, did a write finish,
move a finished folder into place); data always moves through Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Hadoop's path class and settings; looking them up takes longer than a rename."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    path_class, settings = _hadoop(spark.sparkContext)
    hpath = path_class(path)
    return hpath.getFileSystem(settings), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its success marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Size in bytes of each data file anywhere below ``path``, by its name relative to it."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    found, folders = {}, [("", hpath)]
    while folders:
        above, folder = folders.pop()
        # Unlike a recursive listing, this does not look up where each file's blocks are.
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory():
                folders.append((f"{above}{name}/", status.getPath()))
            elif not name.startswith(("_", ".")):
                found[above + name] = status.getLen()
    return dict(sorted(found.items()))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files anywhere below ``path``, relative to it; empty when ``path`` does not exist."""
    return list(file_sizes(spark, path))


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """``<table>/<column>=<value>`` of every partition of the tables below ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    folders = []
    for table in fs.listStatus(hpath):
        names = [f.getPath().getName() for f in fs.listStatus(table.getPath()) if f.isDirectory()]
        folders += [f"{table.getPath().getName()}/{name}" for name in names if "=" in name]
    return sorted(folders)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, src = _fs(spark, source)
    dst = _hadoop(spark.sparkContext)[0](target)
    if fs.exists(dst):
        raise FileExistsError(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def move_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` unless ``target`` exists. Returns True if moved."""
    if exists(spark, target):
        return False
    move(spark, source, target)
    return True


class HalfMovedError(RuntimeError):
    """Some moves were made, another failed, and the ones made could not be reversed."""


@contextmanager
def moved_together(spark: SparkSession, moves: list[tuple[str, str]]) -> Iterator[None]:
    """Make all moves; if one of them or the block that follows fails, reverse them and raise."""
    done: list[tuple[str, str]] = []
    try:
        for source, target in moves:
            move(spark, source, target)
            done.append((source, target))
        yield
    except Exception as exc:
        try:
            for source, target in reversed(done):
                move(spark, target, source)
        except Exception as stuck:
            raise HalfMovedError(f"{exc}; then {stuck}") from exc
        raise


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the calling run made itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)

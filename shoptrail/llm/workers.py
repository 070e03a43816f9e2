"""Utilities for distributing code and fitted models to Python workers."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark import Broadcast
from pyspark.sql import SparkSession

from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import new_scratch_path

_ARCHIVE = "shoptrail-sources.zip"
_SHIP_LOCK = Lock()


def ship_library() -> None:
    """Make this library importable on the active session's executors, even if it isn't installed there."""
    spark = SparkSession.active()
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("shoptrail"), "shoptrail"):
                archive.writestr(name, source)
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.create_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


def share(value: object) -> Broadcast:
    """Broadcast a value of bounded size so it is sent once per worker instead of with every task."""
    return SparkSession.active().sparkContext.broadcast(value)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()

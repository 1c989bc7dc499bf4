"""Distribute this package to the executors so it does not have to be installed on them."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillwatch.sources.scratch import ScratchFolder


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def _ship_to_executors(sc: SparkContext) -> None:
    package_name = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for path, source in _iter_module_sources(files(package_name), package_name):
            zip_file.writestr(path, source)
    target = (
        ScratchFolder(SparkSession.active(), "library") / f"{package_name}-workers.zip"
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.full_uri())


def ship_library() -> None:
    """Make this package importable on the executors, once per application."""
    _ship_to_executors(SparkSession.active().sparkContext)

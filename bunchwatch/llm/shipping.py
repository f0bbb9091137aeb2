"""Distribute this library to the executors, so it only needs to be installed on the driver."""

import io
import uuid
import zipfile
from functools import lru_cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from bunchwatch.session import get_shared_dir
from bunchwatch.sources.files import FileSystem


def ship_library() -> None:
    """Ship the library to the executors once per SparkContext. Call this before creating a UDF."""
    _ship(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _ship(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [("bunchwatch", resources.files("bunchwatch"))]
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    spark = SparkSession.active()
    path = f"{get_shared_dir(spark)}/bunchwatch-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(fs.qualified(path))

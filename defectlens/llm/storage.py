"""Binary file I/O from Spark tasks, on any filesystem that pyarrow supports.

Files are content-addressed and written atomically, so task retries are idempotent. Readers never
list the folder. They use a manifest table that Spark commits after all tasks finish, which
excludes orphan files from failed attempts.
"""

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

from defectlens.sinks.files import Folder
from defectlens.sinks.stores import resolve_filesystem


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its absolute path. Fail if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.absolute_path()


def write_file(folder: str, stem: str, extension: str, content: bytes) -> str:
    """Write ``content`` atomically and return its content-addressed file name."""
    name = f"{stem}-{xxhash.xxh3_64_hexdigest(content)}{extension}"
    fs, root = resolve_filesystem(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root}/{name}")
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, root = resolve_filesystem(folder)
    return fs.open_input_file(f"{root}/{name}")

"""Filesystem access from executor tasks, where Hadoop clients are unavailable."""

import sys

import pyarrow.fs as pafs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)

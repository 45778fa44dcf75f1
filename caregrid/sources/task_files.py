"""Access shared storage from Python tasks, where Spark's Hadoop file systems are unavailable."""

from __future__ import annotations

import re
import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents. Arrow reads credentials from the environment.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_URI_PATTERN = re.compile(r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)


def is_reachable(path: str) -> bool:
    """Return whether the path uses a scheme that Python tasks can access directly."""
    return (_URI_PATTERN.fullmatch(path)[1] or "file") in _SCHEMES


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = _URI_PATTERN.fullmatch(path).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}://{authority}{quote(fs_path)}")

"""File stream sources that accept a folder of landed files or one file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader


def stream_files(reader: DataStreamReader, path: str) -> DataFrame:
    """Parquet stream over ``path``: a landing folder, or a single file.

    A stream source must name a folder; a single file is read as its folder
    restricted to that file name.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)

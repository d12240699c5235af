"""Row numbers, for tables whose keys can be NULL or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import storage_root

ROW = "_row_number"


def _from_files(docs: DataFrame, name: str = ROW) -> DataFrame | None:
    """``docs`` with the number of each row in its Parquet file and the name of
    that file as one text, called ``name``, or None if the rows do not come
    from such files."""
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.concat_ws(" ", place["row_index"].cast("string"), place["file_path"]))
    except AnalysisException:
        return None


def numbered(docs: DataFrame) -> DataFrame:
    """Add a text that tells the rows of ``docs`` apart.

    For a table in Parquet files it is the place of the row there, which is the
    same at every read, however Spark splits the files among tasks. Other
    tables are written once together with their numbers, so these hold for the
    returned table only. A column called ``_row_number`` is replaced.
    """
    placed = _from_files(docs)
    if placed is None:
        storage_root(docs.sparkSession)
        placed = docs.withColumn(ROW, F.monotonically_increasing_id().cast("string")).checkpoint()
    return placed


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, a table in Parquet files, whose number is not in
    ``dropped``."""
    name = ROW
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"  # a column of the table with that name stays as it is
    placed = _from_files(docs, name)
    if placed is None:
        raise ValueError("write the table to Parquet files first: its rows have no lasting numbers")
    return placed.join(dropped.select(F.col(ROW).alias(name)), name, "left_anti").select(*[f"`{c}`" for c in docs.columns])

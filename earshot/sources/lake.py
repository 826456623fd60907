"""Size-checked broadcasts for joins with the file store.

``lake_files`` holds one row per stored file with its bytes.  When the rows
that ask for files are proven small, they are broadcast and the store streams
through without a shuffle; otherwise both sides shuffle on the file key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes up to which requests are broadcast to the scan of the store.
BROADCAST_MAX_BYTES = 64 << 20

# What a broadcast row takes besides its texts: row header, hash table entry and one word a column.
ROW_BYTES, COLUMN_BYTES = 64, 16


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for a broadcast when its measured size is at most ``max_bytes``, else unchanged.

    The size is summed where the rows are, so pass rows that are already written
    (see ``session.materialize``): their plan then doesn't run again.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    row = sum(texts, F.lit(ROW_BYTES + COLUMN_BYTES * len(df.columns)))
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df


# Folders up to which a scan of the store looks for each by name.
MOST_FOLDERS = 200


def in_same_folders(lake_files: DataFrame, files: DataFrame) -> DataFrame:
    """``lake_files`` without folders that ``files`` doesn't name, if it names few.

    The filter reaches the Parquet scan, which then skips the bytes of other
    folders; a join alone would read them all.  ``files`` should be written already.
    """
    folders = [row[0] for row in files.select("path").distinct().limit(MOST_FOLDERS + 1).collect()]
    return lake_files.where(F.col("path").isin(folders)) if len(folders) <= MOST_FOLDERS else lake_files

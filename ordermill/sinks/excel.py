"""Writing an order table as a folder of workbooks.

Rows are range-partitioned on the key; each partition writes its own
workbook(s) from inside its task, named by partition number (and a sheet
counter when a partition holds more rows than a sheet), so a retried task
writes the same file names again. The task returns a manifest row per file.
Files are written through pyarrow's file-system layer, which reaches local,
HDFS and object-store paths alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.xlsx import SHEET_ROW_LIMIT, WorkbookWriter

MANIFEST = "file string, rows long"
DATA_ROWS_PER_SHEET = SHEET_ROW_LIMIT - 1
# Target rows per workbook when sizing a write: well under a sheet, so a
# range partition that comes out larger than planned still fits one sheet.
ROWS_PER_WORKBOOK = 500_000


# A sheet's text stays below what a plain zip entry can hold.
SHEET_BYTES = 1 << 30


def _writer(folder: str, header: Sequence[str], prefix: str):
    """Write sorted rows as they come: a new workbook starts with each ``_file`` and when a sheet is full."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)
        out, book, stream, key = [], None, None, None

        def finish() -> None:
            if book is not None:
                book.close()
                stream.close()
                out[-1][1] = book.rows - 1

        for batch in batches:
            files = batch.pop("_file")
            for file, row in zip(files, batch.itertuples(index=False, name=None), strict=True):
                if book is None or file != key or book.rows > DATA_ROWS_PER_SHEET or book.size > SHEET_BYTES:
                    finish()
                    if book is None:
                        filesystem.create_dir(base, recursive=True)
                    number = number + 1 if book is not None and file == key else 0
                    key, name = file, f"{prefix}-{file}-{number:03d}.xlsx"
                    stream = filesystem.open_output_stream(f"{base}/{name}")
                    book = WorkbookWriter(stream, list(header))
                    out.append([name, 0])
                book.add([None if (v is None or (isinstance(v, float) and v != v) or v is pd.NaT) else _plain(v) for v in row])
        finish()
        yield pd.DataFrame(out, columns=["file", "rows"])

    return write


def _plain(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def write_workbooks(
    df: DataFrame,
    folder: str,
    order_by: str | Sequence[str],
    partitions: int,
    text_cells: bool = False,
    prefix: str = "part",
    file_key: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as workbooks under ``folder``; returns the manifest (file, rows).

    Without ``file_key`` rows are range-partitioned on ``order_by`` and each
    partition writes ``<prefix>-<partition>-<n>.xlsx``. With ``file_key``
    each distinct key value gets its own workbook(s) ``<prefix>-<key>-<n>.xlsx``
    (rows hash-partitioned on the key). Rows inside a workbook follow
    ``order_by``. With ``text_cells`` every value is a text cell; otherwise
    numbers, decimals and timestamps keep their types.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    header = list(columns) if columns is not None else df.columns
    cols = [F.col(c).cast("string").alias(c) for c in header] if text_cells else [F.col(c) for c in header]
    if file_key is None:
        spread = df.repartitionByRange(partitions, *order)
        key = F.lpad(F.spark_partition_id().cast("string"), 5, "0")
    else:
        spread = df.repartition(partitions, file_key)
        key = F.col(file_key).cast("string")
    keys = [f"_o_{i}" for i in range(len(order))]
    rows = spread.select(*cols, *[F.col(c).alias(k) for c, k in zip(order, keys, strict=True)], key.alias("_file"))
    # Spark sorts (and spills); the tasks then hold only the rows at hand.
    ordered = rows.sortWithinPartitions("_file", *[F.col(k).asc_nulls_last() for k in keys]).drop(*keys)
    return ordered.mapInPandas(_writer(folder, header, prefix), MANIFEST)

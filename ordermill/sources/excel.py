"""Reading a folder of workbooks: the first sheet of each, first row as the header.

Spark reads the files and hands them to Python in slices, which are put
together on disk and decoded there row by row, so that memory does not grow
with a workbook. Every cell comes back as text, empty cells as null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from tempfile import TemporaryFile
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.xlsx import first_sheet_rows

ROWS_AT_ONCE = 10_000
#: Bytes of workbooks that Python gets at once.
BYTES_AT_ONCE = 8 << 20


def sliced_files(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks under ``path`` in slices: ``file_name``, ``slice_no`` from 0, ``slice``.

    The slices of a file follow each other in one task. They are so small that
    as many as Spark passes to Python together hold ``BYTES_AT_ONCE`` at most.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    at_once = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    size = max(1, BYTES_AT_ONCE // at_once) if at_once > 0 else 1024

    def cut(content: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.length(content) - 1, F.lit(0)), F.lit(size))
        return F.transform(starts, lambda start: F.substring(content, start + 1, F.lit(size)))

    # As the variable of a function the content is read once; as a column it would be copied for each slice.
    slices = F.transform(F.array("content"), cut)[0]
    name = F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name")
    return files.select(name, F.posexplode(slices).alias("slice_no", "slice"))


def _whole_files(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, IO[bytes]]]:
    """Each file's name and content, put together from its slices in a temporary file."""
    name, content = None, None
    for batch in batches:
        for file_name, number, part in batch.itertuples(index=False, name=None):
            if number == 0:
                if content is not None:
                    yield name, content
                    content.close()
                name, content = file_name, TemporaryFile()
            content.write(part)
    if content is not None:
        yield name, content
        content.close()


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows below the header of each workbook's first sheet.

    Columns: ``file_name``, ``row_no`` (data rows from 1) and ``columns``
    bound by header name, as text.
    """
    schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("row_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    wanted = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, content in _whole_files(batches):
            sheet = first_sheet_rows(content)
            header = [h if h is not None else "" for h in next(sheet, [])]
            where = {h: i for i, h in reversed(list(enumerate(header)))}
            places = [where.get(c, -1) for c in wanted]
            numbered = enumerate(sheet, start=1)
            while rows := list(islice(numbered, ROWS_AT_ONCE)):
                out = [[name, n] + [row[i] if 0 <= i < len(row) else None for i in places] for n, row in rows]
                yield pd.DataFrame(out, columns=schema.fieldNames())

    return sliced_files(spark, path).mapInPandas(decode, schema)


def read_order_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Workbooks written from the order table, with the table's types restored.

    Numbers are parsed from their cell text (so cents stay exact) and
    date-time serials are converted back to timestamps.
    """
    from ordermill.schema import SALES_COLUMNS

    text = read_workbooks(spark, path, SALES_COLUMNS)
    day_micros = F.lit(86_400_000_000)

    def ts(c: str):
        micros = F.round(F.col(c).try_cast("decimal(38,18)") * day_micros).cast("bigint")
        return (F.lit("1899-12-30 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=micros / 1_000_000)).alias(c)

    return text.select(
        F.col("order_id").try_cast("bigint").alias("order_id"),
        "product",
        "category",
        F.col("quantity").try_cast("bigint").alias("quantity"),
        F.col("price").try_cast("decimal(18,2)").alias("price"),
        F.col("total_price").try_cast("decimal(28,2)").alias("total_price"),
        ts("created_at"),
        ts("updated_at"),
    )

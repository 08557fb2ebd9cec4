import datetime as dt
import glob
import os
import tempfile
import tracemalloc
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.functions.xlsx import WorkbookWriter, first_sheet_rows
from ordermill.schema import SALES
from ordermill.sinks.excel import write_workbooks
from ordermill.sources.excel import BYTES_AT_ONCE, read_order_workbooks, read_workbooks, sliced_files

T = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
# Made-up order rows with text that stresses the writers.
ROWS = [
    (1, " padded ", "", 1, Decimal("0.10"), Decimal("0.10"), T, T),
    (2, 'quote " and, comma', None, 2, Decimal("12.34"), Decimal("24.68"), None, T),
    (3, "line\nbreak\r\nand\rcr", "Home", 3, Decimal("9999999.99"), Decimal("29999999.97"), T, T),
    (4, "tab\tand _x0041_ \x1c", "Toys", 4, Decimal("1.00"), Decimal("4.00"), T, T),
]


def test_workbook_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SALES)
    manifest = write_workbooks(df, f"{scratch}/x", "order_id", 2).collect()
    assert sum(m["rows"] for m in manifest) == 4
    names = sorted(os.listdir(f"{scratch}/x"))
    again = sorted(m["file"] for m in write_workbooks(df, f"{scratch}/x", "order_id", 2).collect())
    assert names == again
    back = sorted(tuple(r) for r in read_order_workbooks(spark, f"{scratch}/x").collect())
    assert back == sorted(ROWS)


def test_workbooks_are_written_and_read_row_by_row():
    """Neither the writer nor the reader holds a sheet: made-up rows far beyond the memory allowed here."""
    tracemalloc.start()
    with tempfile.TemporaryFile() as target:
        book = WorkbookWriter(target, ["a", "b"])
        for i in range(40_000):
            book.add([i, "x" * 200])
        book.close()
        written = tracemalloc.get_traced_memory()[1]
        target.seek(0)
        data = target.read()
    tracemalloc.reset_peak()
    rows = sum(row == [str(i - 1), "x" * 200] for i, row in enumerate(first_sheet_rows(data)) if i)
    read = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 40_000
    assert max(written, read) < 3_000_000


def test_workbooks_reach_python_in_slices(spark, scratch):
    """However large workbooks are, what Python gets at once is bounded; rows and their numbers stay those of each file."""
    rows = spark.range(3_000).select((F.col("id") % 3).alias("file"), "id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
    write_workbooks(rows, f"{scratch}/books", ["id"], 2, text_cells=True, file_key="file", columns=["id", "text"]).collect()
    slices = sliced_files(spark, f"{scratch}/books")
    at_once = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    assert slices.agg(F.max(F.length("slice"))).first()[0] * at_once <= BYTES_AT_ONCE
    assert slices.count() > 100
    back = read_workbooks(spark, f"{scratch}/books", ["id", "text"]).select(F.substring("file_name", 6, 1), "row_no", "id", "text")
    expected = rows.select("file", F.expr("id div 3 + 1"), "id", "text")
    assert {(int(f), n, int(i), t) for f, n, i, t in back.collect()} == {tuple(r) for r in expected.collect()}

"""Refreshing from raw CSV folders, and looking at a refresh before it runs."""

import datetime as dt
import os
from decimal import Decimal
from ordermill.plans.etl import refresh_from_csv_folder
from ordermill.plans.store import Ledger, VersionedTable


def test_refresh_from_csv_files_with_different_headers(spark, scratch):
    os.makedirs(f"{scratch}/in")
    files = {
        "2.csv": "﻿price,order_id,note,product,quantity\r\n2.50,7,x,Late,1\r\n1.00,8,x,\"Two, \"\"B\"\"\",3\r\n",
        "10.csv": "order_id,product,category,quantity,price,created_at\n8,Again,C,1,1\n\n9,Short,NA,2,4\n11,Long,C,1,1,2024-01-01,extra\n",
        "1.csv": "order_id,product,category,quantity,price,created_at\n7,First,C,1,1.5,2024-01-02\n0,Bad,C,1,1,\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    now = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    table, ledger = VersionedTable(spark, f"{scratch}/orders"), Ledger(spark, f"{scratch}/runs")
    result = refresh_from_csv_folder(spark, f"{scratch}/in", table, ledger, clock=lambda: now)
    assert sorted(tuple(r) for r in table.read().collect()) == [
        (7, "First", "C", 1, Decimal("1.50"), Decimal("1.50"), dt.datetime(2024, 1, 2), now),
        (8, 'Two, "B"', "General", 3, Decimal("1.00"), Decimal("3.00"), now, now),
        (9, "Short", None, 2, Decimal("4.00"), Decimal("8.00"), None, now),
    ]
    assert (result.counts["total_rows"], result.counts["duplicates_removed"], result.counts["valid_rows"]) == (6, 2, 3)
    assert ledger.read().count() == 1

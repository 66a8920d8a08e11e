"""A table scanned from an embedded database equals the rows written to it."""

from __future__ import annotations

import os

from haat.sources.catalog import read_jdbc_table
from tests.rows import spark_rows
from tests.tiny import D, table, ts


def test_partitioned_jdbc_scan_round_trip(spark, scratch):
    rows = [{"id": i, "category": "fuel", "amount": D(f"{i}.25"), "description": f"made-up expense {i}",
             "payment_mode": "cash", "expense_date": ts("2024-01-10 00:00:00").date(),
             "recorded_by": None if i % 3 else "admin:1", "created_at": ts("2024-01-10 09:00:00")}
            for i in range(1, 41)]
    df = table(spark, "expenses", rows)
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df.write.jdbc(url, "EXPENSES", mode="overwrite", properties=props)
    back = read_jdbc_table(spark, "expenses", url, "EXPENSES", props, "id", 1, 40, 4)
    assert back.rdd.getNumPartitions() == 4
    assert spark_rows(back) == spark_rows(df)

"""Each job that has a reference SQL statement returns exactly the statement's rows, on
the regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from haat import entrypoints
from haat.reference_sql import reference_statements
from tests.rows import duck_connection, duck_rows, spark_rows

STATEMENTS = reference_statements()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, dataset, name):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"{dataset} tables not present")
    con = duck_connection(root)
    expected = duck_rows(con, STATEMENTS[name])
    got = spark_rows(getattr(entrypoints, name)(spark, root))
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"

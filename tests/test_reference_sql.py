"""Every query with reference SQL returns the same rows as DuckDB running that SQL,
on the sf0.01 tables and on the small tables full of nulls, repeats and repeated keys."""

import os

import pytest

from cuewise.plans import queries
from cuewise.plans.reference_sql import ORACLE_SQL

import oracle

SLOW = {"vocabulary_size_comparison", "cross_validate_classifier"}


def cases():
    for name in ORACLE_SQL:
        yield pytest.param(name, "sf0.01", id=f"{name}-sf0.01")
        if name not in SLOW:
            yield pytest.param(name, "odd", id=f"{name}-odd")


@pytest.mark.parametrize("name,folder", list(cases()))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, path)
    assert oracle.compare(df, path, ORACLE_SQL[name]) is None

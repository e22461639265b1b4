"""Verify that every job with a SQL spec returns the same schema and rows as its spec."""

import pyarrow as pa
import pytest

from moodwire import queries
from moodwire.specs import list_spec_names, load_spec_sql
from tests.support.compare import assert_same_rows

QUERIES_WITH_SPECS = sorted(set(queries.__all__) & set(list_spec_names()))


def columns(table: pa.Table) -> list:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_job_matches_sql_spec(spark, data, name):
    actual = getattr(queries, name)(spark, data.path).toArrow()
    expected = data.sql(load_spec_sql(name))
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)

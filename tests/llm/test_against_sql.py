"""Check that corpus queries expressible in SQL return the same rows as their reference SQL on DuckDB."""

import pytest

from lotlake.llm import queries
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.near_duplicate_components,
        queries.archived_pages,
        queries.benchmark_overlaps,
        queries.texts_without_boilerplate,
    ],
)
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(spark, query, data_dir("sf0.01"))

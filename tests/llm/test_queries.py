import duckdb
import pytest

from tests.support.results import assert_same_table
from tillhouse.llm import queries
from tillhouse.llm.sql import load_statement

QUERIES_BY_SQL_NAME = {
    "source_targets": queries.source_mix,
    "repeat_removal": queries.repeat_removal,
    "quality_counts": queries.quality_verdicts,
    "license_phrases": queries.license_findings,
    "document_groups": queries.document_groups,
    "embedding_groups": queries.embedding_groups,
}


@pytest.mark.parametrize("name", QUERIES_BY_SQL_NAME)
def test_query_matches_reference_sql(spark, data_root, name):
    sf_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_statement(name)).to_arrow_table()
    result_df = QUERIES_BY_SQL_NAME[name](spark, str(sf_dir))
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)

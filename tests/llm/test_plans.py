import pytest

from tests.llm.corpora import sample_documents
from tests.support import assert_same_table, run_duckdb_query
from tripmart import cli
from tripmart.llm import plans, sql
from tripmart.llm.__main__ import COMMANDS


@pytest.mark.parametrize(
    "plan, statement",
    [
        (plans.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
        (plans.repeated_lines, sql.REPEATED_LINES_SQL),
    ],
    ids=["contamination", "lines"],
)
def test_report_matches_reference_sql(spark, small_dir, plan, statement):
    assert_same_table(
        plan(spark, small_dir).toArrow(), run_duckdb_query(small_dir, statement)
    )


def test_cli_redacts_documents(spark, small_dir, tmp_path):
    output = str(tmp_path / "redacted")
    assert (
        cli.main(["redacted_documents", small_dir, "--output", output], COMMANDS) == 0
    )
    before = dict(sample_documents(small_dir))
    after = {row.doc_id: row.text for row in spark.read.parquet(output).collect()}

    def find_sensitive_doc_ids(texts):
        return {
            doc_id
            for doc_id, text in texts.items()
            if "@" in text or 'token = "' in text
        }

    assert find_sensitive_doc_ids(before) and not find_sensitive_doc_ids(after)
    assert all(
        "[REDACTED]" in after[i] or after[i] == text for i, text in before.items()
    )

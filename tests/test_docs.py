"""Check that the job list in docs/jobs.md matches the code."""

import re
from pathlib import Path

from faremill.catalog import get_job_summary, summary
from faremill.result_sql import result_sql
from tests.expected import query_arrow_table

JOBS_MARKDOWN = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
DOCUMENTED_JOBS = re.findall(
    r"^\| `(\w+)` \| (.*) \| (.*) \|$", JOBS_MARKDOWN, re.MULTILINE
)


def test_documented_descriptions_match_list_command():
    assert {name: text for name, text, _ in DOCUMENTED_JOBS} == {
        name: summary(job) for name, job in get_job_summary().items()
    }


def test_documented_columns_match_reference_sql(empty_dir):
    documented_columns = {
        name: columns.split(", ") for name, _, columns in DOCUMENTED_JOBS
    }
    for name, statement in result_sql().items():
        assert (
            documented_columns[name]
            == query_arrow_table(empty_dir, statement).column_names
        )

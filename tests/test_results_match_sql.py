"""Test every job that has an exact expected result against its reference SQL."""

import pytest

from faremill.catalog import get_job_summary
from faremill.result_sql import result_sql
from tests.expected import assert_same_rows, query_arrow_table

STATEMENTS = result_sql()
# These jobs write predictions, so they fail if no model is available.
JOBS_REQUIRING_MODEL = (
    "score_trips",
    "score_trip_csv",
    "quote_fare_ranges",
    "model_input_vectors",
    "stream_error_windows",
    "stream_corrected_store",
)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_result_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(
        "model_only_dir"
        if tables == "empty_dir" and name in JOBS_REQUIRING_MODEL
        else tables
    )
    assert_same_rows(
        get_job_summary()[name](spark, data_dir).toArrow(),
        query_arrow_table(data_dir, STATEMENTS[name]),
    )


@pytest.mark.parametrize("name", JOBS_REQUIRING_MODEL)
def test_job_without_model_fails_before_publishing(spark, empty_dir, tmp_path, name):
    with pytest.raises(LookupError, match="no saved model"):
        get_job_summary()[name](spark, empty_dir, str(tmp_path))
    assert not any(tmp_path.iterdir())

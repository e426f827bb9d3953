"""Test how every named query handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedgauge.plans.catalog import discover_queries, discover_sql_definitions
from tests.support import write_dataset

QUERIES = discover_queries()
DEFINITIONS = discover_sql_definitions()

QUERIES_REQUIRING_SAMPLE = {
    "aa_test",
    "aa_pvalues",
    "aa_false_positive_rate",
    "pvalue_histogram",
    "repeated_subsamples",
}
FIXED_ROW_COUNTS = {
    "ab_test": 1,
    "bucket_forecast": 2016,
    "compare_bootstrap": 1,
    "compare_sensitivity": 4,
    "detector_sweep": 144,
    "linearized_test": 4,
    "sample_size_plan": 12,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected cases concurrently, because a single query on small data leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["name"], params["folder"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_REQUIRING_SAMPLE))
def test_empty_input_returns_expected_row_count(runs, name, folder):
    assert runs[name, folder].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_SAMPLE))
def test_sampling_queries_raise_on_empty_input(runs, name, folder):
    with pytest.raises(ValueError, match="too few for a sample"):
        runs[name, folder].result()

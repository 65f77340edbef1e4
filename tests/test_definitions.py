"""Tests that every job with a SQL definition returns the same result as that SQL."""

from functools import cache
from typing import NamedTuple

import pytest

from chatshelf.cli import JOBS
from chatshelf.plans.definitions import list_definition_names, sql_definition
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    settings_of,
    run_cases_concurrently,
)


class Scenario(NamedTuple):
    data: str
    settings: dict[str, str]
    jobs: list[str]


SCENARIOS = {
    "awkward rows": Scenario(
        "awkward_dir", {}, [name for name in list_definition_names() if name in JOBS]
    ),
    "sample data": Scenario(
        "small_dir",
        {},
        [
            "assemble_book_features",
            "author_profiles",
            "co_rated_books",
            "gif_leaderboards",
            "matrix_products",
            "prepare_sessions",
            "sample_skewness_kurtosis",
        ],
    ),
    "nothing broadcast": Scenario(
        "awkward_dir",
        LARGE_TABLE_CONF,
        [
            "assign_sessions",
            "author_keywords",
            "baseline_rating_errors",
            "classify_sentiment",
            "extract_entities",
            "gif_leaderboards",
            "matrix_products",
            "profanity_report",
            "sample_skewness_kurtosis",
            "standardize_book_features",
        ],
    ),
    "empty tables": Scenario(
        "empty_dir",
        {},
        [
            "assemble_book_features",
            "baseline_rating_errors",
            "chat_analysis_run",
            "co_rated_books",
            "gram_matrix",
            "listed_author_gif_totals",
            "session_gap_sweep",
            "stage_row_counts",
        ],
    ),
    "another zone, no ANSI mode": Scenario(
        "awkward_dir",
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
        [
            "gap_quantiles",
            "merge_sessions",
            "message_word_counts",
            "monthly_tone_trend",
        ],
    ),
}
CASES = [
    (scenario_name, job)
    for scenario_name, scenario in SCENARIOS.items()
    for job in scenario.jobs
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    @cache
    def run_scenario(scenario_name):
        data_fixture, spark_conf, jobs = SCENARIOS[scenario_name]
        data_dir = request.getfixturevalue(data_fixture)

        def assert_job_matches_sql(job):
            assert_matches_sql(
                JOBS[job](spark, data_dir), data_dir, sql_definition(job)
            )

        with settings_of(spark, spark_conf):
            return run_cases_concurrently(assert_job_matches_sql, jobs)

    return run_scenario


@pytest.mark.parametrize(("scenario", "job"), CASES)
def test_job_matches_sql_definition(comparisons, scenario, job):
    comparisons(scenario)[job].result()

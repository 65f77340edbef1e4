from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chatshelf.functions.times import parse_utc_time, seconds_between
from chatshelf.operators.messages import local_time
from tests.helpers import evaluate_column_function, settings_of

VALID_TIMESTAMPS = {
    "2024-03-10": datetime(2024, 3, 10),
    " 2024-03-10 02:30 ": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
    "2024-03-10 02:30+05:30": datetime(2024, 3, 9, 21),
    "2024-03-10T02:30:01.5-00:30": datetime(2024, 3, 10, 3, 0, 1, 500000),
    "2024-03-10 23:59+23:59": datetime(2024, 3, 10),
    "2024-02-29 23:59:59.999999+00:00": datetime(2024, 2, 29, 23, 59, 59, 999999),
    "1500-01-01 00:00:00.000001Z": datetime(1500, 1, 1, 0, 0, 0, 1),
    "03/01/2024 21:30": datetime(2024, 3, 1, 21, 30),
    "03/01/2024 21:30:15": datetime(2024, 3, 1, 21, 30, 15),
}
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "junk",
        "2024",
        "2024-3-1",
        "2024-03-10Z",
        "2024-03-10 02",
        "2024-03-10\n",
        "\t2024-03-10",
    ],
    *[
        "2023-02-29",
        "2024-03-10 24:00",
        "2024-03-10 23:59:60",
        "0000-01-01",
        "13/01/2024 10:00",
        "03/01/2024",
    ],
    *[
        "2024-03-10 02:30:00.1234567",
        "2024-03-10 02:30.5",
        "2024-03-10 02:30+25:00",
        "2024-03-10 02:30 UTC",
    ],
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    with settings_of(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column_function(
            spark, parse_utc_time, VALID_TIMESTAMPS
        ) == list(VALID_TIMESTAMPS.values())
        assert evaluate_column_function(spark, local_time, ["2024-03-09 23:30"]) == [
            datetime(2024, 3, 10, 2, 30)
        ]


def test_invalid_timestamps_parse_to_null(spark):
    assert evaluate_column_function(spark, parse_utc_time, INVALID_TIMESTAMPS) == [
        None
    ] * len(INVALID_TIMESTAMPS)


def test_elapsed_time_ignores_daylight_saving(spark):
    start = F.expr("TIMESTAMP_NTZ '2024-03-10 01:30:00'")
    with settings_of(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        end_times = [datetime(2024, 3, 10, 3, 30, 0, 999999)]
        assert evaluate_column_function(
            spark, lambda end: seconds_between(start, end), end_times, "timestamp_ntz"
        ) == [7200]

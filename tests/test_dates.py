import datetime as dt

import pytest

from daily_rollup.functions.dates import parse_date_arg, parse_date_arg_py

# Date arguments as typed by users (made up for the test), with the day each
# names or None when invalid.
ARGS = [
    ("20240115", dt.date(2024, 1, 15)),
    ("20240229", dt.date(2024, 2, 29)),
    ("20230229", None),
    ("20241301", None),
    ("2024-01-15", None),
    ("202401150", None),
    ("2024131", None),
    ("202415", None),
    (" 20240115", None),
    ("20240115\n", None),
    ("２０２４０１１５", None),
    ("00000101", None),
    ("", None),
    (None, None),
]


def test_spark_parsing(spark):
    df = spark.createDataFrame([(a,) for a, _ in ARGS], "date_arg string")
    got = [r["d"] for r in df.select(parse_date_arg("date_arg").alias("d")).collect()]
    assert got == [d for _, d in ARGS]


@pytest.mark.parametrize("arg,expected", ARGS)
def test_single_argument_parsing_agrees(arg, expected):
    if expected is None:
        with pytest.raises(ValueError):
            parse_date_arg_py(arg)
    else:
        assert parse_date_arg_py(arg) == expected

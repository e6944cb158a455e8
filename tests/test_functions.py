"""Tests for scalar column functions. Names, addresses and malformed strings are synthetic."""

import math
from datetime import datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhall.functions import numbers, outcomes, postcodes, schedule, text, times
from tallyhall.functions.distributions import chi_square_upper_tail
from tallyhall.operators.reshaping import local_table
from tests.support import apply_rule, rows_of

RULES = {
    "strip": (
        text.strip,
        {"\xa0 a \n b\t\N{IDEOGRAPHIC SPACE}": "a \n b", " ": "", None: None},
    ),
    "blank to null": (
        text.blank_to_null,
        {
            " None ": None,
            "nan": None,
            "\t": None,
            "": None,
            "NONE": "NONE",
            " nan x": "nan x",
        },
    ),
    "email": (
        text.clean_email,
        {
            " A@Example.COM ": "a@example.com",
            " NAN ": None,
            "None": "none",
            "ZOË\xa0": "zoë",
        },
    ),
    "name": (
        text.clean_name,
        {" Nan ": "Nan", " nan ": None, "Ann  Lee\n": "Ann  Lee"},
    ),
    "weekday": (
        schedule.weekday,
        {
            "ASC Monday 6pm": "Monday",
            "ACD Wed 7pm": "Wednesday",
            "thurs club": "Thursday",
            "Tues/Fri": "Tuesday",
            "sun hat": "Sunday",
            "Mondays and SAT": "Saturday",
            "Weds": None,
            "émon _fri": None,
            "x " * 50_000 + "fri": "Friday",
            None: None,
        },
    ),
    "time of day": (
        schedule.time_of_day,
        {
            "ACD Wed 7pm": "7 pm",
            "4:30-5:30PM": "4:30-5:30 pm",
            "4 \t-\xa05  pm": "4 - 5 pm",
            "4pm-5pm": "4 pm",
            "6.30pm": "30 pm",
            "99pm": "99 pm",
            "é7pm 123pm 5pms": None,
            "18:00": None,
            None: None,
        },
    ),
    "class type": (
        schedule.class_type,
        {
            "ASC Sunday 9am": "ASC",
            "asc-club": "ASC",
            "Mascot": "ACD",
            "éasc asc_": "ACD",
            "": "ACD",
            None: None,
        },
    ),
    "outward postcode": (
        postcodes.outward_postcode,
        {
            "se23 1aa": "SE23",
            "SW182DD": "SW18",
            " B R1": "BR1",
            "SE4 1EE": None,
            "CR0": None,
            "CRO": None,
            "N1 9GU": None,
            "\tSE23": None,
            None: None,
        },
    ),
    "another service area": (
        partial(postcodes.outward_postcode, allowed=["SW1A", "SW1A"]),
        {"sw1a 1aa": "SW1A", "SE23": None},
    ),
    "no service area": (
        partial(postcodes.outward_postcode, allowed=[]),
        {"SE23": None, "": None},
    ),
    "repaired postcode": (
        postcodes.repaired_postcode,
        {
            "SE4 1EK": "SE4",
            "cro 2fk": "CR0",
            "\tse-23": "SE23",
            "SE2 3AK": None,
            None: None,
        },
    ),
    "decimal": (
        partial(numbers.parse_as, data_type="double"),
        {
            " -1.5e2 ": -150.0,
            ".5": 0.5,
            "5.": 5.0,
            "£12.50": None,
            "1d": None,
            "inf": None,
            "": None,
        },
    ),
    "export time": (
        times.parse_export_time,
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
            "2023-02-29 10:00:00": None,
            "2024-01-01 10:00": None,
            "2024-01-01 10:00:00\n": None,
            "0000-01-01 10:00:00": None,
        },
    ),
    "mixed time": (
        times.parse_mixed_time,
        {
            " 2024-03-01\n": datetime(2024, 3, 1),
            "2024-03-01T00:15+01:00": datetime(2024, 2, 29, 23, 15),
            "2024-03-01 00:15-00:30": datetime(2024, 3, 1, 0, 45),
            "2024-03-01 00:15:07.25Z": datetime(2024, 3, 1, 0, 15, 7, 250000),
            "04/11/2018 00:30": datetime(2018, 11, 4, 0, 30),
            "2024-03-01t00:15": None,
            "2024-03-01T00:15+18:01": None,
            "2024-03-01 00:15:07.1234567": None,
            "30/02/2024 10:00": None,
            "01/02/2024 24:00": None,
            "01/02/0000 10:00": None,
            "1/2/2024 10:00": None,
        },
    ),
    "another time format": (
        partial(times.parse_mixed_time, fallback_format="MM.dd.yyyy"),
        {"11.04.2018": datetime(2018, 11, 4), "04/11/2018 00:30": None},
    ),
}


@pytest.mark.parametrize("name", RULES)
def test_column_function_returns_expected_values(spark, name):
    column_fn, cases = RULES[name]
    assert apply_rule(spark, column_fn, cases) == list(cases.values())


def test_strip_matches_whitespace_constant(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    stripped = apply_rule(spark, text.strip, characters)
    assert {c for c, result in zip(characters, stripped) if not result} == set(
        text.WHITE_SPACE
    )


def test_lifetime_uses_elapsed_days_not_calendar_days(spark):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
        (datetime(2024, 1, 1), datetime(2024, 2, 1)),
        (datetime(2018, 11, 3, 12), datetime(2018, 11, 4, 12)),
        (None, None),
    ]
    df = local_table(spark, intervals, "first timestamp_ntz, last timestamp_ntz")
    months = rows_of(df.select(outcomes.lifetime_months("first", "last")))
    assert months == [(0.0,), (1.03,), (0.03,), (None,)]


def test_outcome_and_missed_payment_label(spark):
    truth_table = [
        (1, 5.0, "Refunded", 1),
        (1, 0.0, "Active", 1),
        (2, 0.0, "Cancelled", 0),
        (2, 5.0, "Active", 1),
        (2, -5.0, "Active", 0),
        (0, 0.0, "Active", 0),
    ]
    df = local_table(spark, truth_table, "n bigint, refunded double")
    input_cols = F.col("n"), F.col("refunded")
    labelled_df = df.select(
        "*", outcomes.outcome(*input_cols), outcomes.missed_payment(*input_cols)
    )
    assert rows_of(labelled_df) == truth_table


def integrate_chi_square_tail(statistic, dof, steps=100_000):
    """Integrate the chi-square upper tail with Simpson's rule, substituting u = sqrt(x)."""
    step_size = (math.sqrt(dof) + 15) / steps
    sqrt_x = math.sqrt(statistic) + step_size * np.arange(steps + 1)
    log_normalizer = dof / 2 * math.log(2) + math.lgamma(dof / 2)
    density = 2 * np.exp((dof - 1) * np.log(sqrt_x) - sqrt_x**2 / 2 - log_normalizer)
    return step_size / 3 * (density[:-1:2] + 4 * density[1::2] + density[2::2]).sum()


def test_chi_square_tail_matches_numerical_integration(spark):
    cases = [(x, k) for k in (1, 2, 3, 18) for x in (0.001, 3.99, 4.01, 25.0, 900.0)]
    cases += [(2000.0, 2001), (3000.0, 2000)]
    df = local_table(spark, cases, "x double, k int")
    p_values = [row[0] for row in rows_of(df.select(chi_square_upper_tail("x", "k")))]
    assert p_values == pytest.approx(
        [integrate_chi_square_tail(*case) for case in cases], rel=1e-9, abs=0
    )


def test_chi_square_tail_boundary_values(spark):
    df = local_table(spark, [(0.0, 0), (0.0, 3), (1e9, 3), (1e9, 4)], "x double, k int")
    assert rows_of(df.select(chi_square_upper_tail("x", "k"))) == [
        (1,),
        (1,),
        (0,),
        (0,),
    ]

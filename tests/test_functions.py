from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.functions.geo import haversine_distance
from blotter.functions.times import format_time_of_day, format_date, time_slot
from blotter.plans.cleanse import get_accepted_rows, cleanse, too_long_rows
from blotter.quality.profile import find_frequent_values
from blotter.schema import EXTRACT
from tests.support import to_multiset, configured, frame


def cleansed(spark, input_col, values, output_col, **options):
    """Map each input value to its cleansed `output_col` value. Rows are dated on the day DST began in 2021."""
    rows = [
        {"dr_no": index, "date_occ": "03/14/2021", input_col: value}
        for index, value in enumerate(values)
    ]
    output_by_index = dict(
        to_multiset(
            cleanse(frame(spark, EXTRACT, rows), **options).select("dr_no", output_col)
        ).keys()
    )
    return {value: output_by_index[index] for index, value in enumerate(values)}


def test_times_are_padded_with_leading_zeros(spark):
    times = {
        "2130": (21, 30),
        "845": (8, 45),
        "130": (1, 30),
        "45": (0, 45),
        "1": (0, 1),
        "0230": (2, 30),
    }
    expected = {
        text: datetime(2021, 3, 14, *hour_minute) for text, hour_minute in times.items()
    }
    assert cleansed(spark, "time_occ", times, "date_occured") == expected


def test_invalid_times_default_to_midnight_or_optionally_null(spark):
    invalid_times = [
        None,
        "",
        "2400",
        "0860",
        "60",
        "14:30",
        "-1",
        "00845",
        " 845",
        "845\n",
        "٨٤٥",
    ]
    assert set(cleansed(spark, "time_occ", invalid_times, "date_occured").values()) == {
        datetime(2021, 3, 14)
    }
    assert set(
        cleansed(
            spark, "time_occ", invalid_times, "date_occured", default_clock=None
        ).values()
    ) == {None}


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_only_valid_dates_are_parsed_under_any_parser_policy(spark, policy):
    dates = {
        "02/29/2020 12:00:00 AM": date(2020, 2, 29),
        "12/31/2024": date(2024, 12, 31),
    }
    dates |= dict.fromkeys(
        [
            "02/29/2021",
            "99/99/2020",
            "7/4/2022 12:00",
            "2023-04-17",
            "01/01/0000",
            "",
            None,
        ]
    )
    with configured(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert cleansed(spark, "date_rptd", dates, "date_reported") == dates


def test_addresses_are_normalized_but_not_trimmed(spark):
    addresses = {
        "  800 N   PLACENTIA \t PLACE ": " 800 N PLNTIA PL ",
        "1 Elm Place": "1 Elm Place",
        "1  ELM": "1  ELM",
        "PLACEACE": "PLACE",
        None: None,
    }
    assert cleansed(spark, "location", addresses, "location_name") == addresses


def test_only_null_victim_codes_are_filled(spark):
    assert cleansed(spark, "vict_sex", [None, "", "F"], "vict_sex") == {
        None: "X",
        "": "",
        "F": "F",
    }


def test_length_limits_count_code_points_after_cleansing(spark):
    within_limit = [
        {"location": "1" + " " * 400 + "ELM"},
        {"area_name": "😀" * 255},
        {"status": "😀😀"},
        {},
    ]
    too_long = [{"location": "x" * 256}, {"vict_sex": "F  "}]
    df = frame(
        spark,
        EXTRACT,
        [{"dr_no": index, **row} for index, row in enumerate(within_limit + too_long)],
    )
    assert to_multiset(get_accepted_rows(df).select("dr_no")) == to_multiset(
        [(0,), (1,), (2,), (3,)]
    )
    assert to_multiset(
        too_long_rows(df, "a load").select("dr_no", "load_label")
    ) == to_multiset([(4, "a load"), (5, "a load")])


@pytest.mark.parametrize(
    "text",
    [
        "it's",
        "back\\slash\\",
        '"quoted"',
        "two\nlines",
        "%_",
        "${spark.app.name}",
        "😀",
    ],
)
def test_string_literals_preserve_special_characters(spark, text):
    df = frame(spark, EXTRACT, [{"location": text, "status": "too long"}])
    assert too_long_rows(df, text).first().load_label == text
    assert to_multiset(find_frequent_values(df.select("location"))) == to_multiset(
        [("location", text, 1)]
    )


def test_formatting_preserves_times_in_dst_gap(spark):
    times = frame(spark, "at timestamp_ntz", [(datetime(2021, 3, 14, 2, 5),), (None,)])
    formatted = times.select(format_date(times.at), format_time_of_day(times.at))
    assert to_multiset(formatted) == to_multiset(
        [("03/14/2021 12:00:00 AM", "0205"), (None, None)]
    )


def test_time_slots_have_equal_width_before_unix_epoch(spark):
    times = frame(
        spark,
        "at timestamp_ntz",
        [(datetime(1970, 1, 1) + timedelta(minutes=m),) for m in (-61, -1, 0, 60)],
    )
    assert to_multiset(
        times.select(time_slot(times.at, timedelta(hours=1)))
    ) == to_multiset([(-2,), (-1,), (0,), (1,)])


def test_haversine_distance_across_antimeridian(spark):
    distance_m = haversine_distance(*map(F.lit, (0, 179.5, 0, -179.5)))
    assert spark.range(1).select(distance_m).first()[0] == pytest.approx(111_195, 1e-4)

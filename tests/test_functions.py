"""Unit tests for column functions. The malformed inputs are synthetic."""

from __future__ import annotations

import string
from itertools import product

import pytest
from pyspark.sql import functions as F

from firmweave.functions import csv_line, identifiers, text
from firmweave.functions.geo import coordinate_key, distance_m
from firmweave.operators import standardize
from firmweave.sources.literals import literal_frame


def parse_csv_fields(line):
    return F.when(
        csv_line.has_valid_quoting(line),
        F.transform(csv_line.split_fields(line), csv_line.unquote_field),
    )


def test_parses_very_long_quoted_csv_field(spark):
    value = 'say "hi", ' * 50_000
    line_df = literal_frame(
        spark, [('"{}",x'.format(value.replace('"', '""')),)], "line string"
    )
    assert line_df.select(parse_csv_fields("line")).first()[0] == [value, "x"]


def test_street_prefix_expansion_slices_untrimmed_input(spark):
    expected = {"r. Alfa": "RUA ALFA", "Av. Alfa ": "AV. ALFA", None: None}
    expected |= {"R.Alfa": "RUAALFA", " R. Alfa": "RUA. ALFA", "R. Alfa ": "RUA ALFA "}
    streets_df = literal_frame(
        spark, [(street, street) for street in expected], "raw string, street string"
    )
    assert (
        dict(standardize.expand_street_prefix(streets_df, "street").collect())
        == expected
    )


def test_house_numbers_split_into_digits_and_non_digits(spark):
    numbers_df = literal_frame(
        spark, [("12b",), ("12",), ("S/N",), ("12-14",), (None,)], "number string"
    )
    expected = [("12", "b"), ("12", ""), ("", "S/N"), ("1214", "-"), (None, None)]
    assert standardize.split_house_number(numbers_df, "number").collect() == expected


def test_renaming_an_unknown_column_fails(spark):
    with pytest.raises(ValueError, match="bairro"):
        standardize.conform_columns(spark.range(1), {"bairro": "district"})


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coordinate_keys_use_plain_decimal_notation(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = [
        (-10.123, -40.0, "-10.123-40"),
        (100.0, 5e-9, "1000.000000005"),
        (-1e-12, 0.12345678906, "00.1234567891"),
        (1e30, 1.0, f"{10**30}1"),
        (1.0, None, None),
    ]
    points_df = literal_frame(
        spark, [row[:2] for row in expected], "a double, b double"
    )
    assert points_df.select("*", coordinate_key("a", "b")).collect() == expected


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    expected = [
        (0.0, 179.9999, 0.0, -179.9999, 22),
        (12.0, -94.0, -12.0, 86.0, 20_015_087),
        (1.0, 1.0, None, 1.0, None),
    ]
    pairs_df = literal_frame(
        spark, [row[:4] for row in expected], "a double, b double, c double, d double"
    )
    assert pairs_df.select("*", distance_m(*map(F.col, "abcd"))).collect() == expected


def test_surrogate_keys_distinguish_null_positions(spark):
    key_parts_df = literal_frame(
        spark, [("a", None), (None, "a"), (None, None), ("a", "")], "x string, y string"
    )
    assert (
        key_parts_df.select(identifiers.surrogate_key(["x", "y"]))
        .dropna()
        .distinct()
        .count()
        == 4
    )


def test_trigram_codes_are_unique_for_normalized_text(spark):
    all_trigrams = [
        ("".join(chars),)
        for chars in product(string.ascii_uppercase + string.digits + " ", repeat=3)
    ]
    codes_df = literal_frame(spark, all_trigrams, "gram string").select(
        F.explode(text.trigrams("gram"))
    )
    assert codes_df.distinct().count() == len(all_trigrams)

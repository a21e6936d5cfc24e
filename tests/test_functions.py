"""Test column expressions against hand-computed values and plain Python equivalents."""

import itertools
import math
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, struct, transform

from tallymeans.functions import fields, text, vectors
from tallymeans.sources.tables import create_local_df
from tests import brute_force


def evaluate(spark, column, values, value_type="STRING"):
    df = create_local_df(spark, f"x {value_type}", [[value] for value in values])
    return [value for (value,) in df.select(column).collect()]


@pytest.mark.parametrize(
    ("line", "space", "whitespace"),
    [
        (" a  b ", ["", "a", "", "b"], ["a", "b"]),
        ("a\tb", ["a\tb"], ["a", "b"]),
        ("a\x0bb\xa0c\fd", ["a\x0bb\xa0c\fd"], ["a\x0bb\xa0c", "d"]),
        ("a \t", ["a", "\t"], ["a"]),
        ("", [""], []),
        ("  ", [], []),
        (None, None, None),
    ],
)
def test_tokenize(spark, line, space, whitespace):
    tokens_by_rule = array(
        text.tokenize("x", "space"), text.tokenize("x", "whitespace")
    )
    assert evaluate(spark, tokens_by_rule, [line]) == [[space, whitespace]]


def test_tokenize_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        text.tokenize("x", "commas")


def test_split_lines_matches_text_file_semantics(spark):
    documents = ["a\r\nb\rc\n\nd\n", "", "a\n\n"]
    expected = [["a", "b", "c", "", "d"], [""], ["a", ""]]
    assert evaluate(spark, text.split_lines("x"), documents) == expected


def test_collapse_whitespace_matches_python_regex(spark):
    texts = ["".join(t) for t in itertools.product(" \t\n\x0b\f\r\xa0a", repeat=3)]
    expected = [re.sub(r"[ \t\n\x0b\f\r]+", " ", t) for t in texts]
    assert evaluate(spark, text.collapse_whitespace("x"), texts) == expected


def test_to_lowercase_is_locale_independent(spark):
    words = ["TITLE", "ÉI", "İ", "ΟΔΟΣ", "\U00010400"]
    assert evaluate(spark, text.to_lowercase("x"), words) == [
        word.lower() for word in words
    ]


def test_split_fields_drops_only_trailing_empty_fields(spark):
    lines = ["1,,2,,", ",a", ",,,", "", "a, ,", None]
    expected = [["1", "", "2"], ["", "a"], [], [""], ["a", " "], None]
    assert evaluate(spark, fields.split_fields("x"), lines) == expected


def test_split_and_unquote_csv_fields(spark):
    values = transform(fields.split_csv_record("x"), fields.unquote)
    lines = ['1,"a,b",,', '"say ""hi""",x"y', '"open,1', '"' + "a," * 20_000 + '"']
    expected = [
        ["1", "a,b", "", ""],
        ['say "hi"', 'x"y'],
        ['"open', "1"],
        ["a," * 20_000],
    ]
    assert evaluate(spark, values, lines) == expected


def test_parse_double_accepts_only_finite_decimals(spark):
    texts = [
        "".join(t) for n in range(5) for t in itertools.product("1.e+- ", repeat=n)
    ]
    texts += [
        "1e999",
        "-1e999",
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        "\x0b2\f",
        "\x011",
    ]
    decimal_pattern = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII
    )
    numbers = [float(t) if decimal_pattern.fullmatch(t) else math.nan for t in texts]
    expected = [number if math.isfinite(number) else None for number in numbers]
    assert evaluate(spark, fields.parse_double("x"), texts) == expected


def test_strict_parse_double_raises_on_invalid_number(spark):
    assert evaluate(spark, fields.parse_double("x", strict=True), [" 2.5"]) == [2.5]
    with pytest.raises(SparkRuntimeException, match="not a finite number: '2mm'"):
        evaluate(spark, fields.parse_double("x", strict=True), ["2mm"])


def test_format_double_notation(spark):
    cases = {
        3.0: "3.0",
        -0.0: "-0.0",
        0.001: "0.001",
        2e-4: "2.0E-4",
        9999999.0: "9999999.0",
        -1.5e7: "-1.5E7",
        2e23: "2.0E23",
        1e100: "1.0E100",
        2.82879384806159e17: "2.82879384806159E17",
    }
    assert evaluate(spark, fields.format_double("x"), cases, "DOUBLE") == list(
        cases.values()
    )


def test_format_double_uses_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(0)
    numbers = (
        rng.normal(size=6000) * 10.0 ** rng.integers(-30, 30, size=6000)
    ).tolist()
    numbers += [float(f"{x:.{i % 16}e}") for i, x in enumerate(numbers)]
    numbers += [2.0**power for power in range(-80, 80)]
    formatted = evaluate(spark, fields.format_double("x"), numbers, "DOUBLE")
    assert [Decimal(value) for value in formatted] == [
        Decimal(repr(number)) for number in numbers
    ]


def test_format_vector(spark):
    values = [[1.0, 2.5], [0.0, -2e23]]
    formatted = evaluate(
        spark, fields.format_vector("x", ", "), values, "ARRAY<DOUBLE>"
    )
    assert formatted == ["1.0, 2.5", "0.0, -2.0E23"]


def test_is_finite_vector(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    actual = evaluate(
        spark,
        vectors.is_finite_vector("x", 2),
        [[1.0, -2.0], *invalid],
        "ARRAY<DOUBLE>",
    )
    assert actual == [True] + [False] * len(invalid)


def test_vector_arithmetic(spark):
    other = vectors.constant_array(np.array([4.0, -2.0]))
    results = struct(
        vectors.squared_distance("x", other),
        vectors.euclidean_distance("x", other),
        vectors.vector_add("x", other),
        vectors.vector_divide("x", 4),
    )
    equal_length, shorter = evaluate(
        spark, results, [[1.0, 2.0], [1.0]], "ARRAY<DOUBLE>"
    )
    assert tuple(equal_length) == (25.0, 5.0, [5.0, 0.0], [0.25, 0.5])
    assert shorter[:2] == (None, None)


@pytest.mark.parametrize("k", [2, 40])
def test_squared_distances_match_brute_force_for_small_and_large_k(spark, k):
    centers, points = np.split(np.random.default_rng(k).normal(size=(k + 5, 3)), [k])
    centers_col = vectors.constant_array(centers)
    points_df = brute_force.make_points_df(spark, points).withColumn("own", centers_col)
    rows = points_df.select(
        vectors.squared_distances_to("features", centers),
        vectors.squared_distances_to_row_centers("features", "own", k, 3),
    ).collect()
    for actual in zip(*rows):
        np.testing.assert_array_equal(
            actual, brute_force.squared_distances(points, centers)
        )

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, transform

from tallyhouse.functions import csv_fields, messages, numbers, text, times
from tallyhouse.functions.risk import risk_tier
from tallyhouse.plans.games.messages import decode
from tallyhouse.schemas import DATE, INT, MONEY
from tests.building import make_df
from tests.comparing import collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Check a column function against an input-to-output mapping, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_func, schema, cases):
        input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = make_df(spark, schema, input_rows)
        results = collect_tuples(df.select(column_func(*map(F.col, df.columns))))
        assert repr(dict(zip(cases, (result for (result,) in results)))) == repr(cases)

    return assert_cases


def test_lenient_double(check):
    valid = {"96": 96.0, " 96.5\t\n": 96.5, "9.65e1": 96.5, "+.5": 0.5, "5.": 5.0}
    non_finite = {"NaN": math.nan, "-Infinity": -math.inf, "1e999": math.inf}
    invalid = [
        "96,5",
        "96.5%",
        "n/a",
        "96f",
        "0x1p3",
        "\xa096",
        "٩٦",
        ".",
        "1e",
        "",
        None,
    ]
    check(
        numbers.lenient_double,
        "t string",
        {**valid, **non_finite, **dict.fromkeys(invalid)},
    )


def test_any_double(check):
    valid = {
        "9.65e1": 96.5,
        "96.5f": 96.5,
        "\x01 1D ": 1.0,
        "0x1p3": 8.0,
        "-0x.8P1d": -1.0,
    }
    non_finite = {
        "nan": math.nan,
        "-NaN": math.nan,
        "-INF": -math.inf,
        "+infinity": math.inf,
    }
    invalid = ["96,5", "96.5%", "0x10", "-nan", "\xa096", "f", "", None]
    check(
        numbers.any_double,
        "t string",
        {**valid, **non_finite, **dict.fromkeys(invalid)},
    )


def test_finite_double(check):
    check(
        numbers.finite_double, "t string", {"-1": -1.0, "NaN": None, "-Infinity": None}
    )


def test_lenient_int_truncates_fractional_part(check):
    valid = {"2019.9": 2019, ".5": 0, " -7.9 ": -7, "+3.": 3, "-2147483648": -(2**31)}
    invalid = ["2e3", "2147483648", "1.2.3", "unknown", ".", "-", "", None]
    check(numbers.lenient_int, "t string", {**valid, **dict.fromkeys(invalid)})


def test_percent_rounds_correctly_for_ties_and_large_counts(check):
    cases = {
        (1, 800): Decimal("0.13"),
        (2, 3): Decimal("66.67"),
        (10**15, 800 * 10**15 + 1): Decimal("0.12"),
        (2**63 - 1, 2**63 - 1): Decimal("100.00"),
        (0, 0): None,
    }
    check(numbers.percent, "a long, b long", cases)


def test_ratio_is_null_for_zero_divisor(check):
    check(
        numbers.ratio, "a long, b long", {(1, 4): 0.25, (1, 0): None, (None, 1): None}
    )


def test_flag_parses_three_truthy_strings(check):
    cases = {
        "True": True,
        "true": True,
        "1": True,
        "TRUE": False,
        "yes": False,
        None: None,
    }
    check(text.flag, "t string", cases)


def test_empty_to_null_preserves_whitespace(check):
    check(text.empty_to_null, "t string", {"": None, " ": " ", None: None})


def test_normalize_label_strips_unicode_whitespace(check):
    whitespace_chars = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    cases = {f"{char}Very  LOW{char * 2}": "very  low" for char in whitespace_chars}
    check(
        text.normalize_label,
        "t string",
        {**cases, "\u200bLow": "\u200blow", " ": "", None: ""},
    )


def test_risk_tier(check):
    cases = {
        (None, "high"): "unknown",
        (94.99, "low"): "high",
        (95.0, "low"): "medium",
        (96.99, "low"): "medium",
        (97.0, "\tVery Low"): "low",
        (99.0, "HIGH"): "high",
        (97.0, None): "medium",
        (math.nan, "low"): "medium",
        (math.nan, "very high"): "high",
    }
    check(risk_tier, "rtp double, volatility string", cases)


def test_message_key(check):
    cases = {0: b"0-0", 49: b"0-49", 50: b"1-0", 50 * 2**40 + 7: f"{2**40}-7".encode()}
    check(lambda seq_no: messages.message_key(seq_no, 50), "s long", cases)


def test_encode_json_message_preserves_nulls_and_text(spark):
    df = make_df(spark, "a string, b string, c string", [(' é😀"\\\n', "", None)])
    ((value,),) = collect_tuples(
        df.select(messages.encode_json_message(["a", "b", "c"]))
    )
    assert list(json.loads(value).items()) == [
        ("a", ' é😀"\\\n'),
        ("b", None),
        ("c", None),
    ]
    assert "é😀".encode() in value


def test_message_id_is_unique_per_partition_and_offset(spark):
    offsets = (0, 2**48 - 1, 2**48, 2**63 - 1)
    positions = [
        (partition, offset)
        for partition in (0, 1, 2**15 - 1, 2**15, -1)
        for offset in offsets
    ]
    ids_df = make_df(spark, "p int, o long", positions).select(
        messages.message_id(F.col("p"), F.col("o"))
    )
    assert len(set(collect_tuples(ids_df))) == len(positions)


def test_csv_fields(check):
    cases = {
        'a,,"",b c ': ["a", None, "", "b c "],
        '"x,""y""\n",""""': ['x,"y"\n', '"'],
        'half"way, here"': ["halfway, here"],
        "": [None],
        '"' + 'long ""text"" ' * 20_000 + '"': ['long "text" ' * 20_000],
        'a,"b': None,
    }
    check(
        lambda col: transform(csv_fields.split_fields(col), csv_fields.unquote),
        "t string",
        cases,
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (INT, {" 12 ": 12, "12.0": None, "2147483648": None, "": None}),
        (MONEY, {"-0.005": Decimal("-0.01"), "999999999999.995": None, "1,250": None}),
        (DATE, {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None}),
    ],
)
def test_csv_value_parsing_is_strict(check, kind, cases):
    check(lambda col: csv_fields.parse_typed_value(col, kind), "t string", cases)


def test_time_arithmetic_ignores_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    after_dst_gap = datetime(2025, 3, 9, 3, 0, 0, 1)
    hour_cases = {datetime(1969, 12, 31, 23, 59): -1, in_dst_gap: 483746}
    check(times.epoch_hour, "t timestamp_ntz", hour_cases)
    schema = "a timestamp_ntz, b timestamp_ntz"
    check(
        times.seconds_between,
        schema,
        {(in_dst_gap, after_dst_gap): Decimal("1800.000001")},
    )
    check(
        lambda micros: times.to_utc_ntz(timestamp_micros(micros)),
        "n long",
        {1741489200000001: after_dst_gap},
    )


def test_decode_requires_single_well_formed_json_object(spark):
    # The malformed payloads are synthetic test data.
    valid_payloads = {
        b' {"casino": "a\\u00e9\\n"}\n': "aé\n",
        b'{"casino": "first", "casino": "last"}': "last",
        b'{"casino": 96.5, "broken": 1, "items": []}': "96.5",
        b'{"casino": true}': "true",
        b'{"casino": ""}': "",
        b'{"CASINO": "a"}': None,
    }
    invalid_payloads = [
        b'{"casino": "a"} junk',
        b'{"casino": "a"}{"casino": "b"}',
        b'{"casino": "a"}, {"casino": "b"}',
        b'{"casino": "a"}]}',
        b'{"casino": "a"},null]}',
        b'{"casino": "a", "game": "cut',
        b'{"casino": "a",}',
        b'{"casino": "a", "rtp": NaN}',
        b'{"casino": "a", "game": "\xff"}',
        b'{"casino": "a", "game": "\\x"}',
        b'{"casino": "a", "game": "raw\ttab"}',
        b"{'casino': 'a'}",
        b'[{"casino": "a"}]',
        b"null",
        b"",
        None,
    ]
    df = make_df(
        spark,
        "message_value binary",
        [(value,) for value in [*valid_payloads, *invalid_payloads]],
    )
    expected = [(value, True, casino) for value, casino in valid_payloads.items()]
    expected += [(value, False, None) for value in invalid_payloads]
    assert collect_tuples(decode(df, ["casino"])) == expected

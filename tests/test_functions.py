"""Table-driven tests for the column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.functions import amounts, dates, specs, text
from forecourt.session import create_small_df
from forecourt.sources.schemas import DOUBLE, STRING, schema

FULL_WIDTH_SPACE = "\N{IDEOGRAPHIC SPACE}"


def price_range(value):
    return F.array(*amounts.parse_price_range(value))


CASES = {
    text.plain_spaces: {
        "hello\xa0world": "hello world",
        "  hello  ": "hello",
        "": None,
        None: None,
        "   ": "",
    },
    text.squeeze: {
        f" a\xa0{FULL_WIDTH_SPACE}b\n\x85c ": "a b c",
        None: "",
        "a\x1fb\N{ZERO WIDTH SPACE}": "a\x1fb\N{ZERO WIDTH SPACE}",
    },
    text.tidy: {text.WHITE_SPACE: None, f"a{text.WHITE_SPACE}B": "a B"},
    text.strip: {f"{text.WHITE_SPACE}a  b{text.WHITE_SPACE}": "a  b"},
    text.folded_words: {
        f"ﾅﾋﾞ{FULL_WIDTH_SPACE}ＥＴＣ etc": ["etc", "ナビ"],
        " ": [],
        None: None,
    },
    amounts.read_price: {
        "189 万円": 189.0,
        "68.5 万円": 68.5,
        "68 . 5 万円": 68.5,
        "１８９万円": 189.0,
        "６８．５": 68.0,
        "1,280万円": 1.0,
        "1\xa02": 1.0,
        "-5万円": 5.0,
        "応談": None,
        None: None,
    },
    price_range: {
        "12 ～ 15": [12, 15],
        "15～12": [15, 12],
        "10": [10, 10],
        "1,280": [1, 280],
        "": [None, None],
        "１２": [None, None],
    },
    amounts.read_mileage: {
        "3.5万km": 35_000,
        "8000km": 8000,
        "5,000km": 5,
        "3万 km": 3,
        "約3万km": None,
        "不明": None,
    },
    amounts.read_lot_mileage: {
        "9.2": 9.2 * 10_000,
        "１２": 120_000,
        "9.2万": None,
        "": None,
        "NaN": None,
    },
    amounts.whole_yen: {
        189.0: 1_890_000,
        0.57: 5699,
        -0.57: -5699,
        float("nan"): None,
        float("inf"): None,
        None: None,
    },
    amounts.whole_units: {
        11399.999: 11399,
        -0.9: 0,
        2.0**63: None,
        -(2.0**63): -(2**63),
        -1e19: None,
    },
    dates.leading_year: {
        "2020 (R02)": 2020,
        "２０１９年": 2019,
        "202": None,
        "R02": None,
    },
    dates.western_year: {
        "2020年": 2020,
        "H30": 2018,
        "r02": 2020,
        "令和元年": 2019,
        "昭和64年": 1989,
        "30": 30,
        "30年": None,
        "20.5": None,
    },
    dates.month_after_full_year: {
        "2026(R08)年11月": "202611",
        "2026年1月": "202601",
        "令和8年1月": None,
        "車検整備付": None,
    },
    dates.month_after_short_year: {
        "26年11月": "202611",
        "6年01月": "200601",
        "2026年11月": "402611",
        "なし": None,
    },
    dates.month_end: {
        "202402": date(2024, 2, 29),
        "202613": None,
        "402611": None,
        "２０２４02": None,
        "": None,
    },
    specs.accident_flag: {
        "あり": True,
        "有": True,
        "有り": True,
        f"なし{FULL_WIDTH_SPACE}": False,
        "無": False,
        "無し": False,
        "不明": None,
    },
    specs.transmission_class: {
        "cvt": "CVT",
        "AT(CVT)": "CVT",
        "MTモード付AT": "AT",
        "AMT": "MT",
        "マニュアル": "MT",
        " dct": "DCT",
    },
    specs.displacement_cc: {
        "1,500 CC": 1500,
        "１．５Ｌ": 1500,
        "660㏄": 660,
        "2ℓ": 2000,
        "⑳⑳": 2020,
        "\N{MATHEMATICAL BOLD DIGIT TWO}l": 2000,
        "1.0005l": 1001,
        "0.49999999999999999999": 0,
        "2147483647": 2147483647,
        "2147483647.5": None,
        "9" * 50: None,
        "1500ccl": None,
        "EV": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    input_type = DOUBLE if isinstance(next(iter(cases)), float) else STRING
    input_df = create_small_df(
        spark, [(value,) for value in cases], schema(value=input_type)
    )
    assert [
        row[0] for row in input_df.select(function(F.col("value"))).collect()
    ] == list(cases.values())

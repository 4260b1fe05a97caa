"""Small tables covering edge cases in the input. All data, including the corrupt values, is synthetic.

Values are sampled from short lists, so ties and duplicates are common, and the history is skewed towards one car.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.markup import generate_edge_case_page

NAN, INF = float("nan"), float("inf")
WIDE = "\N{IDEOGRAPHIC SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
HOT_KEY_CAR_ID = 7

MAKERS = [
    ("アオバ", "アオバ"),
    ("AOBA", "アオバ"),
    ("Aoba", "別のアオバ"),
    ("AOBA TRUCK", "アオバ商用"),
    ("K.(M)+", "ケイ"),
]
PREFECTURES = [
    ("東山県", "東山", "東"),
    ("東山川県", "東山川", "東"),
    ("西都", "西", "西"),
    ("西府", "西", "南"),
    ("無人県", "無人", "北"),
]

TITLES = [
    *[
        "アオバ ミナモ G",
        "アオバ ミナモ G",
        f" アオバ{WIDE}ミナモ{NBSP} G\n",
        "aoba ミナモ ミナモ ナビ ETC 4WD",
    ],
    *[
        "ＡＯＢＡ ミナモ ﾅﾋﾞ etc 4wd",
        "AOBA TRUCK ツムギ X",
        "k.(m)+ ツムギ",
        "KXMM ツムギ",
        "ミナモ",
        "ツムギ アオバ",
    ],
    *[
        "アオバ ツムギ ミナモ ナビ ETC",
        "アオバ ツムギ ミナモ ナビ",
        None,
        "",
        f"{WIDE}\t",
        "アオバ " + "長い " * 900,
    ],
]
EDGE_CASE_TEXTS = [
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "x\r\ny",
    "x\ry",
    "\n",
    " outer ",
    "NULL",
    "\\N",
    '""',
    "#1",
    "🚗",
    "\0",
]
PRICES = [
    100.0,
    100.0,
    100.0,
    120.5,
    120.5,
    98.0,
    0.57,
    0.0,
    -3.0,
    9999.9999,
    10000.0,
    1e300,
    NAN,
    INF,
    None,
]
MILEAGES = [
    30000.0,
    30000.0,
    30000.0,
    39999.9,
    40000.0,
    11399.999999,
    0.0,
    -0.5,
    -1.0,
    1e19,
    NAN,
]
YEARS = [
    "2020",
    "2020年",
    "２０２０年",
    "令和2年",
    "r02",
    "R2",
    f"{WIDE}H31 ",
    "令和元年",
    "2019",
]
EDGE_CASE_YEARS = [
    "昭和64年",
    "30",
    "30年",
    "20201",
    "",
    "不明",
    "R",
    "R 2",
    "'20",
    "1949",
    "2027",
    "H99999999999",
    "元年",
]
INSPECTIONS = [
    "202602",
    "202602",
    "202602",
    None,
    None,
    "202402",
    "202613",
    "202600",
    "402703",
    "194912",
    "202602\n",
]
LOCATIONS = [
    "東山県 本町",
    "東山県",
    "東山",
    f"{WIDE}東山  本町 ",
    "東山川町",
    "西区",
    "西府",
    "南 東山県",
    "",
    "海外",
]
PRICES_YEN = [
    500_000,
    800_000,
    800_000,
    1_200_000,
    1_250_001,
    1,
    99_999_999,
    100_000_000,
    0,
    -5,
    None,
]

# The last two fall in the daylight saving time gap and overlap of the test time zone.
TIMESTAMPS = [
    *[
        datetime(2025, 1, 31, 23, 59, 59, 999999),
        datetime(2025, 2, 1),
        datetime(2025, 2, 3),
        datetime(2025, 4, 6, 12),
    ],
    *[
        datetime(2025, 3, 9, 3, 10),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
    ],
]

EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "12",
        '"text"',
        "見積希望",
        "{}",
        "{",
        '[{"model_year": 2020, "mileage_km": 1}]',
    ],
    *(
        '{"model_year": 2020, "mileage_km": 10' + suffix
        for suffix in [
            *[
                "}",
                " }\n",
                "",
                "} x",
                "}}",
                "}]",
                "}, {}",
                "} {}",
                ",}",
                '}, "request": {}',
                ".0}",
                "e1}",
                "}\0",
            ],
            *[
                ', "maker": 5}',
                ', "maker": ["a"]}',
                ', "maker": {"a": 1}}',
                ', "maker": null}',
                ', "Maker": 5}',
            ],
            *[
                ', "maker": " \\u30a2\\n\\"\\ud83d\\ude97"}',
                ', "maker": ""}',
                ', "maker": 5, "maker": "last"}',
            ],
            *[
                ', "mileage_km": null}',
                ', "mileage_km": -1}',
                ', "mileage_km": -0}',
                ', "model_year": "2020"}',
            ],
            *[
                ', "displacement_cc": 2147483647}',
                ', "displacement_cc": 2147483648}',
                ', "displacement_cc": 015}',
            ],
            *[
                ', "displacement_cc": -2147483648}',
                ', "displacement_cc": true}',
                ', "accident_history": 1}',
            ],
            *[
                ', "note": NaN}',
                ", 'note': 1}",
                ', "note": "a\tb"}',
                ', "note": "\\x"}',
                ', "note": [1,]}',
            ],
            *[
                ', "note": {"maker": 1, "maker": 2}}',
                ', "unreadable": "x"}',
                " /* c */}",
                ', "model_year": 2027}',
            ],
            *[
                ', "maker": {"a": 1, "a": 2}}',
                ', "model_year": 123456789012345678901234567890123456789012}',
            ],
        ]
    ),
]


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _records(rng, n, **pools):
    rows = [
        {
            "record_id": index - 3,
            "file_id": rng.randrange(4),
            "scraped_at": rng.choice(TIMESTAMPS),
        }
        | {name: rng.choice(pool) for name, pool in pools.items()}
        for index in range(n)
    ]
    refetched = [
        row | {"record_id": n + index, "file_id": index % 3}
        for index, row in enumerate(rows[:9] * 4)
    ]
    return _add_duplicates(rng, rows + refetched)


def _generate_vehicle(rng):
    pools = {
        "site": ["portal", "market", None],
        "title": TITLES + EDGE_CASE_TEXTS,
        "maker": ["アオバ", "アオバ", "アオバ", "ケイ", "", "ｚ", "😀", None],
        "model_name": ["ミナモ", "ミナモ", "ツムギ", None],
        "grade": ["G", "", None],
        "model_year": [2020, 2020, 2019, 2015, 2025, 2026, 1950, 30, 9999, None],
        "mileage_km": [
            0,
            29_999,
            30_000,
            30_000,
            39_999,
            60_000,
            99_999,
            100_000,
            -1,
            None,
        ],
        "inspection_date": [
            date(2025, 12, 30),
            date(2025, 12, 31),
            date(2026, 1, 1),
            date(2028, 2, 29),
            None,
        ],
        "accident_history": [True, False, None],
        "warranty": ["保証付", "NULL", "", None],
        "displacement_cc": [0, 1, 660, 661, 1000, 1500, 2000, 3000, 3001, None],
        "transmission": ["AT", "MT", "CVT", "at", "", None],
        "total_price_yen": PRICES_YEN,
        "base_price_yen": PRICES_YEN,
        "prefecture": ["東山県", "東山県", "西都", "海外", None],
        "color": ["白", "黒", "", None],
    }
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _generate_crawl_tables(rng):
    sites = ["portal", "market", "auction"] * 7 + ["elsewhere"]
    runs = [
        {
            "run_id": run_id,
            "site": site,
            "base_url": "https://a.example/"
            + rng.choice(["list.html", "x.html/y.html", ""]),
            "page_count": (
                rng.choice([-1, 0, 1]) if run_id % 7 == 3 else rng.choice([4, 6])
            ),
            "started_at": rng.choice(TIMESTAMPS),
        }
        for run_id, site in enumerate(sites)
    ]
    pages = []
    for run_id, run_site in enumerate([*sites, "portal"]):
        for page_no in range(7):
            site = run_site if rng.random() < 0.95 else "market"
            fetched_at = rng.choice(TIMESTAMPS)
            landing_times = [
                fetched_at + timedelta(hours=2),
                fetched_at + timedelta(hours=2, microseconds=1),
            ]
            page = {
                "run_id": run_id,
                "page_no": page_no,
                "site": site,
                "url": "https://a.example/",
                "fetched_at": fetched_at,
                "landed_at": rng.choice(
                    [*landing_times * 2, datetime(2025, 12, 10), datetime(2025, 12, 24)]
                ),
                "http_status": rng.choice([200] * 20 + [404, None]),
            }
            if rng.random() < 0.94:
                pages.append(page | generate_edge_case_page(rng, site))
    return {"crawl_runs": runs, "landed_pages": _add_duplicates(rng, pages)}


def _generate_store_tables(rng):
    def sample_car_id():
        return HOT_KEY_CAR_ID if rng.random() < 0.4 else rng.randrange(-6, 150)

    def sample_time():
        return rng.choice(TIMESTAMPS) + timedelta(minutes=rng.choice([0, 0, 0, 1, 2]))

    def generate_change(change_id):
        kind = rng.choice(
            ["insert", "update", "update", "update", "delete", "UPDATE", "relist"]
        )
        fields = {
            name: value
            for name, value in _generate_vehicle(rng).items()
            if kind == "insert" or rng.random() < 0.3
        }
        timestamps = {"changed_at": sample_time(), "received_at": sample_time()}
        return (
            {"change_id": change_id, "car_id": sample_car_id(), "change_kind": kind}
            | timestamps
            | fields
        )

    cars = [
        {"car_id": car_id, "updated_at": sample_time()} | _generate_vehicle(rng)
        for car_id in [*range(-2, 900), 2**62]
    ]
    # Car models with a degenerate price regression: constant age, mileage collinear with age, and constant price.
    for index in range(36):
        model_index, step = divmod(index, 12)
        cases = [
            (2020, step * 1000, 9000 + step),
            (2020 - step, step * 7001, 9000 + step**2),
            (2020 - step % 3, step, 7001),
        ]
        fields = dict(
            zip(["model_year", "mileage_km", "total_price_yen"], cases[model_index])
        )
        cars.append(
            {
                "car_id": 1000 + index,
                "updated_at": sample_time(),
                "maker": "ケイ",
                "model_name": f"型{model_index}",
            }
            | fields
        )

    prices = [
        {
            "price_id": price_id,
            "car_id": sample_car_id(),
            "site": rng.choice(["portal", "market", "", "a/b"]),
        }
        | {
            "observed_at": sample_time(),
            "recorded_at": sample_time(),
            "total_price_yen": rng.choice(PRICES_YEN + [800_000] * 12),
        }
        for price_id in rng.sample(range(-50, 5000), 1500)
    ]
    predictions = [
        {
            "prediction_id": prediction_id,
            "car_id": sample_car_id(),
            "predicted_at": sample_time(),
        }
        | {
            "estimator": rng.choice(["linear"] * 60 + ["forest"] * 30 + ["rare"]),
            "model_version": rng.choice([1, 2]),
        }
        | {"predicted_yen": rng.choice([700_000, 800_000, 800_001, 1_300_000, -20])}
        | {"lower_yen": rng.choice([700_000, 800_000, 900_000, None])}
        | {"upper_yen": rng.choice([600_000, 800_000, None])}
        for prediction_id in rng.sample(range(5000), 700)
    ]
    changes = _add_duplicates(
        rng, [generate_change(change_id) for change_id in range(600)]
    )
    return {
        "cars": cars,
        "prices": prices,
        "predictions": predictions,
        "car_changes": changes,
    }


def generate_edge_case_tables(seed):
    """Generate every input table except `pages`, as lists of rows keyed by table name."""
    rng = random.Random(seed)
    retail_pools = {
        "title": TITLES,
        "total_price": PRICES,
        "base_price": PRICES,
        "mileage_km": [*MILEAGES, None],
        "inspection": INSPECTIONS,
        "region_text": LOCATIONS,
    }
    portal_pools = {
        "model_year": [2020] * 6 + [2019, 1950, 2026, 12345, -7, None],
        "accident_history": [
            "あり",
            "有",
            "有り",
            f" なし{WIDE}",
            "無",
            "無し",
            "不明",
            "",
            None,
        ],
        "warranty": [f"保証  付{WIDE}", NBSP, None],
        "displacement": [
            "1500cc",
            "1,500 CC",
            "１．５Ｌ",
            "0.6605l",
            "660.5",
            "660.49",
            "1.5",
        ]
        + ["2147483648", "EV", ".5l", "-1", "", None],
        "transmission": [
            "cvt",
            "AT(CVT)",
            "MTモード付AT",
            "オートマ",
            "AMT",
            "マニュアル",
            " dct ",
            "ＡＴ",
            " ",
            None,
        ],
    }
    auction_pools = {
        "maker": ["アオバ", "アオバ", " aoba ", "AOBA TRUCK", "未登録", ""],
        "title": ["ミナモ", "ミナモ", f"ツムギ{NBSP}", "ミナモ G", ""],
        "grade": ["G", f" X{WIDE}", ""],
        "model_year": YEARS * 4 + EDGE_CASE_YEARS,
        "mileage_km": MILEAGES,
        "cartype": ["AB1"],
        "valuation": ["4", "R"],
        "price_low": PRICES,
        "price_high": PRICES,
        "color": ["白", ""],
    }
    attributes = "maker model_year mileage_km displacement_cc transmission accident_history prefecture color".split()
    vehicles = [_generate_vehicle(rng) for _ in range(60)]
    payloads = EDGE_CASE_PAYLOADS + [
        json.dumps({name: vehicle[name] for name in attributes}) for vehicle in vehicles
    ]
    requests = [
        {"request_id": n, "requested_at": TIMESTAMPS[0], "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return {
        "makers": [dict(zip(["spelling", "maker"], row)) for row in MAKERS],
        "prefectures": [
            dict(zip(["prefecture", "short_name", "area_name"], row))
            for row in PREFECTURES
        ],
        "portal_records": _records(rng, 700, **retail_pools, **portal_pools),
        "market_records": _records(
            rng, 500, **retail_pools, model_year=[*YEARS * 4, *EDGE_CASE_YEARS, None]
        ),
        "auction_records": _records(rng, 400, **auction_pools),
        "quote_requests": _add_duplicates(rng, requests),
        **_generate_crawl_tables(rng),
        **_generate_store_tables(rng),
    }

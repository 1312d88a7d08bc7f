"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import cycle
from pathlib import Path

from tallyhouse import schemas
from tests.building import make_change, deal, make_message, payload, write_parquet

ACCOUNTS = [
    ("Acme", "retail", 1999, Decimal("10.50"), 20, "Nordia", None),
    ("Acme West", "retail", None, None, 0, "", "Acme"),
    ("Acme West Two", "Retail ", 2020, Decimal("-1.00"), None, None, "Acme West"),
    ("acme", "", 1999, Decimal("999999999999.99"), 2**31 - 1, "Nordia", "Nobody"),
    ('Søn, "Ltd"\n😀', "mining", -5, Decimal("0.01"), 3, " padded ", ""),
    ("", "mining", 1, Decimal("0.00"), 1, "\uffff", None),
    ("Self", "mining", 1950, Decimal("7.00"), 7, "Nordia", "Self"),
    ("Ring A", "energy", 1960, Decimal("8.00"), 8, "Nordia", "Ring B"),
    ("Ring B", "energy", 1970, Decimal("9.00"), 9, "Nordia", "Ring C"),
    ("Ring C", "energy", 1980, Decimal("9.00"), 9, "Nordia", "Ring A"),
    ("Below Ring", "energy", 1990, Decimal("9.00"), 9, "Nordia", "Ring B"),
]
PRODUCTS = [
    ("Gear", "G", Decimal("100.00")),
    ("Gift", "Free", Decimal("0.00")),
    ("", "", 1),
]
SALES_TEAMS = [
    ("Ada", "Max", "East"),
    ("Bo", "Max", "West"),
    ("Cy", "Lee", "East"),
    ("", "", ""),
]

_ACCOUNT_NAMES = [name for name, *_ in ACCOUNTS] + [
    *(
        None,
        "ACME ",
        "Acmee",
        "Acm",
        "Acne",
        "Ring D",
        "Ring",
        "x",
        'søn, "Ltd"\n😁',
        "Unheard of",
    )
]
_DATES = [
    (date(2024, 1, 31), date(2024, 6, 1)),
    (date(2024, 12, 31), date(2025, 1, 1)),
    (None, date(2024, 3, 31)),
    (date(2024, 2, 29), None),
    (date(2024, 5, 2), date(2024, 5, 1)),
    (None, None),
    (date(1969, 12, 31), date(1969, 12, 31)),
    (date(2024, 4, 1), date(2024, 4, 1)),
]
_STAGES = [
    "Won",
    "Won",
    "Lost",
    "Won",
    "won",
    "Won ",
    "Engaging",
    "Won",
    "Prospecting",
    "",
    "Won",
]
_VALUES = [
    "100",
    "99.99",
    None,
    "0",
    "-5.55",
    "100",
    "101",
    "98",
    "100",
    "97",
    "103",
    "100",
    None,
]
DEALS = [
    deal(
        f"D{i}",
        stage,
        value,
        account=account,
        product=product,
        sales_agent=agent,
        engage_date=dates[0],
        close_date=dates[1],
    )
    for i, stage, value, account, product, agent, dates in zip(
        range(240),
        cycle(_STAGES),
        cycle(_VALUES),
        cycle(_ACCOUNT_NAMES + ["Acme"] * 10),
        cycle(["Gear", "Gear", "Gift", "Gear", "gear", "Gear", ""]),
        cycle(["Ada", "Bo", "Cy", "Ada ", ""]),
        cycle(_DATES),
    )
] + [deal("", "Won", "999999999999.99"), deal("é😀", "No value"), deal("d1", "Won", "1")]

DEAL_CHANGES = [
    make_change(1, 0, "D1", "Engaging"),
    make_change(1, 0, "D1", "Engaging"),
    make_change(2, 5, "D1", "Engaging"),
    make_change(4, 10, "D1", "Lost", "0"),
    make_change(3, 10, "D1", "Won", "5"),
    make_change(9, 2, "D1", "Prospecting", account=None),
    make_change(10, 20, "D1", None),
    make_change(11, 1, None),
    make_change(12, 1, None),
    make_change(13, 1, "New", "Won", "7", product=None),
    make_change(14, 1, "Newer", "Fresh stage", "0"),
    make_change(15, 0.0001, "Newer", "Passing stage", "3"),
    make_change(16, 3, "d1", "Won", "1"),
    make_change(17, 3, "é😀", "Won", "2", account="Unheard of"),
    make_change(18, 3, "", "Won", None, sales_agent=""),
] + [
    make_change(100 + i, i * 37 % 101, "Busy", _STAGES[i * i % 11], i % 2)
    for i in range(300)
]

_CSV_FILES = {
    ("accounts", "clean.csv"): [
        'Acme,retail, 1999,10.505,+20,"",',
        '"Two\nlines, ""quoted""","mining","2001"," -0.005 ",,,"Acme"',
        '"",empty name,,.5,,,',
        "Largest,x,2147483647,999999999999.994,-2147483648, padded ,Nobody",
    ],
    ("accounts", "header_only.csv"): [],
    ("accounts", "required.csv"): [",retail,,,,,", ",retail,,,,,", "Twin,,,,,,"],
    ("accounts", "twin.csv"): ['"Twin",retail,,,,,', "twin,retail,,,,,"],
    ("accounts", "values.csv"): [
        "A,x,2147483648,,,,",
        "B,x,,999999999999.995,,,",
        'C,x,"",,,,',
        "D,x,19.0,,,,",
        'Acme,x,,"1,250.00",,,',
        "F,x,, ,,,",
    ],
    ("products", "products.csv"): ["Gear,G,100", "Gift,Free,0"],
    ("products", "shape.csv"): ["", "a,b", "a,b,1,", 'a,b,"1', '"'],
    ("sales_teams", "teams.csv"): ["Ada,Max,East", 'Bo,"",West'],
    ("deals", "deals.csv"): [
        "1,Ada,Gear,Acme,Won,2024-02-29,2024-03-01,5",
        '2,Bo,Gift,"Two\nlines, ""quoted""",Won,,,',
        "3,Ada,Gear,,Lost,,,0",
        '4,Ada,Gear,"",Won,0001-01-01,9999-12-31,-1.5',
    ],
    ("deals", "dates.csv"): [
        "5,a,b,,Won,2023-02-29,,",
        "6,a,b,,Won,2024-1-5,,",
        '7,a,b,,Won,"",,',
        "8,a,b,,Won,2024-01-05 10:00,,",
        "9,a,b,,Won,,,",
        "9,a,b,,Won,,,",
    ],
    ("invoices", "invoices.csv"): ['1,"2'],
}
CRM_CSV_LINES = [
    (file_name, target, line_no, text)
    for (target, file_name), records in _CSV_FILES.items()
    for line_no, text in enumerate(['a "header', *records], start=1)
]

_RTPS = [
    "96",
    "95.99",
    "97",
    " 96.5\t",
    "9.7e1",
    "NaN",
    "96,5",
    "96.5%",
    "",
    None,
    "94.99",
    "965",
]
_RTPS += ["97.", "96f", "-Infinity", "100", "+98"]
LISTINGS = [
    {
        "casino": casino,
        "game": game,
        "rtp": rtp,
        "volatility": volatility,
        "game_category": category,
        "max_win": max_win,
        "release_year": year,
        "mobile_compatible": mobile,
        "country_availability": countries,
        "jackpot": category,
    }
    for _, casino, game, rtp, volatility, category, max_win, year, mobile, countries in zip(
        range(330),
        cycle(["Ruby", "Ruby", "ruby", "Øpal", "Ruby", "", None]),
        cycle(
            [
                "Reels",
                'A "b", \\c\n😀',
                "Reels",
                "",
                "Reels",
                None,
                " ",
                "Reels",
                "Dice",
            ]
        ),
        cycle(_RTPS),
        cycle(
            [
                "Low",
                "\tVERY LOW\xa0",
                "very  high",
                " High ",
                "",
                None,
                "Very High",
                "Medium",
            ]
        ),
        cycle(["slots"] * 6 + ["Slots", "slots ", "", None, "a/b=c"]),
        cycle(["100", "unlimited", "", "1e3", None]),
        cycle(
            [
                "2019",
                "2019.9",
                ".5",
                "2e3",
                "99999999999",
                " -7 ",
                "unknown",
                "",
                None,
                "2025",
            ]
        ),
        cycle(["True", "true", "1", "TRUE", "", None]),
        cycle(["de, FR,,DE ", "", None, "fr"]),
    )
]
GAME_CATALOG = [
    {"row_no": 1000 - 7 * i, **listing} for i, listing in enumerate(LISTINGS)
]

_MESSAGE_VALUES = [payload(**listing) for listing in LISTINGS[100:]] + [
    payload(),
    payload(),
    payload(
        rtp=97.25,
        release_year=2019.9,
        mobile_compatible=True,
        extra={"nested": [1, None]},
    ),
    payload(game_category="no wins", game="Only sent"),
    b'{"CASINO": "Ruby", "RTP": "99", "note": "first", "note": null}',
    b" {} ",
    None,
    b"",
    b"ping",
    b"null",
    payload()[:-9],
    b"[" + payload() + b"]",
    payload() + b" and more",
    payload().replace(b"Reels", b"Re\xffls"),
]
GAME_MESSAGES = [
    make_message(2**33 + i + i // 50, value, i * 53 % 200 * 10, partition=i % 5 // 3)
    for i, value in enumerate(_MESSAGE_VALUES)
] + [
    {
        **make_message(0, payload(), partition=40),
        "sent_at": datetime(1969, 12, 31, 23, 59, 59, 999999),
    },
    {
        **make_message(7, payload(), partition=41),
        "sent_at": datetime(2025, 3, 9, 3, 0, 0, 1999),
    },
    {
        **make_message(8, payload(), partition=41),
        "sent_at": datetime(2025, 3, 9, 2, 30),
    },
]

_ARRAYS = {
    1: [1, 2, 3, 4],
    2: [None, None],
    3: [7],
    4: [10**9, 10**9 + 1, 10**9 + 2, None],
    5: [-(10**15), 10**15, 3],
    6: [5] * 60,
    -7: [i * i % 173 - 80 for i in range(400)],
}
_ELEMENTS = [(array_id, x) for array_id, values in _ARRAYS.items() for x in values]
ARRAY_VALUES = [
    (value_id, array_id, date(2025, 8, 1 if array_id == 2 else 2 + value_id % 3), x)
    for value_id, (array_id, x) in enumerate(_ELEMENTS)
]


def write_edge_case_tables(output_dir: Path) -> None:
    datasets = [
        (schemas.ACCOUNTS, ACCOUNTS),
        (schemas.PRODUCTS, PRODUCTS),
        (schemas.SALES_TEAMS, SALES_TEAMS),
        (schemas.DEALS, DEALS),
        (schemas.DEAL_CHANGES, DEAL_CHANGES),
        (schemas.CRM_CSV_LINES, CRM_CSV_LINES),
        (schemas.GAME_CATALOG, GAME_CATALOG),
        (schemas.GAME_MESSAGES, GAME_MESSAGES),
        (schemas.ARRAY_VALUES, ARRAY_VALUES),
    ]
    for table, rows in datasets:
        write_parquet(output_dir / f"{table.name}.parquet", table, rows)

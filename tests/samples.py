"""Sample test data. All names, addresses, SQL statements and corrupted values are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import make_export_lines

HEADER = (
    "name\taddress\tcity\tcountry\tregion\t"
    "products\tcategories\tdescriptions\tprices\tquantities\tdates"
)

DIRTY_EXPORT = [
    HEADER,
    # These orders resolve to the later customer with the same name; a later row overwrites Tea's price.
    "Bo  van Dijk\t1 Dam\tDelft\tNetherlands\tEurope\t"
    "Tea;Jam\tDrinks;Pantry\tHot;Jars\t2.00;4.25\t3;2\t20200115;20200401",
    # An invalid price does not drop the order, and a short quantity list does not drop the product.
    "Ana O'Neil\t2 Bay\tLima\tPeru\tAmericas\tTea; Jam ;Oil\tDrinks;Pantry;Pantry\t"
    "Brewed;Jars;Tins\t2.50;n/a;9\t1;4\t20200229;20200301;20200302",
    # A single-word name yields no customer, but the country and product are still loaded.
    "Mononym\t3 Rue\tLyon\tFrance\tEurope\tapple\tfruit\tFresh\t1.10\t5\t20200601",
    # An invalid quantity, an invalid date, and a return (negative quantity).
    "Bo van Dijk\t4 Quay\tCusco\tPeru\tAmericas\t"
    "Tea;Tea;Tea\tDrinks\tBrewed\t2.50\t3.0;1;-2\t20200701;20200230;20201231",
    "Di Wu\t5 Elm\tParis\tFrance",
    # A country without a region is not loaded, so its customer is dropped too.
    "Ed Roy\t6 Oak\tNuuk\tGreenland\t\tTea\tDrinks\tBrewed\t2.50\t1\t20200801",
    # The leading tab is trimmed, which shifts every field.
    "\t7 Fir\tOslo\tNorway\tEurope",
    "Flo Fay\t8 Ash\tCayenne\tFrance\tAmericas",
    # Empty country and product names are kept; an empty category is dropped.
    "Gus Ito\t9 Yew\tNowhere\t\tEurope\t;\tfruit;\tFresh;None\t0.75;5\t0;0\t20200901;20200901",
    "",
]

SHOP = {
    "dim_region": [(1, "East"), (2, "West")],
    "dim_country": [(1, "Aland", 1), (2, "Borea", 1), (3, "Corin", 2), (4, "Dovia", 2)],
    "dim_customer": [
        (1, "Al", "Ash", "1 St", "A", 1),
        (2, "Bea", "Bly", "2 St", "B", 2),
        (3, "Cy", "Cox", "3 St", "C", 3),
        (4, "Di", "O'Day", "4 St", "D", 4),
        (5, "Ed", "Eno", "5 St", "D", 4),
    ],
    "dim_category": [(1, "Parts", "Small parts")],
    "dim_product": [(1, "Nut", Decimal("0.25"), 1), (2, "Pin", Decimal("0.5"), 1)],
    "order_detail": [
        (1, 1, 2, date(2020, 1, 1), 1),
        (2, 1, 2, date(2020, 1, 11), 1),
        (3, 1, 1, date(2020, 1, 21), 37),
        (4, 2, 1, date(2020, 2, 1), 39),
        (5, 3, 2, date(2020, 4, 1), 4),
        (6, 3, 2, date(2020, 4, 1), 4),
        (7, 3, 2, date(2020, 4, 1), 4),
        (8, 4, 2, date(2020, 12, 31), 6),
        (9, 4, 2, date(2021, 1, 10), 6),
    ],
}

# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
_WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
_EMOJI = "\N{TEACUP WITHOUT HANDLE}"
_PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\N{NO-BREAK SPACE}",
    "\x1f\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
_NAMES = [
    ("Tavrin", "O'Quellmar"),
    ("Ann", "Lee"),
    ("ANN", "LEE"),
    ("Ann Mae", "Lee"),
    ("Ann", "Mae Lee"),
    ("Émile", "Roux"),
    ("émile", "Roux"),
    (_WIDE_LETTER, "Ko"),
    (_EMOJI, "Ko"),
    ("", ""),
    ("Zed\N{ZERO WIDTH SPACE}", 'Q"uote\\'),
]
_COUNTRIES = ["Aland", "aland", "", "Borea", "Borea", "Corin"]
_CATEGORIES = ["Tea", "Tools", "Tools", "", _EMOJI, _WIDE_LETTER]
_PRODUCTS = [
    "red tea",
    "Red Tea",
    "",
    "saw",
    "saw",
    "nail",
    _EMOJI,
    _WIDE_LETTER,
    " awl",
    "a;b",
]
_DAYS = [
    date(1, 1, 1),
    date(1582, 10, 20),
    date(2011, 12, 30),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    *(date(2022, 12, 31) + timedelta(27 * step) for step in range(24)),
]
_SQL_TEXTS = [
    None,
    "",
    " ;\n",
    "```",
    "```sql```",
    "```sqlite\nSELECT 1\n```",
    "\N{NO-BREAK SPACE}````SQL\r\nselect 1;\r\n````\x1c",
    "```\N{LATIN SMALL LETTER LONG S}ql SELECT 1",
    "See: ```sql\nSELECT 1\n```",
    "SELECT 'a; drop' -- delete; x\n;",
    "SELECT 1 /* open; DROP",
    "SELECT 1 /*/ ; x */",
    "SELECT 'it\\'; DROP TABLE t",
    "SELECT 1 -- note\r; DROP TABLE t",
    "WITH r AS (SELECT 1) INSERT INTO t SELECT * FROM r",
    "SELECT last_update, `drop` FROM t",
    "SELECT édrop",
    "(SELECT 1);;",
    "dr/**/op table t",
    "selection",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables from a few edge-case values to force ties, duplicates and unmatched keys."""
    rng = Random(seed)
    customer_ids = [-3, 0, 2**40, *range(1, 34)]
    product_ids = [-1, 2**41, *range(1, 13)]

    def sample_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def make_customer(customer_id: int) -> tuple:
        address = rng.choice(
            ["", "1 Elm", "1 ELM", "2\tOak\r\n", "3 Yew; rear", "4 Fir"]
        )
        city = rng.choice(["", "Ärn", "ärn", "Bly", "BLY"])
        name = sample_skewed(_NAMES)
        country_id = sample_skewed([1, 2, 3, 4, 5, 6, 9])
        return customer_id, *name, address, city, country_id

    def make_order() -> tuple:
        quantity = sample_skewed([1, 1, 2, 2, 3, 3, 0, -1, -2, 400, 2**33])
        customer_id = sample_skewed([*customer_ids[:25], 77])
        product_id = sample_skewed([*product_ids, 88])
        return customer_id, product_id, rng.choice(_DAYS), quantity

    def make_staged_row(row: tuple) -> tuple:
        # This range includes an hour skipped by daylight saving time in the test session's time zone.
        timestamp = datetime(2025, 3, 9) + timedelta(minutes=20 * rng.randrange(15))
        return tuple(
            None if rng.random() < 0.04 else value for value in (*row, timestamp)
        )

    prices = [
        Decimal(text)
        for text in ("0", "0.0050", "0.25", "0.5", "0.5", "-1.5", "19.9999")
    ]
    same_day_orders = [(30, 1, _DAYS[7], 1)] * 4 + [(31, 1, _DAYS[7], 1)]
    order_lines = [
        (7 * index - 20, *row)
        for index, row in enumerate(same_day_orders + _generate_rows(make_order, 500))
    ]
    staged_orders = _generate_rows(
        lambda: make_staged_row((sample_skewed(range(-20, 400, 3)), *make_order())), 200
    )
    staged_customers = _generate_rows(
        lambda: make_staged_row(make_customer(sample_skewed(range(1, 45)))), 120
    )
    sql_cases = [
        (text, from_model) for text in _SQL_TEXTS for from_model in (True, False)
    ]
    return {
        "dim_region": [(1, "East"), (2, "East"), (3, ""), (-4, "West"), (5, "Idle")],
        "dim_country": list(zip(range(1, 7), _COUNTRIES, [1, 2, 3, 1, -4, 99])),
        "dim_customer": [make_customer(customer_id) for customer_id in customer_ids],
        "dim_category": [
            (n, name, f"about;\t{n}") for n, name in enumerate(_CATEGORIES, 1)
        ],
        "dim_product": [
            (
                product_id,
                _PRODUCTS[index % len(_PRODUCTS)],
                rng.choice(prices),
                rng.randint(1, 7),
            )
            for index, product_id in enumerate([*product_ids, 50])
        ],
        "order_detail": order_lines,
        "staged_orders": [
            *staged_orders,
            *staged_orders[:40],
            *((*line, datetime(2025, 4, 1)) for line in order_lines[:3]),
        ],
        "staged_customers": [
            *staged_customers,
            *(
                (*row[:-1], datetime(2025, 3, 9, 5, n))
                for row in staged_customers
                for n in (1, 2)
            ),
        ],
        "export_lines": _make_edge_case_export(rng),
        "sql_requests": [
            (
                n,
                datetime(2025, 1, 1),
                from_model,
                f"question {n}" if from_model else None,
                text,
            )
            for n, (text, from_model) in enumerate(sql_cases)
        ],
    }


def _generate_rows(row_factory, count: int) -> list[tuple]:
    return [row_factory() for _ in range(count)]


def _make_edge_case_export(rng: Random) -> list[tuple]:
    def sample_padded(values: list[str]) -> str:
        value = values[0] if rng.random() < 1 / 3 else rng.choice(values)
        return rng.choice(_PADDING) + value + rng.choice(_PADDING)

    names = [
        *map(" ".join, _NAMES),
        "Solo",
        "New  \N{EM SPACE}Buyer",
        "Other New Buyer",
    ]
    scalar_field_values = [
        names,
        ["1 Elm", ""],
        ["Bly", ""],
        [*_COUNTRIES, "Nova"],
        ["East", "west", "", _EMOJI],
    ]
    date_strings = [day.isoformat().replace("-", "") for day in _DAYS[:9]]
    list_field_values = [
        [*_PRODUCTS[:-1], "new tea", "new saw"],
        [*_CATEGORIES, "Toys"],
        ["leaf", "", "steel"],
        [
            "0.5",
            "4.",
            "-.5",
            "+1.2e1",
            "0.00005",
            "2.00004",
            "1e14",
            "nan",
            "1_0",
            "1,5",
            "",
            "1d",
        ],
        [
            "1",
            "2",
            "+3",
            "007",
            "-1",
            "0",
            "3.0",
            "1e2",
            "",
            "9223372036854775808",
            "٣",
        ],
        [*date_strings, "20230229", "00000101", "2020115"],
    ]

    def make_record() -> str:
        n_items = rng.randint(1, 6)
        fields = [sample_padded(values) for values in scalar_field_values] + [
            ";".join(
                sample_padded(values)
                for _ in range(n_items + rng.choice([0, 0, 0, 0, -1, 1]))
            )
            for values in list_field_values
        ]
        return "\t".join([*fields, "extra"][: rng.choice([11] * 20 + list(range(13)))])

    unmatched_line = "Lone Ranger\t\t\tAtlantis\t\tsaw\tUndescribed\t\t1\t1\t20240229"
    unpriced_line = (
        "Ann Lee\t\t\tAland\tEast\t"
        "nail;mystery\tTools;Unlisted\tsteel\t1;2\t1;1\t20240229;20240229"
    )
    return [
        *make_export_lines(
            "a 10%+[x].tsv",
            ["\N{BOM}" + HEADER, *_generate_rows(make_record, 90), HEADER, ""],
        ),
        *make_export_lines(
            "a.tsv",
            [
                text + "\r"
                for text in [
                    "",
                    *_generate_rows(make_record, 90),
                    unmatched_line,
                    unpriced_line,
                ]
            ],
        ),
        *make_export_lines("B.tsv", [HEADER, *_generate_rows(make_record, 10) * 2]),
        *make_export_lines("only_header.tsv", [HEADER]),
    ]

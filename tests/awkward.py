"""A small marketplace dataset in which nearly every row is an edge case and every key is skewed.

All people, cards, addresses and garbled text are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from random import Random

from martsmith.sources.deliveries import CAMPAIGN_FILES, ORDER_FILES, STAFF_FILES
from tests import exports

LONG_TEXT = "Long " * 60

VALID_TIMESTAMPS = [
    "2022-06-15 12:00:00",
    "2022-06-16 12:00:00",
    "2022-06-16 12:00:00.000001",
    "2022-06-15",
    "2020-02-29T23:59:59.5",
    "2021-01-01",
    "2021-03-14 02:30:00",
    "2022-12-31 23:59:59.999999",
    "2023-01-01",
    "2023-07-03",
    "2023-09-12 08:00:00",
    "2024-12-30",
    "1582-10-10",
    "0001-01-01",
    "9999-12-29 23:59:59",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2022-02-30",
    "0000-01-01",
    "2022-01-01 24:00:00",
    "2022-01-01 23:59:60",
    "2022-01-01\n",
    " 2022-01-01",
    "2022-01-01 10:00:00.1234567",
    "２０２２-01-01",
]
MIXED_TIMESTAMPS = VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS

ORDER_IDS = ["hot", None, "", "HOT", "hot ", "😀", "￮", *(f"o{n}" for n in range(40))]
USER_IDS = [
    "USER10001",
    None,
    "",
    "USER",
    "USER010002",
    "USER10003-9",
    "USER99999",
    "USER100004",
    "USER" + "0" * 14 + "10005",
    "USER" + "9" * 25,
    *(f"USER{n}" for n in range(10006, 10012)),
]
PERSON_NAMES = ["Ana Belk", "ANA BELK", "Ana Belk ", "Émil Örn", None, LONG_TEXT]
MERCHANT_IDS = [
    "MERCHANT1234",
    "MERCHANT01234",
    "MERCHANT1234\n",
    "MERCHANT١٢٣٤",
    "merchant1234",
    None,
    "",
    *(f"MERCHANT{n}" for n in range(9990, 10010)),
]
MERCHANT_NAMES = [
    "Shop.com",
    "shop",
    "Shöp",
    "Sh😀p",
    "Sop",
    "Hsop",
    "A, Inc.com",
    "",
    "x",
    None,
    LONG_TEXT,
    LONG_TEXT + "s",
]
STAFF_IDS = ["STAFF1", None, *(f"STAFF{n}" for n in range(2, 9))]
CAMPAIGN_IDS = [
    "CAMPAIGN1",
    None,
    "CAMPAIGN00000",
    "CAMPAIGN2",
    "CAMPAIGN3",
    "CAMPAIGN4",
]
DISCOUNTS = [
    "5pct",
    "5%pct",
    "7%%",
    "10percent",
    "8PCT",
    "pctpct%%",
    "2024: 999%",
    "half",
    None,
]
PRODUCT_NAMES = [
    "it's 3d",
    "IT'S 3D",
    "it's 3d ",
    "crème brûlée",
    "CRÈME BRÛLÉE",
    "a-b_c  d",
    "😀 mug",
    "",
    None,
    LONG_TEXT,
    *(f"item {letter}" for letter in "abcdefghij"),
]
PRODUCT_IDS = [
    "PRODUCT00998",
    "PRODUCT00999",
    "PRODUCT99999",
    "X123456",
    "PRODUCT1",
    "12345",
    None,
]
PRICES = [
    12.5,
    0.125,
    0.135,
    1.005,
    2.675,
    -3.0,
    0.0,
    9999999999.99,
    1e10,
    None,
    float("nan"),
    1e308,
]
QUANTITIES = [
    "2px",
    "2pcs",
    "1piece",
    "3pieces",
    "7 Pcs",
    "x4PCsPC",
    "999999999PC",
    "0000000001px",
    "",
    None,
]
STREETS = [
    "12 elm WAY",
    " 0000007 o'neil\trd ",
    "123456 0 a1 1a",
    "١٢ élan",
    " ",
    "",
    None,
    LONG_TEXT,
]
CITIES = ["Louisville/Jefferson", "Louisville", "Tridark", "", None]
COUNTRIES = [
    "Moldova, Republic of",
    "Korea, Republic of (South)",
    "Côte d'Almire",
    "CÃ´te d'Almire",
    "Côte d'Almire",
    "Großmarn",
    "Łomvia Ærø",
    "Велорий",
    "A (b) c (d) e",
    "A (b\nc)",
    ") (",
    "Ã",
    "",
    None,
]
PHONES = ["+1 (555) 555-0100", "11-555-0101", "１５５５", "x21", "none", "", None]


def generate_edge_case_feeds(seed: int = 0) -> dict[str, list[dict]]:
    """Generate unordered rows for every feed. A third of the draws use the pool's first value."""
    rng = Random(seed)

    def sample_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def make_rows(
        count: int, num_duplicates: int = 0, **columns: Sequence
    ) -> list[dict]:
        row_numbers = [*rng.sample(range(-50, 10 * count), count - 1), 2**62]
        rows = [
            {
                "row_no": n,
                **{name: sample_skewed(pool) for name, pool in columns.items()},
            }
            for n in row_numbers
        ]
        return rows + rng.sample(rows, num_duplicates)

    def make_records(count: int, *columns: Sequence) -> list[list]:
        return [[sample_skewed(pool) for pool in columns] for _ in range(count)]

    def make_orders() -> tuple[Sequence[str], list[list]]:
        estimated_arrivals = ["5days", 'say "soon",\nok', " <a> & b ", "", None]
        return ORDER_FILES.columns, make_records(
            12, [*ORDER_IDS, "new"], USER_IDS, estimated_arrivals, MIXED_TIMESTAMPS
        )

    def make_staff_html() -> str:
        job_levels = ["senior", "trainee", None]
        columns = (
            STAFF_IDS[:-1],
            PERSON_NAMES,
            job_levels,
            STREETS,
            CITIES,
            CITIES,
            COUNTRIES,
            PHONES,
            MIXED_TIMESTAMPS,
        )
        return exports.as_html(STAFF_FILES.columns, make_records(8, *columns))

    campaigns = make_records(
        14,
        CAMPAIGN_IDS[:-1],
        PERSON_NAMES,
        ['"q"\t\\n\r\nx', LONG_TEXT, None],
        DISCOUNTS,
    )
    duplicate_csv = (
        exports.as_delimited(*make_orders(), end="\r\n")
        + "\r\n1,short\r\n2,a,b,c,d,surplus"
    )
    files = [
        (
            "campaign_data",
            "tsv",
            exports.as_delimited(CAMPAIGN_FILES.columns, campaigns, "\t"),
        ),
        ("campaign_data", "tsv", 'campaign_id\n"cut off'),
        ("campaign_data", "csv", "campaign_id\nCAMPAIGN9"),
        ("staff_data", "html", make_staff_html()),
        ("staff_data", "html", make_staff_html()),
        ("staff_data", "html", make_staff_html()[:-9]),
        ("order_data", "csv", duplicate_csv),
        ("order_data", "csv", duplicate_csv),
        ("order_data", "csv", "note,order_id,order_id\nx,first,second\n"),
        ("order_data", "csv", "order no\n1\n"),
        ("order_data", "csv", "order_id\n"),
        ("order_data", "csv", ""),
        ("order_data", "json", None),
        ("order_data", "json", None),
        ("order_data", "json", exports.as_json_records(*make_orders())),
        ("order_data", "json", exports.as_json_columns(*make_orders())),
        ("order_data", "json", exports.as_json_columns(*make_orders())[:-1]),
        ("order_data", "html", exports.as_html(*make_orders())),
        ("order_data", "xlsx", exports.as_workbook(*make_orders())),
        ("order_data", "xlsx", exports.as_workbook(*make_orders())[:-30]),
        ("order_data", "parquet", exports.as_parquet(*make_orders())),
        ("order_data", "parquet", b"PAR1"),
        ("order_data", "pickle", b"anything"),
        ("weather", "csv", "order_id\n1\n"),
    ]

    user_columns = {"user_id": USER_IDS, "name": PERSON_NAMES}
    address_columns = {
        "street": STREETS,
        "state": CITIES,
        "city": CITIES,
        "country": COUNTRIES,
    }
    received_times = [
        datetime(2022, 6, 17, 12),
        datetime(2023, 1, 1),
        datetime(2023, 7, 1),
    ]
    # If the hot order id filled a third of every feed, the fact would fan out to millions of rows.
    rotated_order_ids = ORDER_IDS[1:] + ORDER_IDS[:1]
    return {
        "product_list": make_rows(
            60,
            product_id=PRODUCT_IDS,
            product_name=PRODUCT_NAMES,
            product_type=[
                "toolss",
                "school_supplies",
                "school supplies",
                "cosmetic",
                "",
                None,
            ],
            price=PRICES,
        ),
        "user_data": make_rows(
            70,
            **user_columns,
            **address_columns,
            creation_date=MIXED_TIMESTAMPS,
            birthdate=["1992-06-16", "2000-02-29", *MIXED_TIMESTAMPS],
            gender=["female", "male", None],
            device_address=[None, "", "7", *(f"d{n}" for n in range(200))],
            user_type=["plus", "standard", None],
        ),
        "user_credit_card": make_rows(
            90,
            **user_columns,
            credit_card_number=[None, 7, -12, 12345678901, *range(100, 600)],
            issuing_bank=["Bank", None],
        ),
        "user_job": make_rows(
            90,
            **user_columns,
            job_title=["Student", "student", None],
            job_level=[None, "senior", ""],
        ),
        "merchant_data": make_rows(
            90,
            merchant_id=MERCHANT_IDS,
            creation_date=MIXED_TIMESTAMPS,
            name=MERCHANT_NAMES,
            **address_columns,
            contact_number=PHONES,
        ),
        "order_data": make_rows(
            110,
            order_id=ORDER_IDS,
            user_id=[*USER_IDS, "USER10000"],
            estimated_arrival=["5days", "soon", "NaN", ' a\t"b", <c> &amp; ', None],
            transaction_date=MIXED_TIMESTAMPS,
            received_at=received_times,
        ),
        "line_item_products": make_rows(
            240,
            order_id=ORDER_IDS,
            product_name=[
                *PRODUCT_NAMES,
                "item",
                "creme brulée",
                "x",
                'a "b",\r\n\\ c\r',
                "unheard of",
            ],
            product_id=PRODUCT_IDS,
        ),
        "line_item_prices": make_rows(
            rng.choice([235, 245]),
            order_id=ORDER_IDS,
            price=PRICES,
            quantity=QUANTITIES,
        ),
        "order_merchants": make_rows(
            130,
            num_duplicates=5,
            shard=[1, 2, 3, 4],
            export_index=[None, 0, 1],
            order_id=rotated_order_ids,
            merchant_id=MERCHANT_IDS,
            staff_id=STAFF_IDS,
        ),
        "order_delays": make_rows(
            60,
            num_duplicates=5,
            order_id=ORDER_IDS,
            delay_in_days=[3, 0, None, -2, 1, 9, 2**31 - 1],
        ),
        "campaign_transactions": make_rows(
            60,
            num_duplicates=5,
            transaction_date=MIXED_TIMESTAMPS,
            campaign_id=CAMPAIGN_IDS,
            order_id=["o1", *ORDER_IDS[:20]],
            availed=[1, 0, None, 2],
        ),
        "feed_files": [
            {
                "feed": feed,
                "file_format": file_format,
                "payload" if isinstance(content, bytes) else "body": content,
            }
            for feed, file_format, content in files
        ],
    }

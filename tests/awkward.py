"""Generate a small synthetic warehouse with a high rate of edge cases.

The data includes nulls in every nullable column, exact duplicates, ties, skewed keys (one publisher and one seller
with a third of the rows), dates on window and quarter boundaries, rows loaded before their event date, and extreme
amounts.
"""

import random
from datetime import date, timedelta

from tests.support import (
    MARKETS,
    make_publisher,
    calendar,
    make_click,
    make_earning,
    make_performance_row,
    make_seller_segment,
    label,
    make_sale,
    make_seller,
)

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Acme Ltd",
    "  ACME   ltd ",
    "acme\tltd",
    'The "Best", Deals',
    '""',
    "two\nlines",
    "two\r\nlines\r",
    "back\\slash\\",
    "\\N",
    "null",
    "#1 Café",
    "#1 CAFÉ",
    "#1 Café",
    "日本語 😀",
    "long " * 600,
]

_LABELS = [
    None,
    "",
    "Unknown",
    "Content",
    "content",
    "Content ",
    "Coupons",
    "Ünique",
    "A,B",
]
_BOUNDARY_AGE_DAYS = [
    -1,
    0,
    1,
    2,
    3,
    7,
    8,
    9,
    10,
    11,
    40,
    41,
    42,
    47,
    48,
    89,
    90,
    97,
    100,
    101,
    131,
    132,
    364,
    365,
    375,
    376,
]
_LOAD_LAG_DAYS = [-1, 0, 1, 1, 2, 2, 2, 2, 3, 7, 8, 40, 41, 120, 400]
_AMOUNTS = [None, 0, 10, 10, 20, -10, "0.01", "12.34", "-0.99", "250.50"]
_MAX_AMOUNT = "9999999999999999.99"


def generate_edge_case_tables(seed: int, num_rows: int = 1500) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    as_of = date(2025, 5, 12)

    def random_keys(date_column: str) -> dict:
        event_date = as_of - timedelta(
            choice(
                [
                    choice(_BOUNDARY_AGE_DAYS),
                    choice(_BOUNDARY_AGE_DAYS[:4]),
                    rng.randrange(70),
                    rng.randrange(520),
                ]
            )
        )
        return {
            date_column: choice([event_date] * 20 + [None, date(1970, 1, 1)]),
            "program_id": choice([1] * 6 + [2, 2, 4, 9, None]),
            "publisher_id": choice(
                [7, choice([None, -999, -5, 1, 2, 3, 2**62]), rng.randrange(1, 260)]
            ),
            "load_dt": event_date + timedelta(choice(_LOAD_LAG_DAYS)),
        }

    def random_amount():
        return _MAX_AMOUNT if rng.random() < 0.002 else choice(_AMOUNTS)

    def random_sale() -> dict:
        return make_sale(
            **random_keys("trans_dt"),
            trans_id=choice(
                [None, 1, 11, -1, rng.randrange(10**5), rng.randrange(10**5)]
            ),
            item_id=choice([None, 1, 11, 1, 11, rng.randrange(10**5)]),
            seller_id=choice([1, rng.randrange(1, 9), choice([None, *range(1, 45)])]),
            channel_id=choice([6] * 8 + [2, None]),
            device_type_id=choice([None, 0, 1, 2, 3]),
            igmb=random_amount(),
            irev=random_amount(),
        )

    def random_seller_segment() -> dict:
        start_date = as_of - timedelta(choice([*_BOUNDARY_AGE_DAYS, 600]))
        end_date = choice(
            [
                as_of - timedelta(choice(_BOUNDARY_AGE_DAYS)),
                start_date + timedelta(choice([0, 30, 200])),
                date(2099, 12, 31),
            ]
        )
        return make_seller_segment(
            seller_id=choice([1, rng.randrange(1, 9), choice([None, *range(1, 45)])]),
            beg_dt=choice([start_date] * 15 + [None]),
            end_dt=choice([end_date] * 15 + [None]),
            group_cd=choice([36, 36, 38, 41, 35, 42, None]),
            segment_cd=choice([1, 3, 7, 33, 4, 36, None]),
        )

    def random_label() -> dict:
        entry_date = choice(
            [date(2024, 12, 31), date(2025, 1, 1), date(2025, 3, 31), date(2025, 4, 1)]
        )
        return label(
            choice([None, 7, *range(1, 150)]),
            choice(_LABELS),
            choice(_LABELS),
            entry_date,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    def random_performance_row(**overrides) -> dict:
        return make_performance_row(
            **random_keys("trans_dt") | overrides,
            igmb_desktop=random_amount(),
            igmb_mobile=random_amount(),
        )

    # Add enough tied publishers in two quarters that the top-125 cutoff falls within a tie.
    tied_rows = [
        random_performance_row(
            trans_dt=quarter_end, program_id=1, publisher_id=publisher_id
        )
        for quarter_end in (date(2024, 12, 31), date(2025, 3, 31))
        for publisher_id in rng.sample(range(1, 260), 200)
    ]
    clicks = [
        make_click(
            **random_keys("click_dt"),
            click_id=choice([None, *range(12)]),
            reason_cd=choice([0] * 6 + [1, 2, None]),
        )
        for _ in range(2 * num_rows)
    ]
    return {
        "sale_transactions": add_duplicates([random_sale() for _ in range(num_rows)]),
        "earnings": add_duplicates(
            [
                make_earning(**random_keys("trans_dt"), earning_usd=random_amount())
                for _ in range(num_rows)
            ]
        ),
        "affiliate_clicks": add_duplicates(clicks),
        "performance": add_duplicates(
            [random_performance_row() for _ in range(num_rows)] + tied_rows
        ),
        "sellers": [
            make_seller(
                seller_id, choice([0, 15, 100, 3, 77, None]), choice([1, 2, 2, None])
            )
            for seller_id in range(1, 40)
        ],
        "seller_segments": add_duplicates(
            [random_seller_segment() for _ in range(200)]
        ),
        "publishers": [
            make_publisher(
                publisher_id, choice([choice(EDGE_CASE_NAMES), f"Firm {publisher_id}"])
            )
            for publisher_id in range(2, 230)
        ],
        "business_models": add_duplicates([random_label() for _ in range(200)]),
        "retail_calendar": [
            row for row in calendar() if row["cal_dt"] != date(2025, 2, 1)
        ],
        "markets": MARKETS + MARKETS[-1:],
    }

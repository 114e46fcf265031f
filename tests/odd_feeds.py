"""Generate small test feeds with many ties, nulls, orphan records and malformed values.

All names, identity numbers and corrupted strings are synthetic. Values are sampled from short
lists so that edge cases that are rare in real feeds occur frequently.
"""

import json
import random
from datetime import date, timedelta

from coverlake import schemas
from tests.support import utc

BAD_DATES = [
    None,
    "",
    "N/A",
    "2024-02-30",
    "2024-1-5",
    " 2024-06-01",
    "2024-06-01\n",
    "0000-01-01",
]
BAD_DATES += ["2024-06-01 10:20:30", "2024-06-01 24:00:00", "+2024-06-01", "01/06/2024"]
BAD_INTEGERS = [
    None,
    "",
    "  ",
    "0",
    "-1",
    " 41\t",
    "+7",
    "41.0",
    "x",
    "2147483648",
    "007",
    "٧",
]
BAD_LABELS = [
    None,
    "",
    "  ",
    "low\t",
    "high ",
    'a, "b" \\ c\r\nd\re\n',
    "#x",
    "\\N",
    '""',
]
BAD_MONEY = [
    None,
    "",
    "$",
    "NaN",
    "-0",
    "0",
    "-$80.00",
    "1.2E+03",
    "1e999",
    "(75)",
    "5d",
    "$50K",
]
BAD_MONEY += ["Rs. 90", "USD 90", " $ 7. ", "1.2.3", "₹5", ".5"]
BAD_SCORES = [None, "0", "-4", " 7", "4.1.2", ".", "5\n"]

NAMES = ["ana lee", "Ana Lea", " ANNA LEE", "naa lee", "Añá Lee", "b", "bo"]
CHANGE_DATES = [
    "2019-12-31",
    "2020-01-01",
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
    "2024-02-01",
]
CHANGE_DATES += [
    "2024-06-01",
    "2025-06-30",
    "2025-07-01",
    "2025-12-27",
    "2025-12-28",
    "2026-01-02",
]
LOAD_TIMES = [
    utc(text)
    for text in (
        "2024-01-02 00:00:00.000001",
        "2025-06-30 23:59:59.999999",
        "2025-07-01",
        "2025-10-01",
        "2025-11-03 12:00",
        "2025-11-30 23:59:59.999999",
        "2025-12-01",
        "2025-12-29 06:00",
    )
]

EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    '[{"customer_id": "C1"}]',
    '"text"',
    "12",
]
EDGE_CASE_DOCUMENTS += [
    '{"customer_id": "C1"} x',
    '{"customer_id": "C1"',
    '{"a": 1}, {"b": 2}',
]
EDGE_CASE_DOCUMENTS += ["{'a': 1}"]
EDGE_CASE_DOCUMENTS += [
    '{"CUSTOMER_ID": null, "customer_id": "C2", "dl_number": 1, "dl_number": "2"}'
]
EDGE_CASE_DOCUMENTS += [
    ' {\n"customer_id" : " \\u00e9\\"\\n", "dl_number": [1, {"a": true}], "": 1.5 } '
]


def make_edge_case_feeds(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_sampler(good_values: list, bad_values: list, bad_rate: float = 0.12):
        return lambda: rng.choice(
            bad_values if rng.random() < bad_rate else good_values
        )

    def make_id_sampler(prefix: str, count: int):
        hot_ids = [f"{prefix}1"] * (count // 3)
        bad_ids = [
            None,
            None,
            "",
            " ",
            f" {prefix}2",
            f"{prefix}3 ",
            f"{prefix.lower()}4",
            "É",
            "𝒳",
        ]
        return make_sampler([f"{prefix}{n}" for n in range(count)] + hot_ids, bad_ids)

    def make_dates(start: str, step_days: int, count: int) -> list[str]:
        return [
            str(date.fromisoformat(start) + timedelta(step_days * n))
            for n in range(count)
        ]

    bad_id_numbers = [
        "",
        " ",
        "7",
        "NA",
        "00000000",
        "000000000000",
        "1.2E+11",
        "12345",
        None,
    ]
    samplers = {
        "customer_id": make_id_sampler("C", 90),
        "policy_id": make_id_sampler("P", 130),
        "claim_id": make_id_sampler("K", 400),
        "name": make_sampler(NAMES, BAD_LABELS),
        "dob": make_sampler(["1900-01-01", "1980-05-05", "1980-06-06"], BAD_DATES),
        "dl_number": make_sampler(
            [f"1000{n:04d}" for n in range(2500)] + ["1000 0001"], bad_id_numbers
        ),
        "aadhaar_number": make_sampler(
            [f"2000 0000 {n:04d}" for n in range(2500)], bad_id_numbers + ["1" * 12]
        ),
        "age": make_sampler(["30", "9", "61"], BAD_INTEGERS),
        "door_no": make_sampler(["7", "007", "12/B"], BAD_LABELS),
        "street": make_sampler(
            ["1st cross", " Main, Road "], BAD_LABELS + ["long " * 2_000]
        ),
        "city": make_sampler(["alpha", " ALPHA", "beta o'neil-bay"], BAD_LABELS),
        "state": make_sampler(["north", "SOUTH  side"], BAD_LABELS),
        "country": make_sampler(["utopia"], BAD_LABELS),
        "credit_score": make_sampler(
            ["299", "300", "650", "799", "900", "901"], BAD_INTEGERS
        ),
        "risk_profile": make_sampler(["Low", "low ", "HIGH"], BAD_LABELS),
        "claims_history": make_sampler(["0", "2", "5"], BAD_INTEGERS),
        "start_date": make_sampler(
            make_dates("2023-12-02", 30, 12) + [" 2025-12-31 "], BAD_DATES
        ),
        "end_date": make_sampler(
            make_dates("2023-12-31", 30, 9), BAD_DATES + ["2099-12-31", "9999-12-31"]
        ),
        "status": make_sampler(
            ["Active", " active", "REJECTED", "under review"], BAD_LABELS
        ),
        "policy_type": make_sampler(["auto", "Auto ", "term LIFE"], BAD_LABELS),
        "premium": make_sampler(["$1,200/yr", "100 USD", "365.25"], BAD_MONEY, 0.3),
        "coverage_amount": make_sampler(["$300.30", "1,000", "5,000"], BAD_MONEY),
        "claim_amount": make_sampler(
            ["$100.10", "100.1", "200.20", "$1,000"], BAD_MONEY, 0.25
        ),
        "date": make_sampler(
            make_dates("2024-03-28", 1, 9) + make_dates("2023-11-30", 97, 10), BAD_DATES
        ),
        "investigation_required": make_sampler(
            ["Y", "No", "0", "False"], [None, "yes", "Y ", "Maybe"]
        ),
        "risk_score": make_sampler(["10", "55.5", "7.", ".5"], BAD_SCORES),
        "approval_status": make_sampler(
            ["Approved", "approved ", "REJECTED", "pending"], BAD_LABELS
        ),
        "src_transaction_date": make_sampler(CHANGE_DATES, BAD_DATES + ["1999-12-31"]),
        "received_at": make_sampler(LOAD_TIMES, [None]),
    }

    def make_rows(feed: str, count: int) -> list[dict]:
        base_rows = [
            {name: samplers[name]() for name in schemas.STAGING[feed].names}
            for _ in range(count)
        ]
        duplicates = rng.sample(base_rows, count // 10)
        redelivered = [
            row | {"received_at": samplers["received_at"]()} for row in duplicates
        ]
        near_duplicates = [
            row | {name: samplers[name]()}
            for row in rng.sample(base_rows, count // 3)
            for name in [rng.choice(list(row))]
        ]
        return base_rows + duplicates + redelivered + near_duplicates

    def make_json_rows(feed: str) -> list[dict]:
        def to_json(row: dict) -> str:
            payload = {"source": {"name": "nested"}, "tags": ["a"], "verified": True}
            for name in schemas.TEXT_COLUMNS[feed]:
                value = row[name]
                as_number = (
                    value and value.isascii() and value.isdigit() and rng.random() < 0.5
                )
                payload[rng.choice([name, name.title()])] = (
                    int(value) if as_number else value
                )
            return json.dumps(payload, ensure_ascii=rng.random() < 0.5)

        texts = EDGE_CASE_DOCUMENTS + [to_json(row) for row in make_rows(feed, 40)]
        return [{"id": 3 * index, "data": text} for index, text in enumerate(texts)]

    row_counts = {
        schemas.CUSTOMERS: 260,
        schemas.IDENTITIES: 100,
        schemas.RELATIONS: 260,
        schemas.POLICIES: 220,
        schemas.CLAIMS: 900,
        schemas.UNDERWRITING: 200,
        schemas.DATASET: 200,
    }
    tables = {feed: make_rows(feed, count) for feed, count in row_counts.items()}
    # Independently sampled join keys rarely match, so copy keys from a parent feed into many rows.
    for feed, parent_feed in (
        (schemas.RELATIONS, schemas.POLICIES),
        (schemas.UNDERWRITING, schemas.RELATIONS),
    ):
        for row in rng.sample(tables[feed], 200):
            parent_row = rng.choice(tables[parent_feed])
            row.update(
                customer_id=parent_row["customer_id"], policy_id=parent_row["policy_id"]
            )

    typed_values = {
        "dob": date(987, 6, 5),
        "aadhaar_number": 2**63 - 1,
        "dl_number": -5,
        "age": 0,
    }
    return tables | {
        schemas.RAW_IDENTITIES: make_json_rows(schemas.IDENTITIES),
        schemas.RAW_DATASET: make_json_rows(schemas.DATASET),
        schemas.RAW_CUSTOMERS: [
            {
                "customer_id": "C1",
                "name": " x\n",
                "src_transaction_date": LOAD_TIMES[1],
                **typed_values,
            },
            {"customer_id": "C2", "src_transaction_date": utc("1969-12-31 23:59:59.5")},
            {"customer_id": ""},
        ],
    }

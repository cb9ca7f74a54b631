"""A small synthetic dataset of edge cases that still conform to the table schemas.

Each table is split across several files. Transactions are skewed, with a third belonging to one
customer. Many rows are exact duplicates, and nullable columns are frequently null.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from creditloom.schema import APPLICANT_FEATURES, BIGINT, FEATURES, TABLES
from tests.support import HEADER, NAN, make_arrow_table, parse_utc, make_export_record

TEXTS = [
    "food",
    "Food",
    " food",
    "",
    "a,b",
    'say "hi"',
    "é",
    "e\u0301",
    "保险",
    "\uff21",
    "😀",
    "x" * 3000,
    None,
]
AMOUNTS = [0.1, 0.1, 0.1, 500.0, 500.0, 19.99, 0.0, -0.0, -20.0, -7.5, 1e9, NAN, None]
TIMES = [
    "2023-12-31T23:59:59.999999",
    "2024-01-01",
    "2024-02-29T12:00:00",
    "2025-01-15",
    "1969-12-31T23:30:00",
]
MODELS = [("baseline", -0.4), ("tuned_v1", 0.3), ("tuned_v2", -0.5)]

# Deliberately corrupted export records.
EDGE_CASE_RECORDS = [
    "",
    "   ",
    "\t",
    HEADER,
    "too,short",
    make_export_record() + ",extra",
    make_export_record().replace(",", ";"),
    "," * 15,
    make_export_record(product_category='"open'),
    make_export_record(product_category='mid"quote'),
    make_export_record(product_category='"closed"early'),
    make_export_record(product_category='"a, ""b"" c"', customer_id='" c1 "'),
    make_export_record(customer_id='""', amount='"NA"', start_time="null"),
    make_export_record(customer_id="back\\slash", amount="+5e2"),
    make_export_record(customer_id='"x,""y"', amount=".5"),
    make_export_record(
        customer_id="new", amount="7.", start_time="2025-03-01 00:30:00.25+23:00"
    ),
    make_export_record(customer_id="", start_time="2025-06-01"),
    make_export_record(customer_id="credits only", amount="3"),
    make_export_record(customer_id="c2", amount="-3", product_id="never bought"),
    make_export_record(amount="1e999"),
    make_export_record(amount=" 5"),
    make_export_record(amount="5d", start_time="yesterday"),
    make_export_record(amount="Infinity"),
    make_export_record(country_code="9223372036854775808"),
    make_export_record(country_code="-9223372036854775808", fraud_result="+1"),
    make_export_record(fraud_result="1.0"),
    make_export_record(start_time="2023-02-29"),
    make_export_record(start_time="0000-01-01"),
    make_export_record(start_time="2024-03-01T24:00:00"),
    make_export_record(start_time="2024-03-01T10:00"),
    make_export_record(start_time="2024-03-01Z"),
    make_export_record(start_time="2024-03-01T10:00:00.1234567Z"),
    make_export_record(start_time="2024-03-01T00:10:00-00:30"),
]

# Deliberately malformed request bodies, plus valid ones that only look malformed.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "42",
    "{}",
    '{"features": {}}',
    '{"features": null}',
    '{"features": []}',
    '{"Features": {"recency": 1}}',
    '[{"features": {"recency": 1}}]',
    "{'features': {'recency': 1}}",
    '{"features": {"recency": 1}',
    '{"features": {"recency": 1,}}',
    '{"features": {"recency": 01}}',
    '{"features": {"recency": 1}} trailing',
    '{"features": {"recency": 1}}]}',
    '{"features": {"recency": 1}}, {}], "more": [{}',
    '{"features": {"recency": 1}}, {"features": {}}',
    '{"features": {"other": NaN}}',
    '{"features": "{\\"recency\\": 1}"}',
    '{"features": "\\u007b}"}',
    '{"features": "all", "features": {"recency": 3}}',
    '{"features": {"recency": 3}, "features": "all"}',
    '{"features": {"recency": "x", "recency": 4}}',
    '{"features": {"recency": 4, "recency": null}}',
    '{"features": {"rec\\u0065ncy": "-2.5e1", "Recency": "x", " recency": true}}',
    '{"features": {"recency": "null"}}',
    '{"features": {"recency": " 5"}}',
    '{"features": {"recency": "5\\n"}}',
    '{"features": {"recency": "NaN"}}',
    '{"features": {"recency": "1e999"}}',
    '{"features": {"recency": true}}',
    '{"features": {"recency": [1]}}',
    '{"features": {"recency": {"value": 1}}}',
    '{"features": {"avg_hour": "noon", "note": {"recency": "{x"}}}',
    '{"features": {"monetary": 123456789012345678901234567890}}',
    '\n {\n "features" : {\t"monetary" : -1E+15 }\r\n} ',
]


def _make_transactions(rng: random.Random) -> list[dict]:
    def make_transaction(index: int) -> dict:
        timestamp = parse_utc("2024-01-01") + timedelta(
            seconds=rng.randrange(400 * 86400)
        )
        amount = rng.choice(
            [*AMOUNTS, *(rng.randrange(1, 90_000) / 100 for _ in range(8))]
        )
        return {
            "transaction_id": f"t{index // 2}",
            "batch_id": rng.choice([f"b{index}", "", None]),
            "account_id": rng.choice(["pool", f"a{index}"]),
            "customer_id": rng.choice(
                [
                    "c1",
                    f"c{rng.randrange(90)}",
                    rng.choice(["C1", " c1", "", None, "c2"]),
                ]
            ),
            "currency_code": "QZL",
            "country_code": rng.choice([990, None]),
            "provider_id": f"pv{rng.randrange(15)}",
            "product_id": rng.choice([f"pr{rng.randrange(40)}", None]),
            "product_category": rng.choice(TEXTS),
            "channel_id": rng.choice(["web", "app", None]),
            "amount": amount,
            "gross_value": rng.choice([0.1, None, NAN]),
            "start_time": rng.choice(
                [timestamp, timestamp, timestamp, parse_utc(rng.choice(TIMES)), None]
            ),
            "pricing_strategy": rng.choice([2, 10, -1, None]),
            "fraud_result": rng.choice([0, 0, 0, 1, None]),
        }

    rows = [make_transaction(index) for index in range(900)]
    return [
        *rows,
        *rng.choices(rows[:20], k=200),
        {"transaction_id": "empty"},
        {"transaction_id": "u", "customer_id": "untimed", "amount": 5.0},
        {
            "transaction_id": "v",
            "customer_id": "credits only",
            "amount": -5.0,
            "start_time": parse_utc("2026-01-01"),
        },
        {
            "transaction_id": "w",
            "amount": 5.0,
            "start_time": parse_utc("2025-04-01T12:00:00"),
        },
    ]


def _make_export_lines(rng: random.Random) -> list[tuple]:
    def make_valid_record() -> str:
        timestamp = parse_utc("2024-12-01") + timedelta(
            seconds=rng.randrange(90 * 86400)
        )
        return make_export_record(
            customer_id=f"c{rng.randrange(60, 120)}",
            product_id=f"pr{rng.randrange(45)}",
            amount=str(rng.randrange(-2000, 9000) / 100),
            start_time=timestamp.isoformat(),
            fraud_result=rng.choice(["0", "1", "N/A"]),
        )

    files = {
        "a.csv": [HEADER, *(make_valid_record() for _ in range(80))],
        "b.csv": [HEADER],
        "c.csv": [HEADER.upper(), HEADER.upper(), *EDGE_CASE_RECORDS],
        "d.csv": [
            HEADER,
            *EDGE_CASE_RECORDS,
            *(make_valid_record() for _ in range(80)),
        ],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_features(rng: random.Random, is_high_risk: int) -> dict:
    values = {
        "frequency": 1 + int(rng.expovariate(1.0 if is_high_risk else 0.2)),
        "recency": int(rng.gauss(120 if is_high_risk else 60, 30)),
        "monetary": rng.choice([1000.0, round(rng.lognormvariate(7, 2), 2), -3.5]),
        "fraud_rate": rng.choice([0.0] * 20 + [-0.0, 0.5]),
        "total_trans": rng.randrange(1, 4),
        "amount_std": 1e6 + rng.random(),
        "avg_amount": rng.gauss(0, 1e-6),
        "unique_products": 1 + is_high_risk,
        "unique_channels": rng.choice([1, 1, 1, 9]),
        "unique_categories": None,
        "avg_hour": 0.1,
        "avg_day": float(rng.randrange(1, 32)) if is_high_risk else None,
        "unique_months": rng.randrange(1, 13),
        "unique_years": 1,
    }
    schema = TABLES["labeled_customers"]
    missing_values = {
        name: None if schema[name].dataType == BIGINT else rng.choice([None, NAN])
        for name in values
    }
    return {
        name: missing_values[name] if rng.random() < 0.1 else value
        for name, value in values.items()
    }


def _make_applicants(rng: random.Random) -> list[dict]:
    rows = [
        {
            "application_id": index,
            **_make_features(rng, index % 2),
            "unique_channels": 9,
        }
        for index in range(120)
    ]
    outliers = [
        {"application_id": -i, **dict.fromkeys(APPLICANT_FEATURES, i * 10**15)}
        for i in (1, 2)
    ]
    return [
        *rows,
        *({**row, "unique_channels": 9} for row in outliers),
        {"application_id": -3},
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    def make_valid_body() -> str:
        values = {
            name: value
            for name, value in _make_features(rng, rng.randrange(2)).items()
            if value == value
        }
        return json.dumps({"features": values})

    bodies = [*EDGE_CASE_BODIES, *(make_valid_body() for _ in range(150))]
    start = parse_utc("2024-03-30T22:00:00")
    return [
        (index, start + timedelta(minutes=7 * index), body)
        for index, body in enumerate(bodies)
    ]


def _make_predictions(rng: random.Random) -> list[tuple]:
    predictions_by_run = {
        1: [
            (
                rng.choice([0, 1, 1, None, 2]),
                rng.choice([rng.random(), 0.5, 0.0, 1.0, NAN, None]),
            )
            for _ in range(500)
        ],
        2: [
            (rng.randrange(2), 0.5 + rng.randrange(-50, 50) * 1e-12) for _ in range(200)
        ],
        3: [(1, 0.9), (0, 0.1)] * 7,
        4: [(1, 0.8), (0, 0.2)] * 3,
        5: [(1, 0.2), (1, 0.7)],
        6: [(1, 0.1), (0, 0.4)],
        7: [(None, 0.3), (1, NAN)],
        8: [(0, 0.2)],
        99: [(1, 0.9), (0, 0.9)],
    }
    return [
        (run_id, rng.choice(["h1", "h2", None]), *row)
        for run_id, rows in predictions_by_run.items()
        for row in rows
    ]


def _make_model_terms(rng: random.Random) -> list[tuple]:
    features_by_model = {
        "baseline": FEATURES[:5],
        "tuned_v1": FEATURES[:4],
        "tuned_v2": ("recency", "avg_hour", "monetary"),
    }
    return [
        (
            name,
            position,
            feature,
            3.0,
            10.0,
            1e5 if feature == "monetary" else 40.0,
            rng.uniform(-1, 1),
        )
        + (
            ([], [0.0], 0.0)
            if name == "baseline"
            else ([1.0, 3.0, 60.0], [0.9, -0.4, 0.3, -2.0], 0.7)
        )
        for name, features in features_by_model.items()
        for position, feature in enumerate(features, start=1)
    ]


def write_table_files(data_dir: Path, name: str, rows: list, files: int = 1) -> None:
    """Write ``rows`` to the Parquet table ``name`` under ``data_dir``, split into ``files`` part files."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir()
    for part in range(files):
        pq.write_table(
            make_arrow_table(rows[part::files], TABLES[name]),
            table_dir / f"part-{part}.parquet",
        )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all edge-case tables to ``data_dir``."""
    rng = random.Random(7)
    labels = [int(rng.random() < 0.3) for _ in range(403)]
    tables = {
        "transactions": _make_transactions(rng),
        "export_lines": _make_export_lines(rng),
        "labeled_customers": [
            {
                "customer_id": f"l{index}",
                **_make_features(rng, label),
                "is_high_risk": label,
            }
            for index, label in enumerate(labels)
        ],
        "applicants": _make_applicants(rng),
        "score_requests": _make_requests(rng),
        "holdout_predictions": _make_predictions(rng),
        "training_runs": [
            (
                run_id,
                (run_id + 1) // 2,
                "random_forest",
                None,
                parse_utc("2024-05-01") - timedelta(days=run_id // 3),
            )
            for run_id in range(1, 11)
        ],
        "risk_models": MODELS,
        "risk_model_terms": _make_model_terms(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table_files(data_dir, name, rows, files=3)


def write_minimal_tables(data_dir: Path, num_rows: int) -> None:
    """Write the model tables to ``data_dir``, and all other tables with 0 or 1 rows of required fields only."""
    required_fields = {
        **dict.fromkeys(
            (
                "line_id",
                "line_no",
                "application_id",
                "request_id",
                "run_id",
                "session_id",
            ),
            1,
        ),
        **dict.fromkeys(("transaction_id", "file_name", "raw_line", "model_type"), "x"),
        **dict.fromkeys(("received_at", "started_at"), parse_utc("2024-01-01")),
    }
    tables = {
        **dict.fromkeys(TABLES, [required_fields] * num_rows),
        "labeled_customers": [{"customer_id": "x", "is_high_risk": 1}] * num_rows,
        "risk_models": MODELS,
        "risk_model_terms": _make_model_terms(random.Random(7)),
    }
    for name, rows in tables.items():
        write_table_files(data_dir, name, rows)

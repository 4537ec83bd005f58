"""Small test tables covering edge cases. All customers, payloads and corrupt values are synthetic."""

import datetime as dt
import json
import math
import random

from staywise.operators.customers import CONTRACTS, ALLOWED_VALUES, TEXT_FEATURES
from staywise.sources import schemas

EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "041",
    " 41.0\t",
    "+.5",
    "7.",
    "1e2",
    "-3",
    "-0",
    "1,299",
    "30d",
    "1f",
    "0x1A",
    "NaN",
]
EDGE_CASE_NUMERIC_STRINGS += [
    "Infinity",
    "1e999",
    "4 1",
    " 41",
    "٤",
    "41\n",
    "41\x0b",
    ".",
]
EDGE_CASE_DATE_CODES = [
    None,
    0,
    -1,
    -20170101,
    20170230,
    20171301,
    20170100,
    20170132,
    2017011,
    99991231,
    16771231,
    22620101,
]
EDGE_CASE_DATE_CODES += [
    16780101,
    22611231,
    19000229,
    20000229,
    19691231,
    19700101,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "yes",
    "Yes ",
    "Ünïcode",
    "\U0001f600",
    "～",
    "it's",
    "a=b",
    "__unknown",
    'q"\\',
]
EDGE_CASE_KEYS = [None, "", " ", "K1", "k1 ", "ключ"]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

SAMPLE_RECORD = {
    "tenure": 3,
    "total_charges": "12.5",
    "contract": "One year",
    "partner": "Yes",
}


def at(*parts):
    return dt.datetime(*parts, tzinfo=dt.UTC)


def payload(*records):
    return json.dumps({"records": list(records)})


def make_edge_case_tables():
    return {
        schemas.USER_LOGS: make_user_logs(),
        schemas.USER_LOG_EXPORT: [
            {**row, "row_id": -3 * index} for index, row in enumerate(make_user_logs())
        ],
        schemas.PAYMENTS: make_payments(),
        schemas.MEMBERS: members(),
        schemas.CHURN_LABELS: make_churn_labels(),
        schemas.LOG_FILES: make_log_files(),
        schemas.CUSTOMERS: customers(),
        schemas.HOLDOUT_ROWS: [{"row_id": row_id} for row_id in range(-12, 400, 3)],
        schemas.MODEL_SCORES: make_model_scores(),
        schemas.MODEL_VERSIONS: make_model_versions(),
        schemas.REGISTRY_REQUESTS: make_registry_requests(),
        schemas.SCORE_REQUESTS: make_score_requests(),
        schemas.RUN_RECORDS: run_records(),
    }


def make_training_tables():
    """Return the edge-case tables plus customers and subscribers whose churn follows a known logistic model."""
    tables = make_edge_case_tables()
    holdout = [{"row_id": row_id} for row_id in range(-12, 3200, 4)]
    tables[schemas.CUSTOMERS] += _make_predictable_customers()
    for source, row in _make_predictable_subscribers():
        tables[source].append(row)
    return tables | {schemas.HOLDOUT_ROWS: holdout}


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.25):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def churns(self, log_odds):
        return self.random() < 1 / (1 + math.exp(-log_odds))

    def subscriber(self):
        return self.mostly(
            self.mostly(f"k{self.randrange(60)}", EDGE_CASE_KEYS, 0.1), ["shared"], 0.35
        )

    def day_code(self):
        day = dt.date(2016, 11, 1) + dt.timedelta(self.randrange(130))
        return self.mostly(
            int(f"{day:%Y%m%d}"),
            [*EDGE_CASE_DATE_CODES, 20161231, 20170101, 20170201],
            0.15,
        )

    def instant(self):
        boundaries = [
            at(2017, 2, 1),
            at(2017, 1, 31, 23, 59, 59, 999_999),
            at(2017, 1, 1),
            at(1969, 12, 31, 23, 59, 59, 5),
        ]
        return self.mostly(
            at(2016, 12, 1) + dt.timedelta(hours=7 * self.randrange(400)), boundaries
        )


def make_user_logs():
    rng = _RandomDataGenerator(1)
    rows = [
        {
            "msno": rng.subscriber(),
            "log_date": rng.day_code(),
            **{
                name: rng.mostly(rng.randrange(40), [None, -5, 2**31 - 1])
                for name in schemas.PLAY_COUNTS
            },
            "total_secs": rng.mostly(
                rng.randrange(10**6) / 8, [*NON_FINITE_VALUES, -1.5]
            ),
            "loaded_at": rng.mostly(rng.instant(), [None], 0.05),
        }
        for _ in range(700)
    ]
    cancelling_rows = [
        {"msno": "overflow", "total_secs": seconds}
        for seconds in (9.2e15, 0.25, -9.2e15)
    ]
    return [
        *rows,
        *rows[:30],
        *cancelling_rows,
        {"msno": "blank", "loaded_at": at(2016, 12, 5)},
    ]


def make_payments():
    rng = _RandomDataGenerator(2)
    numeric_columns = [
        name
        for name, sql_type in schemas.PAYMENTS.columns.items()
        if sql_type == "string" and name != "msno"
    ]
    rows = [
        {
            "row_id": row_id,
            "msno": rng.subscriber(),
            **{
                name: rng.mostly(
                    str(rng.choice([0, 1, 30, 41])), EDGE_CASE_NUMERIC_STRINGS
                )
                for name in numeric_columns
            },
            "transaction_date": rng.day_code(),
            "membership_expire_date": rng.day_code(),
            "loaded_at": rng.mostly(rng.instant(), [None], 0.05),
        }
        for row_id in rng.sample(range(-(10**6), 10**6), 2300)
    ]
    return [
        *rows,
        {"row_id": 2**63 - 1, "msno": "blank"},
        {"row_id": -(2**63), "msno": "payer"},
    ]


def members():
    rng = _RandomDataGenerator(3)
    return [
        {
            "row_id": row_id,
            "msno": rng.subscriber(),
            "city": rng.mostly("5", EDGE_CASE_NUMERIC_STRINGS),
            "bd": rng.choice(
                ["0", "0.99", "1", "27.5", "100", "100.01", "-43", None, "old"]
            ),
            "gender": rng.mostly("female", EDGE_CASE_STRINGS),
            "registered_via": rng.mostly("7", EDGE_CASE_NUMERIC_STRINGS),
        }
        for row_id in rng.sample(range(-50, 500), 90)
    ]


def make_churn_labels():
    rng = _RandomDataGenerator(4)
    keys = [*(rng.subscriber() for _ in range(120)), "blank", "overflow", "stranger"]
    return [
        {
            "row_id": row_id,
            "msno": key,
            "is_churn": rng.mostly(row_id % 2, [None, 2, -1], 0.1),
        }
        for row_id, key in enumerate(keys)
    ]


def make_log_files():
    header = "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs"
    line = "a,20170301,1,2,3,4,5,6,7.5"
    edge_case_lines = [
        line,
        line,
        "",
        " ",
        ",,,,,,,,",
        "short,20170302",
        f"{line},surplus,more",
        '"b,""c""",20170230,"1,299"," 2 ",1e1,NaN,30d,"",-0.5',
        '""," 20170303 ",1,2,3,4,5,6,7',
        " pad ,2017033,1,2,3,4,5,6,7",
        'mid"quote,+2017030,1,2,3,4,5,6,7',
        "back\\slash,20170304.0,1,2,3,4,5,6,7",
        "#hash,99991231,1,2,3,4,5,6,7",
    ]
    reordered_header = ' total_secs ,"x,y","date",num_uniq,msno,msno,num_100,num_985,num_75,num_50,\tnum_25'
    files = [
        ("both", "user_logs_v2.csv", "\n".join([header, *edge_case_lines])),
        ("both", "user_logs.csv", f"{header}\n{line}\n"),
        (
            "plain",
            "user_logs.csv",
            f'\r\n\n{reordered_header}\r\n9,"1,2",20170305,8,first,second,5,4,3,2,1\r\n\r\n',
        ),
        ("both names", "user_logs.csv", f"num_uniq,{header}\n99,{line}"),
        (
            "rejected",
            "user_logs_v2.csv",
            f"{header.replace('msno', 'MSNO').replace(',num_unq', '')}\n{line}",
        ),
        ("rejected", "user_logs.csv", f"{header}\n{line}"),
        ("header only", "user_logs.csv", header),
        ("no text", "user_logs_v2.csv", ""),
        ("strays", "User_Logs.csv", f"{header}\n{line}"),
        ("strays", "user_logs_v2.csv.tmp", f"{header}\n{line}"),
    ]
    return [
        dict(zip(schemas.LOG_FILES.columns, (index, *file)))
        for index, file in enumerate(files, 1)
    ]


def make_customer(row_id, **overrides):
    """Return a valid, non-churned customer record with any overrides applied."""
    defaults = {name: values[0] for name, values in ALLOWED_VALUES.items()}
    numeric_fields = {
        "senior_citizen": 0,
        "tenure": 10,
        "monthly_charges": 50.0,
        "total_charges": "500",
    }
    other_fields = {
        "customer_id": f"c{row_id}",
        "gender": "Male",
        "internet_service": "DSL",
        "churn": "No",
    }
    return {"row_id": row_id, **defaults, **numeric_fields, **other_fields, **overrides}


def customers():
    rng = _RandomDataGenerator(5)
    choices = {
        **ALLOWED_VALUES,
        "gender": ("Female", "Male"),
        "internet_service": ("DSL", "Fiber optic", "No"),
    }
    rows = [
        make_customer(
            row_id,
            **{
                name: rng.mostly(rng.choice(choices[name]), EDGE_CASE_STRINGS, 0.03)
                for name in TEXT_FEATURES
            },
            tenure=rng.mostly(
                rng.randrange(73), [None, -1, 0, 6, 7, 12, 24, 36, 37, 1000, 1001]
            ),
            monthly_charges=rng.mostly(
                rng.randrange(80, 400) / 4, [*NON_FINITE_VALUES, -1.0, 0.0, 900.0], 0.1
            ),
            total_charges=rng.mostly(
                str(rng.randrange(9000)), EDGE_CASE_NUMERIC_STRINGS
            ),
            senior_citizen=rng.mostly(0, [None], 0.03),
            churn=rng.mostly(
                rng.choice(["Yes", "No"]),
                [*EDGE_CASE_STRINGS, "1", "0", "\tNo\n", "1.0"],
                0.1,
            ),
            customer_id=rng.mostly(f"c{row_id}", [None, "twin"], 0.1),
        )
        for row_id in range(-10, 260)
    ]
    return [
        *rows,
        *(make_customer(row_id, tenure=1, churn="Yes") for row_id in range(260, 370)),
    ]


def _make_predictable_customers():
    rng = _RandomDataGenerator(10)
    for row_id in range(1000, 3100):
        tenure = rng.randrange(73)
        monthly = rng.randrange(80, 400) / 4
        contract = rng.choice(CONTRACTS)
        churned = rng.churns(
            -0.07 * tenure + 0.03 * monthly - 1.2 * CONTRACTS.index(contract)
        )
        numeric_fields = {
            "tenure": tenure,
            "monthly_charges": monthly,
            "total_charges": str(tenure * monthly),
        }
        yield make_customer(
            row_id,
            contract=contract,
            churn="Yes" if churned else "No",
            **numeric_fields,
        )


def _make_predictable_subscribers():
    rng = _RandomDataGenerator(11)
    for row_id in range(2 * 10**6, 2 * 10**6 + 1000):
        key = {"row_id": row_id, "msno": f"s{row_id}"}
        auto_renew = rng.randrange(2)
        active_days = rng.randrange(6)
        yield schemas.CHURN_LABELS, key | {
            "is_churn": int(rng.churns(1.5 - 3 * auto_renew - 0.7 * active_days))
        }
        yield schemas.PAYMENTS, key | {
            "is_auto_renew": str(auto_renew),
            "transaction_date": rng.day_code(),
        }
        for _ in range(active_days):
            yield schemas.USER_LOGS, key | {
                "log_date": rng.day_code(),
                "total_secs": rng.randrange(9000),
            }


def make_model_scores():
    rng = _RandomDataGenerator(6)
    edge_cases = [
        *NON_FINITE_VALUES,
        -0.1,
        1.1,
        -0.0,
        0.0,
        0.0,
        1.0,
        0.3,
        0.5,
        0.6,
        0.29,
        0.57,
        0.58,
        0.07,
        0.1 + 0.2,
        1e-300,
    ]
    edge_cases += [
        math.nextafter(0.3, 0),
        math.nextafter(0.35, 0),
        math.nextafter(1, 0),
    ]

    def make_scores(name, size, **overrides):
        return [
            {
                "account_id": account_id,
                "model_name": name,
                "data_split": rng.mostly(rng.choice(["train", "test"]), ["Test"], 0.03),
                "fold": rng.mostly(rng.randrange(5), [None, 9], 0.04),
                "scored_at": rng.mostly(rng.instant(), [None], 0.05),
                "gender": rng.mostly("Male", EDGE_CASE_STRINGS),
                "senior_citizen": rng.choice([0, 1, -3, None]),
                "contract": rng.choice(["One year", "Two year", None]),
                "probability": rng.mostly(rng.random(), edge_cases, 0.5),
                "outcome": rng.mostly(rng.randrange(2), [None, -1], 0.1),
                **overrides,
            }
            for account_id in rng.sample(range(-100, 10**4), size)
        ]

    mixed_scores = make_scores("mixed", 400)
    return [
        *mixed_scores,
        *({**row, "model_name": "Mixed"} for row in mixed_scores),
        *make_scores("constant", 40, probability=0.3),
        *make_scores("all zero", 20, probability=0.0, data_split="test"),
        *make_scores("no churners", 30, outcome=0),
        *make_scores("only churners", 30, outcome=1, data_split="test"),
        *make_scores("single", 1, probability=0.9, outcome=1, data_split="test"),
        *make_scores("unjudged", 5, outcome=None),
    ]


def model_version(name, version, *promotions):
    """Return a registry record for a small linear model that does not use monthly charges."""
    contract_weights = {
        "Month-to-month": 0.9,
        "One year": -0.2,
        "7": 0.4,
        "true": 0.3,
        "?": 0.2,
    }
    category_terms = [
        ("contract", "Month-to-month", *entry) for entry in contract_weights.items()
    ]
    category_terms += [
        ("partner", "unlisted", "Yes", -0.3),
        ("partner", "unlisted", "", 0.1),
    ]
    numeric_terms = [
        ("tenure", 20.0, 30.0, 25.0, -0.7),
        ("total_charges", 900.0, 2000.0, 1500.0, 0.1),
    ]
    return {
        "model_name": name,
        "model_version": version,
        "registered_at": at(2016, 1, 1),
        "feature_columns": ["tenure", "partner", "total_charges", "contract"],
        "intercept": -0.1 * len(version),
        "numeric_terms": [
            dict(zip(("feature", "fill", "center", "spread", "weight"), term))
            for term in numeric_terms
        ],
        "category_terms": [
            dict(zip(("feature", "fill", "category", "weight"), term))
            for term in category_terms
        ],
        "slope": 1.2,
        "shift": -0.4,
        "promotions": [
            {"stage": stage, "promoted_at": at(2016, 2, day)}
            for stage, day in promotions
        ],
    }


def make_model_versions():
    """Return model versions with 9 in production: it ties with 10 on promotion time but is lexicographically greater."""
    return [
        model_version(
            "churn-risk", "9", ("production", 1), ("production", 5), ("champion", 2)
        ),
        model_version("churn-risk", "10", ("production", 5), ("Production", 9)),
        model_version("churn-risk", "010"),
        model_version("churn-risk", "11\n"),
        model_version("Churn-Risk", "1", ("production", 20), ("champion", 1)),
        model_version("long", "9" * 45),
        model_version("long", "1" + "0" * 45),
        model_version("long", "v2", ("champion", 3)),
        model_version("zeros", "0"),
        model_version("zeros", "000"),
        model_version("unnumbered", "٤", ("champion", 3)),
    ]


def make_registry_requests():
    rng = _RandomDataGenerator(7)
    return [
        {
            "request_id": request_id,
            "requested_at": at(2017, 3, 1 + rng.randrange(9)),
            "request_kind": rng.mostly(
                rng.choice(["register", "promote"]), [None, "Register", "delete"], 0.1
            ),
            "model_name": rng.mostly(
                rng.choice(["churn-risk", "new", ".."]),
                [None, "", "a b", "new\n", "é"],
                0.15,
            ),
            "model_version": rng.mostly(
                str(rng.randrange(14)), [None, "", "11\n", "1/2"], 0.1
            ),
            "stage": rng.choice([None, "production", "Production", "staging", ""]),
        }
        for request_id in rng.sample(range(1000), 300)
    ]


def make_score_requests():
    rng = _RandomDataGenerator(8)
    malformed = [
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{payload(SAMPLE_RECORD)}]",
        '{"records": null}',
        '{"records": {}}',
    ]
    malformed += [payload(SAMPLE_RECORD)[:-3], payload(SAMPLE_RECORD).replace('"', "'")]
    malformed += [payload(SAMPLE_RECORD) + suffix for suffix in (" x", "]", ", {}")]
    malformed += [
        payload(SAMPLE_RECORD, value) for value in (7, None, [], "", "{}")
    ] + [payload(SAMPLE_RECORD).replace("rec", "Rec")]
    size_cases = [
        payload(),
        payload(SAMPLE_RECORD, *[{}] * 9_999),
        payload(SAMPLE_RECORD, *[{}] * 10_000),
    ]
    missing_fields = [
        payload({}),
        payload(
            {"Tenure": 1, "partner": None, "contract": "x", "total_charges": "junk"}
        ),
    ]
    numeric_cases = [
        payload(SAMPLE_RECORD, {"tenure": value})
        for value in [
            *EDGE_CASE_NUMERIC_STRINGS,
            True,
            [],
            {"a": 1},
            1e-9,
            10**20,
            -2.5,
        ]
    ]
    numeric_cases += [payload(SAMPLE_RECORD).replace("3", "1e999")]
    text_cases = [
        payload({**SAMPLE_RECORD, "contract": value, "partner": value})
        for value in [*EDGE_CASE_STRINGS, 7, "7", True, ["7"], {}]
    ]
    multi_record = [
        payload(*({name: value} for name, value in SAMPLE_RECORD.items())),
        payload(SAMPLE_RECORD, SAMPLE_RECORD),
    ]
    extra_fields = [
        json.dumps(
            {
                "note": {"records": 1},
                "records": [{**SAMPLE_RECORD, "x": {"tenure": "junk"}}],
            },
            indent=2,
        )
        + "\n"
    ]
    rows = [
        {"request_id": request_id, "received_at": rng.instant(), "payload": body}
        for request_id, body in enumerate(
            [
                *malformed,
                *size_cases,
                *missing_fields,
                *numeric_cases,
                *text_cases,
                *multi_record,
                *extra_fields,
            ]
        )
    ]
    return [*rows, *rng.sample(rows, 30)]


def run_records():
    rng = _RandomDataGenerator(9)
    keys = [
        "model",
        "validation_pr_auc_mean",
        "validation_pr_auc_std",
        "test_roc_auc",
        "test_roc_auc_std",
        "Model",
    ]
    rows = [
        {
            "record_id": record_id,
            "run_id": f"run{rng.randrange(12)}",
            "parent_run_id": rng.choice(["a", "a", "a", "A", "", None]),
            "logged_at": at(2017, 1, 1 + rng.randrange(3)),
            "entry_kind": rng.mostly("metric", ["param", "param", "Metric"], 0.3),
            "entry_key": rng.choice(keys),
            "entry_value": rng.mostly(
                rng.choice(["0.64", "0.6404", "0.0216", "12345.6789"]),
                EDGE_CASE_NUMERIC_STRINGS,
            ),
        }
        for record_id in rng.sample(range(5000), 700)
    ]
    return [*rows, *rows[:50]]

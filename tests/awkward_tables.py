"""Small test tables covering edge cases and data skew. All names, addresses and corrupted texts are synthetic."""

import json
import math
import random
from datetime import date, timedelta

from tests.support import parse_utc

HEADER = "name,email,age,gender,location,registration_date"

VOCABULARY = [
    (1, "given_name", "Ana"),
    (2, "given_name", "Érico"),
    (5, "given_name", "João"),
    (3, "family_name", "Luz"),
    (9, "family_name", "Conceição"),
    (4, "mail_domain", "mail.example"),
    (7, "mail_domain", "post.test"),
]

CITIES = [
    (1, "Santos", "SP"),
    (2, "Santos", "RJ"),
    (3, "São João", "MG"),
    (4, "Sao Joao", "MG"),
    (5, "Olho d'Água", "BA"),
    (6, "Itá", "SC"),
    (7, "Ita-Mirim", "SC"),
    (8, "", "X"),
]

NAMES = [
    "Ana Luz",
    "ANA LUZ",
    "Anna Luz",
    "Ana Lux",
    "An Luz",
    "Aana Luz",
    "Naa Luz",
    "ana-lia DA luz",
    " ana  luz ",
]
NAMES += [
    "érico 🌻",
    "érico 🌻",
    "érico 🌼",
    "érico ",
    "a\tb c",
    'd\'ávila "zé"',
    "A",
    "B",
    "",
    "   ",
    None,
]
NAMES += ["luz " * 300, "luz " * 299 + "lux "]

EMAILS = [
    "",
    "@",
    "a@",
    "@b.test",
    "a@b@c.test",
    "no-at-sign",
    " A@B.Test ",
    "a@b.test",
    "a b@c.test",
]
EMAILS += ["É@c.test\n", None]

CITY_VALUES = [
    "Santos/RJ",
    "Santos",
    "santos / rj",
    "Santos - SP",
    "Santos/ZZ",
    "Santos/SP\n",
    "Santos/SP ",
]
CITY_VALUES += [
    "Rua 1/Santos/SP",
    "Snatos/SP",
    "antos/S",
    "Santooos/RJ",
    "SAO JOAO/MG",
    "São João/MG",
]
CITY_VALUES += [
    "olho d'agua",
    "Ita-Mirim",
    "Ita/SC",
    "It🌻/SC",
    "Itá - SC/SP",
    "/SP",
    "/",
    "",
    None,
]

SALARIES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.0]
SALARIES += [3000.0, 3000.004, 6000.0, 10000.0, 10000.01, 1.005, 9e4]

SIGNUP_TIMES = [
    "2024-02-29",
    "2023-02-29",
    "2024-12-31T23:30:00-03:00",
    "2025-01-01 23:59:59.999999",
    "2025-01-02",
]
SIGNUP_TIMES += [
    "0000-01-01",
    "2024-03-01T01:00:00+0230",
    "2024-03-01T10:00Z",
    "2024-03-01 10:00",
]
SIGNUP_TIMES += [
    " 2024-03-07T10:00:00.5Z ",
    "2024-03-08",
    "2023-03-30",
    "1969-12-31T23:59:59.5",
    "2024-12-20",
]
SIGNUP_TIMES += ["01/03/2024", "2024", "10:00:00", "2024-03-01T25:00:00", "", None]

TEXTS = [
    "Ana",
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "#hash",
    "São 🌻",
]

VALID_CSV_LINES = [
    "Ana,a@b.test,30,F,Santos,2024-06-01",
    '"Luz, ""Ana""",,"007",,"x\\","2024-02-29"',
    '#Bia , b@c.test,81,m,"",2025-03-01',
    "Cid,c@d.test,17,M,Itá\\,2023-01-01",
]
INVALID_CSV_LINES = [
    HEADER,
    "Ana,a@b.test,30,F,Santos",
    "Ana,a@b.test,30,F,Santos,2024-06-01,",
    "Ana,a@b.test,1000,F,Santos,2024-06-01",
    "Ana,a@b.test, 30,F,Santos,2024-06-01",
    "Ana,a@b.test,-3,F,Santos,2024-06-01",
    "Ana,a@b.test,30,F,Santos,2023-02-29",
    "Ana,a@b.test,30,F,Santos,2024-6-1",
    '"Ana,a@b.test,30,F,Santos,2024-06-01',
    'A"na,a@b.test,30,F,Santos,2024-06-01',
    '"A"na,a@b.test,30,F,Santos,2024-06-01',
    " ",
]

INVALID_RESPONSE_BODIES = [
    None,
    "",
    "erro",
    "null",
    '{"id": 1}',
    '[{"id": 1}, 7]',
    "[null]",
    "[[]]",
    '[{"id": 1}',
    '[{"id": 1}] x',
]


def _generate_user(rng):
    """Generate a user whose id, city, salary, email and sign-up time each take a hot value about a third of the time."""

    def sample_skewed(hot_value, *value_pools):
        return hot_value if rng.random() < 0.35 else rng.choice(rng.choice(value_pools))

    return {
        "id": sample_skewed(
            1, range(2, 150), range(2, 150), [None, -(2**63), 2**63 - 1, 0]
        ),
        "nome": rng.choice(NAMES),
        "email": sample_skewed(
            "none@mail.example", EMAILS, [f"u{rng.randrange(200)}@mail.example"]
        ),
        "cidade": sample_skewed("Santos/SP", CITY_VALUES),
        "salario": sample_skewed(
            4000.0, SALARIES, [round(rng.uniform(1000, 12000), 2)]
        ),
        "data_cadastro": sample_skewed("2024-03-01T10:00:00", SIGNUP_TIMES),
    }


def _generate_raw_users(rng):
    fetch_times = [
        parse_utc(text)
        for text in (
            "2024-07-01",
            "2024-09-30T23:59:59.999999",
            "2024-10-01",
            "2024-12-31T23:55:00",
        )
    ]
    delays = [timedelta(seconds=seconds) for seconds in (0, 300, 300.000001, 5_000_000)]
    records = []
    for record_id in rng.sample(range(10_000), 700):
        fetched_at = rng.choice(fetch_times)
        record = {
            "record_id": record_id,
            **_generate_user(rng),
            "fetched_at": fetched_at,
        }
        records.append(record | {"arrived_at": fetched_at + rng.choice(delays)})
    records.append(
        {"record_id": -1, "fetched_at": fetch_times[0], "arrived_at": fetch_times[0]}
    )
    records += rng.choices(records, k=50) + [records[0]] * 100
    rng.shuffle(records)
    return records


def _generate_api_responses(rng):
    schema_drifts = [
        {"id": "u-1"},
        {"id": 2.0},
        {"id": 2**63},
        {"salario": "7,5"},
        {"salario": 3000},
        {"nome": 5},
    ]
    schema_drifts += [
        {"ID": 3},
        {"email": ["a"]},
        {"cidade": {"id": 9}},
        {"ativo": True},
    ]
    schema_drifts += [{"perfil": {"nota": '},{ "]'}}, {}, {}, {}]

    def generate_item():
        user = {
            name: value
            for name, value in _generate_user(rng).items()
            if rng.random() < 0.95
        }
        if not math.isfinite(user.get("salario") or 0):
            del user["salario"]
        return user | rng.choice(schema_drifts)

    bodies = [
        json.dumps(
            [generate_item() for _ in range(size)],
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for size in [150, 0, *rng.choices(range(8), k=60)]
    ]
    bodies += [bodies[5], "[{}]", *INVALID_RESPONSE_BODIES]
    responses = [(200, body) for body in bodies]
    responses += [
        (rng.choice([None, 500, 404]), rng.choice(bodies[1:])) for _ in range(40)
    ]
    rng.shuffle(responses)
    start = parse_utc("2024-12-31T22:00:00")
    return [
        (
            i,
            start
            + timedelta(
                seconds=150 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
            ),
            *response,
        )
        for i, response in enumerate(responses)
    ]


def _generate_landing_files(rng):
    def generate_csv():
        lines = [
            HEADER,
            *rng.choices(
                [*VALID_CSV_LINES * 3, *INVALID_CSV_LINES, ""], k=rng.randrange(30)
            ),
        ]
        line_end = rng.choice(["\n", "\r\n"])
        return line_end.join(lines) + rng.choice(["", line_end])

    files = [(rng.choice([1, 1, 2, 4]), generate_csv()) for _ in range(20)]
    files += [
        files[0],
        (6, ""),
        (7, f"{VALID_CSV_LINES[0]}\n{INVALID_CSV_LINES[1]}"),
        (8, f"\n{VALID_CSV_LINES[0]}"),
    ]
    return [
        (i, date(2025, 1, day), parse_utc("2025-01-09"), csv_text)
        for i, (day, csv_text) in enumerate(files)
    ]


def build_input_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    sizes = [None, 0, -5, 1, 10, 1000, 1001, 2**31 - 1, -(2**31)]
    return {
        "raw_users": _generate_raw_users(rng),
        "api_responses": _generate_api_responses(rng),
        "api_requests": [
            (i, parse_utc("2025-01-15T03:00:00.5"), size)
            for i, size in enumerate(sizes)
        ],
        "daily_batches": [
            (i, date(2025, 5, 1 + i % 3), size) for i, size in enumerate(sizes[:7])
        ],
        "daily_runs": [
            (1, date(2025, 3, 1), 1, parse_utc("2025-03-01T00:05:00")),
            (2, date(2025, 3, 2), 1, None),
            (4, date(2025, 3, 3), 1, parse_utc("2025-03-04T00:00:00")),
            (3, date(2025, 3, 4), 1, parse_utc("2025-03-04T00:00:00")),
            (5, date(2025, 3, 4), 2, parse_utc("2025-03-04T09:00:00")),
            (6, date(2025, 3, 6), 1, parse_utc("2025-03-08T23:59:59")),
        ],
        "daily_users": [
            (
                rng.choice([1, 1, 1, 2, 3, 4, 6, 99]),
                rng.choice(TEXTS),
                rng.choice(
                    ["", "A@b.test", "a@b.test", f"u{rng.randrange(80)}@mail.example"]
                ),
                rng.choice([-1, 17, 18, 29, 30, 80, 81]),
                rng.choice(["M", "M", "F", "m", ""]),
                rng.choice(TEXTS),
                date(2024, 6, 1) + timedelta(days=rng.randrange(200)),
            )
            for _ in range(300)
        ]
        + [(7, "Solo", "solo@mail.example", 40, "F", "Santos", date(2024, 6, 1))],
        "landing_files": _generate_landing_files(rng),
        "vocabulary": VOCABULARY,
        "cities": CITIES,
    }

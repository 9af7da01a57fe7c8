"""Small edge-case tables. All persons, contact details and malformed files here are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import key_of
from tests.expected import TEXT_COLUMNS

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
_PERSON_FIELDS = {
    **dict.fromkeys(TEXT_COLUMNS, TEXT),
    "source_id": ID,
    "entered_at": TIME,
}
SCHEMAS = {
    "people": {"rec_id": ID, **_PERSON_FIELDS},
    "people_feed": {"message_id": ID, "rec_id": ID, **_PERSON_FIELDS, "sent_at": TIME},
    "enrolments": {
        "enrolment_id": ID,
        **dict.fromkeys(TEXT_COLUMNS[:4], TEXT),
        "branch_no": pa.int32(),
        "household_size": pa.int32(),
        "balance": pa.float64(),
        "consent": pa.bool_(),
    },
    "csv_files": {"file_id": ID, "content": TEXT},
    "match_requests": {
        "request_id": ID,
        "file_id": ID,
        "column_selection": TEXT,
        "threshold": pa.int32(),
    },
    "reviewed_pairs": {
        "left_rec_id": ID,
        "right_rec_id": ID,
        "same_person": pa.bool_(),
    },
    "source_systems": {"source_id": ID, "source_name": TEXT},
    "part": {"p_partkey": ID, "p_name": TEXT, "p_brand": TEXT, "p_type": TEXT},
    "lineitem": {"l_partkey": ID, "l_quantity": pa.float64()},
}

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
PLACEHOLDER_IDENTITY = ("Unknown", "Unknown", "1900-01-01")
LONG_NOTE = " ".join(f"remark{i * 7919 % 997}" for i in range(30))

EDGE_CASE_IDENTITIES = [
    (None, None, None),
    ("nan", "nan", "nan"),
    ("", "", ""),
    ("---", "---", "---"),
    ("é", "é", "-"),
    ("Иван", "Петров", ""),
    ("Иван", "Петрова", ""),
    ("Ｚoe", "Adams", "1999-12-01"),
    ("𝐙oe", "Adams", "1999-12-01"),
    ("Zoé", "Adams", "1999-12-01"),
    ("Zoé", "ADAMS ", "1999-12-01"),
    ("Ann Lee", "Straße", None),
    ("Ann", "Lee Straße", "nan"),
    ('Quote "q" \\', "Line\r\nBreak,", "\t1980"),
    ("Long", LONG_NOTE, "1970-01-01"),
    ("Long", LONG_NOTE.replace("9", "8", 2), "1970-01-01"),
]

EDGE_CASE_FILES = [
    None,
    "",
    " \t\r\n\n",
    "\ufeff",
    "given_name,surname,date_of_birth\n",
    "a,b\n1,2,3\n",
    "a,b\n1,2,\n",
    'a,b\n1,"open\n',
    '"open',
    'a\n""\n" "\n \nx"y\n"p"q"r\n"\n\n"\n',
    "a,a,a.1,,a,NA\r1,2,3,4,5,6\r1\r",
    "a,b,c,d,e,f\n1,2.5,x,True,01,\n2,,NA,false,-02 ,7\n3,1e16,null,TRUE,+3,8\n-0,.00001, None ,,04,-inf\n",
    "big,fits,zero\n9223372036854775808,-9223372036854775808,-0\n1,9223372036854775807,\n",
    '\ufeff"surname",given_name,surname\r\n"O""Neil, Jr","two\r\nlines",x\r\n\r\n"NA", a \\,y',
]

SELECTIONS = [
    *(
        "0,1,2",
        "2,0",
        "0,1",
        "1, 1,01,1",
        "0,-1,-0,x,",
        "+1 ,\t0 ,١",
        "4,5,3",
        "1.0,1_0,0 1",
        "",
        None,
    ),
    "1," + "9" * 50 + ",-" + "9" * 50 + "," + "0" * 50,
]


def generate_edge_case_tables(seed=7):
    """Generate all tables for a small, skewed register where one hot key accounts for a third of the rows."""
    rng = random.Random(seed)
    identities = _generate_identities(rng)
    records = [_generate_record(rng, identity) for identity in identities]
    records += rng.sample(records, 15) + [records[-1]] * 30
    ids = rng.sample(range(-20, 2_000), len(records) - 1) + [2**40]
    people = [{"rec_id": rec_id, **record} for rec_id, record in zip(ids, records)]
    contents = EDGE_CASE_FILES + [
        _to_csv_text(rng.choices(records, k=size)) for size in (1, 12, 30, 520)
    ]
    balances = [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        2e23,
        1e16,
        1e-5,
        0.0001,
        7.0,
        123456789.123,
    ]
    sorted_ids = [
        row["rec_id"]
        for row in sorted(people, key=lambda row: (key_of(row), row["rec_id"]))
    ]
    return {
        "people": people,
        "people_feed": _generate_feed(rng, people, identities),
        "enrolments": [
            {
                **_generate_record(
                    rng, _add_typos(rng, rng.choice(identities), rng.randrange(3))
                ),
                "enrolment_id": i,
                "branch_no": rng.randrange(-2, 9),
                "household_size": rng.choice([None, 1, 4]),
                "balance": balances[i % len(balances)],
                "consent": rng.choice([None, True, False]),
            }
            for i in range(90)
        ],
        "csv_files": [
            {"file_id": file_id, "content": text}
            for file_id, text in enumerate(contents)
        ],
        "match_requests": [
            {
                "request_id": i,
                "file_id": [None, 999, *range(len(contents)), *[11] * 12][
                    i % (len(contents) + 14)
                ],
                "column_selection": SELECTIONS[i % len(SELECTIONS)],
                "threshold": rng.choice([None, 90, 80, 100, 0, -5, 2**31 - 1]),
            }
            for i in range(48)
        ],
        "reviewed_pairs": [
            {
                "left_rec_id": sorted_ids[i],
                "right_rec_id": rng.choice(
                    [
                        *(sorted_ids[i - offset] for offset in (0, 1, 1, 1, 2)),
                        2**40,
                        9_999,
                    ]
                ),
                "same_person": rng.choice([True, True, False, False, None]),
            }
            for i in rng.choices(range(len(people)), k=220)
        ],
        "source_systems": [
            {"source_id": source_id, "source_name": "system"}
            for source_id in (1, 2, 3, 8)
        ],
        "part": [
            {
                "p_partkey": part_key,
                **dict(zip(("p_name", "p_brand", "p_type"), identity)),
            }
            for part_key, identity in enumerate(rng.sample(identities, 90))
        ],
        "lineitem": [
            {
                "l_partkey": rng.choice([None, 5, rng.randrange(99)]),
                "l_quantity": rng.choice([None, 1.0, 2.5]),
            }
            for _ in range(200)
        ],
    }


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def _generate_identities(rng):
    identities = []
    for _ in range(30):
        given_name = rng.choice(
            ["Jonathan", "Maria", "Bartholomew", "Wilhelmina", "Al"]
        )
        surname = rng.choice(["Smithers", "Gonzalez", "O'Brien"])
        identity = (
            given_name,
            surname,
            f"19{rng.randrange(70, 73)}-02-1{rng.randrange(3)}",
        )
        for _ in range(rng.choice([1, 1, 2, 4, 9])):
            identities.append(identity)
            identity = _add_typos(rng, identity, rng.randrange(3))
    identities += EDGE_CASE_IDENTITIES * 2
    return identities + [PLACEHOLDER_IDENTITY] * (len(identities) // 3)


def _add_typos(rng, identity, num_typos):
    fields = list(identity)
    for column in rng.choices(range(3), weights=(3, 1, 1), k=num_typos):
        if text := fields[column]:
            pos = rng.randrange(len(text))
            fields[column] = (
                text[:pos] + rng.choice(["", "x", "e", text[pos] * 2]) + text[pos + 1 :]
            )
    return tuple(fields)


def _generate_record(rng, identity):
    household_id = rng.randrange(60)
    entered_at = START_TIME + timedelta(
        minutes=5 * rng.randrange(30), microseconds=rng.randrange(2)
    )
    return {
        **dict(zip(TEXT_COLUMNS, identity)),
        "sex": rng.choice(["F", "M", "u", None]),
        "address": rng.choice([None, f'{household_id} "Mill" Lane,\nFlat \\2']),
        "postcode": rng.choice([None, "NA", f"{household_id:05}"]),
        "phone": rng.choice([None, "", f"+999 {household_id}"]),
        "email": rng.choice([None, None, "", f"{household_id}@mail.example"]),
        "notes": rng.choice([None] * 8 + [" spaced ", LONG_NOTE]),
        "source_id": rng.choice([None, 1, 1, 1, 2, 3, 4]),
        "entered_at": rng.choice([None, entered_at]),
    }


def _generate_feed(rng, people, identities):
    messages = [
        {
            **_generate_record(
                rng,
                rng.choice(
                    [
                        PLACEHOLDER_IDENTITY,
                        _add_typos(rng, rng.choice(identities), rng.randrange(2)),
                    ]
                ),
            ),
            "message_id": message_id,
            "rec_id": rng.choice(
                [2**40, 5_000 + rng.randrange(40), rng.choice(people)["rec_id"]]
            ),
            "sent_at": START_TIME + timedelta(minutes=rng.randrange(300)),
        }
        for message_id in rng.sample(range(1_000), 150)
    ]
    deliveries = messages + rng.choices(messages, k=25)
    return rng.sample(deliveries, len(deliveries))


def _to_csv_text(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            TEXT_COLUMNS[:6],
            *([record[name] for name in TEXT_COLUMNS[:6]] for record in records),
        ]
    )
    return buffer.getvalue()

"""Small, randomly generated edge-case tables: nulls, ties, duplicates, boundary values and skewed keys.

All names, addresses, card numbers, passwords and injection payloads are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
MICROSECOND = timedelta(microseconds=1)

# Local times that do not exist in America/New_York because of daylight saving time.
DST_GAP_2016 = datetime(2016, 3, 13, 2, 30, 0, 120000)
DST_GAP_2026 = datetime(2026, 3, 8, 2, 30)

IDS = [
    None,
    "",
    " ",
    "7",
    " 7 ",
    "007",
    "+7",
    "-7",
    "-0",
    "0",
    "7.0",
    "1e3",
    "\t7",
    "7\n",
    "٧",
    "seven",
    "- 7",
]
IDS += [str(LARGEST), str(LARGEST + 1), str(SMALLEST), "0" * 30 + "7"]
TEXTS = [
    "",
    "NULL",
    "it's",
    "''",
    'say "hi", ok',
    "back\\slash",
    "ends\\",
    "\\'",
    "two\nlines",
    "cr\r\nlf\r",
    " pad ",
]
TEXTS += [
    "#tag",
    "x --'\n y",
    "E'",
    "'); DROP TABLE t; --",
    "😀" * 100,
    "ğ" * 101,
    "a, 5",
    "\ufeffmark",
]
NAMES = [
    None,
    "   ",
    "\t",
    "\tada  vel ",
    "d'orel ka-mi",
    "İPEK IRMAK",
    "ışık şenil",
    "ELİF",
    "a\u00a0b",
    "x" * 151,
]
NAMES += [
    "3d print",
    "Ada Vel",
    "ada vel",
    "a\x0bb\x0cc",
    "e\u0301cole",
    "ПЁТР ильич",
    *TEXTS,
]
EMAILS = [
    None,
    "",
    "@",
    "none",
    "a@b.co",
    "A@B.CO",
    " a@b.co ",
    "a@b.co\n",
    "şa@b.co",
    "İa@b.co\t",
    "a@b.museum",
]
EMAILS += [
    "a b@c.de",
    "adavel@kutuphane.com",
    "p!$#&+%@x-y.z.info",
    "m" * 150 + "@b.co",
]
PHONES = [
    None,
    "",
    "12345",
    "5550000001",
    "0555 000 00 01",
    "+90 (555) 000-0001",
    "15550000001",
    "0000000000",
]
PHONES += [
    "0905550000001",
    "٥٥٥٠٠٠٠٠٠١",
    "9055500001",
    "915550000001",
    "tel 555\n0000002",
]
DATES = [
    None,
    "",
    "2020-02-29",
    "2021-02-29",
    "29.02.2020",
    "2020/12/31",
    "31-12-2020",
    "12/31/2020",
    "31/12/2020",
]
DATES += [
    "2020.01.02",
    "2026.99.99",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "2020-1-2",
    "2020-01/02",
]
DATES += [" 2020-01-02", "2020-01-02\n", "2020-01-02 10:00", "٢٠٢٠-01-02"]
GENDERS = [
    None,
    "",
    "E",
    "Erkek",
    "MALE",
    "k",
    "KADIN",
    "KADİN",
    "Kadın",
    " k",
    "f",
    "other",
    "x" * 11,
]
STATUSES = [None, "", "Aktif", "AKTİF_UYE", "Pasif", "PASİF", "pasif ", "x" * 21]
OUTPUTS = [
    None,
    "",
    "\n",
    "\n\nlate",
    "one\n",
    "one\r\ntwo\r\nthree 42\r\n",
    "can't open 'x1'",
    "a\n\n \t\n",
    "%s %d",
]
OUTPUTS += [
    "😀" * 45 + "\nsecond\nthird",
    "banner\n" * 50 + " disk 7 is 100% full \x0b",
]
INVOICES = [
    None,
    "",
    "1",
    "1 ",
    "2",
    "3",
    "4",
    "5",
    "C1",
    "c1",
    " C1",
    "%",
    "1' OR 'a'='a",
]
INJECTION_PAYLOADS = [
    "1'; --",
    "1' UNION SELECT 2",
    "1') and (2>1",
    "1' /*",
    "d'or",
    "unknown",
]
ROLES = ["app_admin", "app_user", "db_admin", "APP_ADMIN", "data_analyst", ""]
PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE"]
STATEMENTS = [
    None,
    "",
    " ",
    "SELECT 1",
    "SELECT\t 2.50\n",
    "select 1",
    "SELECT 'it''s', t1.c2, $1, 3x",
    "SELECT 'open",
]
STATEMENTS += [
    "SELECT * FROM t WHERE k IN (1, 2)",
    "SELECT * FROM t WHERE k IN (3)",
    "SELECT " + "'a'" * 5000,
]
STATEMENTS += ["DELETE FROM t WHERE t.seen_at < '2020-01-01'", "SELECT é1, -4"]


def generate_edge_case_tables(seed=1):
    draw = random.Random(seed)
    generators = (
        _generate_customer_tables,
        _generate_library_tables,
        _generate_retail_tables,
        _generate_backup_runs,
        _generate_trips,
        _generate_server_tables,
        _generate_stored_backups,
    )
    return {
        name: rows for generate in generators for name, rows in generate(draw).items()
    }


def _sample_from_pools(draw, *pools):
    """Sample a value from a randomly chosen pool. A single-value pool skews the data toward that value."""
    return draw.choice(draw.choice(pools))


def _generate_customer_tables(draw):
    valid_ids = [str(i) for i in range(1, 90)]
    valid_emails = [f"c{i}@b.co" for i in range(60)]
    staging_rows = [
        (
            ingest_seq,
            draw.choice([-1, 2, 10]),
            _sample_from_pools(draw, IDS, valid_ids, ["1000"]),
            draw.choice(NAMES),
            _sample_from_pools(draw, EMAILS, valid_emails),
            _sample_from_pools(draw, PHONES, [f"555{draw.randrange(10**7):07d}"]),
            *map(draw.choice, (DATES, DATES, GENDERS, STATUSES)),
        )
        for ingest_seq in [SMALLEST, LARGEST, *draw.sample(range(-1000, 1000), 600)]
    ]
    master_rows = [
        (
            customer_id,
            draw.choice(["Ada Vel", " ", "Kai Oru"]),
            f"c{customer_id}@b.co" if customer_id % 8 else f"broken {customer_id}",
            draw.choice(["+905550000001", "+900000000000", "+905550000001\n", "555"]),
            draw.choice([date(1900, 1, 1), date(2020, 2, 29)]),
            draw.choice([date(2026, 1, 1), date(2020, 12, 31)]),
            "Erkek",
            "Aktif",
        )
        for customer_id in range(0, 60, 2)
    ]
    return {"customer_staging": staging_rows, "customer_master": master_rows}


def _generate_library_tables(draw):
    keys = [-5, 0, *range(1, 40), 2**40]
    dates = [date(1, 1, 1), date(2026, 4, 30), date(2026, 5, 1), date(9999, 12, 31)]
    boundaries = [
        datetime(2026, 5, 30, 2),
        datetime(2026, 5, 30, 18),
        datetime(2026, 6, 4, 2),
        datetime(2026, 6, 4, 18),
    ]
    boundaries += [datetime(2026, 6, 4, 18, 53, 15, 526386), datetime(2026, 6, 5, 2)]
    timestamps = [
        DST_GAP_2026,
        *[
            boundary + offset * MICROSECOND
            for boundary in boundaries
            for offset in (-1, 0, 1)
        ],
    ]

    def sample_key():
        return _sample_from_pools(draw, keys, keys, [None, 999], [1])

    def make_change(seq, table, operation, changed_at):
        texts = [draw.choice([None, *TEXTS]) for _ in range(4)]
        archived_at = changed_at + timedelta(minutes=draw.choice([-5, 0, 1, 90, 3000]))
        values = [
            sample_key(),
            sample_key(),
            sample_key(),
            *texts,
            draw.choice([None, *dates]),
        ]
        return seq, changed_at, archived_at, table, operation, *values

    tables = ["students", "books", "loans"]
    operations = ["INSERT", "UPDATE", "DELETE"]
    events = [
        (
            draw.choice([*tables * 5, "Books"]),
            draw.choice([*operations * 5, "insert", "TRUNCATE"]),
            draw.choice(timestamps),
        )
        for _ in range(500)
    ]
    events += [
        ("books", "DROP", boundaries[3]),
        ("books", "DROP", boundaries[5]),
        ("students", "DROP", boundaries[4] + MICROSECOND),
    ]
    events += [("other", "DROP", boundaries[0])]
    changes = [
        make_change(seq, *event)
        for seq, event in zip(draw.sample(range(-900, 900), len(events)), events)
    ]
    return {
        "students": [
            (key, draw.choice(TEXTS), draw.choice(["Fener Bilimi", "x"]))
            for key in draw.sample(keys, 25)
        ],
        "books": [
            (key, draw.choice(TEXTS), _sample_from_pools(draw, ["Anonim"], TEXTS))
            for key in draw.sample(keys[:30], 25)
        ],
        "loans": [
            (key, sample_key(), sample_key(), draw.choice(dates))
            for key in range(20, 320)
        ],
        "library_changes": changes + changes[-40:] + changes[:1] * 200,
    }


def _generate_retail_tables(draw):
    prices = [None, *map(Decimal, ["0", "1.005", "-1.005", "2.004", "9999999.999"])]
    timestamps = [
        None,
        datetime(2025, 6, 1),
        datetime(2026, 1, 1) - MICROSECOND,
        datetime(2026, 1, 1),
    ]
    invoice_lines = [
        (
            _sample_from_pools(draw, INVOICES, INVOICES, ["2"]),
            draw.choice([None, "", "a", "A", "a "]),
            draw.choice([None, 0, -1, 2, 2**31 - 1]),
            draw.choice(prices),
            _sample_from_pools(draw, [None, -3, 0, LARGEST], range(1, 90), [7]),
            draw.choice([None, "", "Zeta", "alfa", "Çay"]),
            draw.choice(timestamps),
        )
        for _ in range(500)
    ]
    cards = [None, "", "12", " 0000111122223333", "0000111122223333", "😀😀😀😀😀"]
    passwords = [
        None,
        "",
        "x",
        "Ab1!",
        "Abcdefg1",
        "Şifreğü 1",
        "😀😀😀Aa",
        "nul\x00Inside!",
        "LONG" * 40,
        "ÇÖ٣٣٣٣٣ü",
    ]
    accounts = [
        (i, draw.choice([None, 7]), draw.choice(cards), passwords[i % 10])
        for i in range(30)
    ]
    return {
        "retail_raw": invoice_lines + invoice_lines[:40],
        "retail_accounts": accounts,
    }


def _generate_backup_runs(draw):
    def make_run(run_id):
        offset = timedelta(hours=12 * draw.randrange(46))
        started_at = (
            datetime(2026, 5, 18) + offset + draw.choice([0, 0, 1, -1]) * MICROSECOND
        )
        duration_us = draw.choice([None, 0, 999, 1500, -1500, 86_400_000_000])
        return (
            run_id,
            _sample_from_pools(
                draw, ["busy"], ["", "Busy", "%s"], [f"db{i}" for i in range(40)]
            ),
            draw.choice(["FULL", "FULL", "DIFF", "DIFF", "DIFF", "full", ""]),
            started_at,
            None if duration_us is None else started_at + duration_us * MICROSECOND,
            draw.choice([0, 0, 0, 0, 1, -9, None]),
            draw.choice([None, "", f"/vault/{run_id}"]),
            draw.choice([None, 0, -5, draw.randrange(10**6)]),
            draw.choice(OUTPUTS),
        )

    dst_gap_run = (
        5000,
        "db1",
        "FULL",
        DST_GAP_2026,
        DST_GAP_2026 + MICROSECOND,
        2,
        None,
        None,
        "no such hour",
    )
    return {
        "backup_runs": [
            *map(make_run, draw.sample(range(-500, 1500), 600)),
            dst_gap_run,
        ]
    }


def _generate_trips(draw):
    boundaries = [
        datetime(2016, month, 1) + offset * MICROSECOND
        for month in (1, 2, 3)
        for offset in (-1, 0, 1)
    ]
    trips = [
        (
            draw.randrange(-5, 300),
            _sample_from_pools(
                draw,
                boundaries,
                [None, DST_GAP_2016, datetime(1969, 12, 31, 23, 59, 59, 500000)],
                boundaries[4:5],
            ),
            draw.choice([None, 0, 1, 1, 1, -1]),
            _sample_from_pools(draw, [None, 0, -60, 2**31 - 1], range(5000)),
            draw.choice([None, "", "live", "Live", "held", "😀", "\uffee"]),
        )
        for _ in range(400)
    ]
    return {
        "taxi_trips": [*trips, *trips[:30], (1, datetime(2016, 1, 9), 8, None, "live")]
    }


def _generate_server_tables(draw):
    tables = ["public.invoices", *[f"s.t{i}" for i in range(9)]]
    views = [f"s.v{i}" for i in range(30)]
    indexes = ["s.t_pk", "s.PK_t", "s.upkeep", *[f"s.i{i}" for i in range(12)]]
    sizes = [None, 0, 10239, 10240, -10752, 10485247, 10485248, 2**34, 2**59]

    def make_db_object(name, object_type, parent=None, sources=None):
        choices = {
            "verb": ["GRANT", "GRANT", "GRANT", "REVOKE", "grant", None],
            "role_name": [*ROLES, None],
            "privilege_name": [*PRIVILEGES, "ALL", "ALL", "USAGE", None],
        }
        entries = [
            {field: draw.choice(pool) for field, pool in choices.items()}
            for _ in range(30)
        ]
        grant_history = (
            entries if name in tables[:2] else draw.choice([None, [], [None, *entries]])
        )
        return name, object_type, parent, sources, draw.choice(sizes), grant_history

    # The views form one long dependency cycle, and some of them also depend on tables.
    objects = [
        make_db_object(name, "table", sources=draw.choice([None, [name], views[:1]]))
        for name in tables
    ]
    objects += [
        make_db_object(
            name, "index", draw.choice([None, "s.gone", *tables[:3], views[3]])
        )
        for name in indexes
    ]
    for i, name in enumerate(views):
        objects.append(
            make_db_object(
                name,
                "view",
                None,
                [views[i - 1], _sample_from_pools(draw, [None, name], tables)] * 2,
            )
        )
    objects.append(make_db_object("s.sequence", "TABLE", "s.t1"))
    statements = [
        (
            statement_id,
            draw.choice([DST_GAP_2026, datetime(2026, 6, 1), datetime(2026, 6, 2)]),
            _sample_from_pools(draw, ROLES, ["app_user"]),
            _sample_from_pools(
                draw,
                [None, "", " 7", "07", "+7", "-3", "0", "junk", str(LARGEST)],
                ["7"],
            ),
            _sample_from_pools(
                draw, [*PRIVILEGES, "BEGIN", "select", "ALL"], ["SELECT", "DELETE"]
            ),
            _sample_from_pools(draw, [None, "s.gone", *tables, *views[:3]], tables[:1]),
            draw.choice(STATEMENTS),
            _sample_from_pools(draw, INVOICES, INJECTION_PAYLOADS, ["2"]),
            draw.choice(
                [None, [], [None], [draw.choice(indexes[:9])] * 2, ["s.gone", "s.i1"]]
            ),
            _sample_from_pools(draw, [None, 0, -7], range(10**6)),
            draw.choice([None, 0, 12]),
        )
        for statement_id in draw.sample(range(-100, 2000), 900)
    ]
    objects += [
        make_db_object("public.taxi_trips", "table"),
        make_db_object("unqualified", "view"),
    ]

    def make_search_entry(statement_id, logged_at, role, customer, *_):
        user_input = _sample_from_pools(draw, INVOICES, INJECTION_PAYLOADS) or ""
        prefix = "SELECT 'x' FROM public.invoices WHERE invoice_no = "
        interpolated_queries = [
            f"{prefix}'{user_input}'",
            f"{prefix}'{user_input}",
            f"{prefix}'{user_input.replace("'", "''")}'",
            None,
        ]
        query_and_param = draw.choice(
            [(f"{prefix}$1", user_input), (draw.choice(interpolated_queries), None)]
        )
        return statement_id + 10_000, logged_at, role, customer, *query_and_param

    return {
        "db_objects": objects,
        "statement_log": statements,
        "search_log": [make_search_entry(*row) for row in statements],
    }


def _generate_stored_backups(draw):
    table_names = ["students", "books", "loans"]

    def make_backup(backup_id):
        entries = [
            (
                name,
                draw.choice([None, 0, 0, 0, 1]),
                draw.choice([None, *[Decimal(0)] * 3]),
            )
            for name in table_names
        ]
        backup_type = draw.choice(["FULL", "DIFF"])
        base_id = _sample_from_pools(draw, [None, 999], range(120), range(4))
        finished_at = draw.choice([None, *[DST_GAP_2026] * 5])
        manifest = _sample_from_pools(
            draw, [None, [], [None, *entries[1:]]], [entries], [entries * 2]
        )
        return (
            backup_id,
            _sample_from_pools(draw, "ab", "a"),
            backup_type,
            base_id,
            DST_GAP_2026,
            finished_at,
            manifest,
        )

    def make_backup_row():
        key_fields = (
            _sample_from_pools(draw, range(130), range(4)),
            draw.choice([*table_names, "other"]),
            draw.choice([1, 2, 3, LARGEST]),
        )
        loan_fields = (
            draw.choice([None, 1]),
            draw.choice([None, SMALLEST]),
            draw.choice([None, date(2026, 1, 2)]),
        )
        return (
            *key_fields,
            draw.choice([None, "insert", "update", "delete"]),
            *draw.choices([None, *TEXTS], k=4),
            *loan_fields,
        )

    rows = [make_backup_row() for _ in range(300)]
    return {
        "stored_backups": list(map(make_backup, range(120))),
        "stored_backup_rows": rows + rows[:10],
    }

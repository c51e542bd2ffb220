"""Generate small random tables with many ties, boundary values, nulls, duplicates and hot keys.

All ids, phone numbers and messages are synthetic test data.
"""

from datetime import date, timedelta
from random import Random

from quilate.sources.tables import SCHEMAS
from tests.support import utc, write_table

RULES = [
    (1, "placeholder", "NA", "invalid"),
    (2, "placeholder", "0000000000", "invalid"),
    (3, "placeholder", "SIN TELÉFONO", "invalid"),
    (4, "whitelist", "+576000000200", "allowed"),
    (5, "country", "+57", "CO"),
    (6, "country", "+1809", "DO"),
    (7, "country", "+1", "US"),
    (8, "type", "+573", "mobile"),
    (9, "type", "+5760", "home"),
]

_NBSP = "\N{NO-BREAK SPACE}"
_CUSTOMERS = [f"C{n}" for n in range(24)] + [
    "c1",
    "Ñ",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
_RAW_CUSTOMER_IDS = (
    _CUSTOMERS + ["HOT"] * 14 + [None, "", " \t", f"{_NBSP}C1\n", "C2\N{EM SPACE}"]
)
_DATE_FORMATS = [
    "{0:%Y-%m-%d}",
    "{0.year}-{0.month}-{0.day}",
    "{0.day}/{0.month}/{0.year}",
    "{0:%m/%d/%Y}",
    " {0:%Y/%m/%d}\n",
    "{0:%Y%m%d}",
    "{0:%Y-%m-%d}T23:59:59.5-05:00",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2024",
    "2024",
    "0000-01-01",
    "1999-12-31",
    "9999-12-31",
    "1/2/24",
]
_AMOUNTS = [
    0.0,
    -0.4,
    -7.0,
    299_999.5,
    300_000.0,
    999_999.5,
    2_999_998.5,
    4e6,
    5e6,
    9e9,
]
_EDGE_CASE_AMOUNTS = [float("nan"), float("inf"), 2.0**63, -1e19, None, None, None]
_AMOUNT_TEXTS = [
    "1.234.567",
    " 4,000,000\n",
    "-5",
    "",
    ".",
    "9" * 19,
    "0" * 30 + "7",
    "٣",
    None,
]
_SOURCES = ["CRM", "CRM", "KYC", "crm", ""]
_EDGE_CASE_PHONES = [
    None,
    " ",
    " na ",
    "sin teléfono",
    "0000000000",
    "---",
    "+0123456",
    "3999999999",
]
_SHARED_PHONES = [
    "+576000000200",
    "300 000 0001",
    "(57) 300-0000002",
    "+18095550100",
    "+999555010",
]
_METRIC_VALUES = {
    "valid_rate": [1.0, 0.98, 0.9799, 0.95, 0.9499, 0.0],
    "missing_rate": [0.03, 0.05, 0.0501],
    "duplicates_rate": [0.01, 0.02, 0.3],
    "freshness_hours": [-1.0, 23.9, 24.0, 48.0, 48.1],
    "Valid_Rate": [0.1],
}


def _random_date(rng, start_date, num_days):
    return start_date + timedelta(rng.randrange(num_days))


def _random_date_string(rng):
    if rng.random() < 0.05:
        return rng.choice(_EDGE_CASE_DATES)
    return rng.choice(_DATE_FORMATS).format(_random_date(rng, date(2023, 11, 1), 470))


def _generate_balances(rng):
    base_amounts = {customer: rng.choice(_AMOUNTS) for customer in _RAW_CUSTOMER_IDS}
    for row_no in rng.sample(range(-5, 5000), 1500):
        customer = rng.choice(_RAW_CUSTOMER_IDS)
        amount = rng.choice(
            [base_amounts[customer]] * 6 + [rng.choice(_AMOUNTS + _EDGE_CASE_AMOUNTS)]
        )
        loaded_on = rng.choice(
            [date(2024, 9, 30), date(2024, 10, 1), date(2024, 12, 15), date.max]
        )
        yield row_no, customer, _random_date_string(rng), amount, rng.choice(
            _AMOUNT_TEXTS
        ), loaded_on


def _withdrawals(rng):
    for row_no in range(24):
        customer = rng.choice([*_RAW_CUSTOMER_IDS, "NEVER-SEEN"])
        yield row_no, customer, _random_date_string(rng), _random_date(
            rng, date(2024, 12, 10), 10
        )


def _phones(rng):
    """Generate three clean runs that can pass the quality gate, plus runs with dirty data."""
    records = []
    for run_start in (utc(2023, 12, 15, 8), utc(2024, 6, 15, 8), utc(2024, 6, 16, 0)):
        for index, customer in enumerate([*_CUSTOMERS, "HOT"]):
            phone = f"{rng.choice([310, 601])}{index:05}{rng.randrange(2):02}"
            ingestion_ts = run_start - timedelta(
                hours=rng.choice([1, 8, 9, 24, 24 * 200])
            )
            records.append(
                (
                    customer,
                    phone,
                    "co ",
                    "APP",
                    ingestion_ts,
                    f"{run_start:%Y%m%d_%H%M}",
                )
            )
    for _ in range(500):
        pooled_phone = f"320000{rng.randrange(400):04}"
        phone = rng.choice(
            [pooled_phone, rng.choice(_EDGE_CASE_PHONES), rng.choice(_SHARED_PHONES)]
        )
        ingestion_ts = utc(2024, 6, 15) + timedelta(
            rng.randrange(-2, 2), 0, rng.choice([0, 0, -1])
        )
        run_id = rng.choice(
            ["20240617_0000", "20240617_0001", "20241332_0800", "007", "", "a/b=c"]
        )
        country = rng.choice(["CO", "CO", " us", "DO", "", None])
        customer = rng.choice(_RAW_CUSTOMER_IDS)
        source = rng.choice(_SOURCES)
        records.append((customer, phone, country, source, ingestion_ts, run_id))
    records.append(
        (None, "NA", None, "WEB", utc(1969, 12, 31, 23, 30), "20240101_0000")
    )
    rows = [(record_id, *record) for record_id, record in enumerate(records)]
    return rows + rng.choices(rows, k=40) + [rows[3]] * 200


def _generate_profiles(rng):
    countries = ["CO", " co", "US", "", None]
    return [(customer, rng.choice(countries)) for customer in [*_CUSTOMERS, "HOT"] * 2]


def _generate_gold(rng):
    days = [date(2022, 10, 31), date(2022, 11, 1), date(2023, 2, 28), date(2023, 9, 30)]
    days += [date(2024, 6, 15), date(2024, 12, 15), date(2024, 12, 16), None]
    phones = ["+573000000001", "+573000000002", "+573100000100"]
    phones += ["+573000000001\n", "12-34", "", None]
    rows = [
        (
            rng.choice(_RAW_CUSTOMER_IDS),
            rng.choice([*phones, "1 2 3 4 5 x"]),
            rng.choice(["CO", "co", "", None, "007", "a/b"]),
            rng.choice(["mobile", "mobile", "home", "work", "unknown", "Mobile", None]),
            rng.choice([True, False, None]),
            rng.choice(["valid", "valid", "suspect", "invalid", "valid ", None]),
            rng.choice([*_SOURCES, None]),
            rng.choice(days),
            rng.choice(days + [None] * 6),
            rng.choice([utc(2023, 1, 1), utc(2022, 12, 31, 23, 59), None]),
            rng.choice(["r1", "r2", "", None]),
        )
        for _ in range(200)
    ]
    return rows + rng.choices(rows, k=20)


def _generate_lookups(rng):
    days = [date(2022, 10, 30), date(2022, 10, 31), date(2023, 2, 28), date.max, None]
    return [
        (n, rng.choice([*_RAW_CUSTOMER_IDS, "NEVER-SEEN"]), rng.choice(days))
        for n in range(200)
    ]


def _random_timestamp(rng):
    day_offset = rng.choice([-40, -30, -29, -16, -15, -14, -8, -7, -1, 0, 1])
    return utc(2024, 12, 15) + timedelta(
        day_offset, rng.choice([0, 0, -1, 30, 60, 900])
    )


def _generate_job_runs(rng):
    messages = [
        None,
        "",
        "call +573001234567, +1234567 or +123456",
        "++12345678+87654321 12345678",
    ]
    for n in range(60):
        start_ts = _random_timestamp(rng)
        end_ts = start_ts + timedelta(seconds=rng.choice([-1, 0, 30, 899, 900, 86_400]))
        succeeded = rng.choice([True, True, False, None])
        yield f"r{n}", start_ts, rng.choice(
            [end_ts] * 5 + [None]
        ), succeeded, rng.choice(messages)


def _generate_metrics(rng):
    for _ in range(1200):
        name = rng.choice(["valid_rate", *_METRIC_VALUES])
        value = rng.choice(_METRIC_VALUES[name] + [None, float("nan")])
        layer = rng.choice(["silver", "gold"])
        source = rng.choice([None, None, "CRM", ""])
        run_no = rng.randrange(70)
        run_ts = _random_timestamp(Random(run_no)) + timedelta(seconds=rng.randrange(2))
        yield f"r{run_no}", run_ts, layer, name, value, source, None


def _generate_lineage(rng):
    names = ["phone_trusted", "Phone_Trusted", "", *(f"t{n}" for n in range(25))]
    edges = [(rng.choice([*names, None]), rng.choice(names)) for _ in range(40)]
    edges += [
        ("phone_trusted", "phone_trusted"),
        ("phone_trusted", "t1"),
        ("t1", "phone_trusted"),
    ]
    edges += [("t1", f"leaf{n}") for n in range(30)]
    return [
        (upstream, downstream, None, run_id)
        for upstream, downstream in edges
        for run_id in ("r1", "r2")
    ]


def write_edge_case_tables(output_dir, seed):
    rng = Random(seed)
    tables = {
        "historia": _generate_balances(rng),
        "retiros": _withdrawals(rng),
        "phone_raw": _phones(rng),
        "phone_rules": RULES,
        "customer_master": _generate_profiles(rng),
        "phone_trusted_prior": _generate_gold(rng),
        "phone_lookups": _generate_lookups(rng),
        "job_runs": _generate_job_runs(rng),
        "dq_metrics_history": _generate_metrics(rng),
        "lineage_logs": _generate_lineage(rng),
        "site_files": random_site(rng).items(),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", SCHEMAS[name], rows)


_IMAGE_SOURCES = [
    "a.png",
    "./a.png?v=1&amp;w=2#top",
    "../logo.SVG",
    "/sites/logo.SVG",
    "FILE:///sites/logo.SVG",
    "../../../../sites//x/./a.png",
    "&#97;.png",
    "a%20b.jpg",
    "empty.gif",
    "locked.png",
    "p0.html",
    "img/",
    "#only-a-fragment",
    "//cdn.example.invalid/a.png",
    "HTTPS://cdn.example.invalid/a.png",
    "Data:image/gif;base64,AAAA",
    "a&ntilde;o.ico",
]
_MARKUP_TEMPLATES = [
    '<img src="{}">',
    "<IMG SRC={} WIDTH=80>",
    "<img alt='1 > \"0\"' src='{}'/>",
    '<img\r\n  hidden\r\n  src = " {}\t" alt="">',
    '<img src="first.png" data-src="x.png" SRC="{}" />',
    '<img><img src><img src="">',
    '<!-- <img src="{}"> -->',
    "<SCRIPT Type=module>if (a < b) s = '<IMG src=\"{}\">';</Script>",
    '<style>/* <img src="{}"> */</style>',
    "<input checked value='<img src=\"{}\">'>",
    '<image src="{}"><imgx src="a.png">',
    "<P Class=a>1 < 2 &lt;b&gt; &amp; año</P ><br/>\n",
    '<!DOCTYPE html><?xml version="1.0"?>',
]


def random_site(rng):
    """Generate pages with varied HTML syntax, some deliberately malformed, and their assets."""
    files = {
        "/sites/logo.SVG": b"<svg>" + b"x" * 200 + b"</svg>",
        "/sites/x/a.png": bytes(range(256)),
        "/sites/x/a b.jpg": b"jpeg",
        "/sites/x/año.ico": b"i",
        "/sites/x/empty.gif": b"",
        "/sites/x/locked.png": None,
        "/sites/x/img/unused": b"no ending",
        "/sites/x/locked.html": None,
        "/sites/x/_blank.htm": b"",
        "/sites/x/p1_ok.html": None,
        "/sites/x/p1_ok_3.html": b"",
        "/sites/x/p2_ok_1.html": b"",
        "/sites/dir.html/notes.txt": b"",
        "/sites_old/bom.HTML": b"\xef\xbb\xbf<p>",
        "/archive/surrogate.htm": b"\xed\xa0\x80",
        "/top.html": b'<img src="sites/logo.SVG"><img src="cut.png',
    }
    for n in range(40):
        templates = rng.choices(_MARKUP_TEMPLATES, k=rng.randrange(12))
        html = "".join(
            template.format(rng.choice(_IMAGE_SOURCES)) for template in templates
        )
        files[f"/sites/x/p{n}.html"] = html.encode(rng.choice(["utf-8", "latin-1"]))
    return files

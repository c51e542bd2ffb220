"""Compare query results with hand-computed rows on small input tables.

The tables cover ties, nulls and boundary values in the rules. All IDs and numbers are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from quilate.queries import (
    balances,
    gold,
    monitoring,
    phones,
    quality,
    streaks,
    streams,
)
from quilate.sources.tables import SCHEMAS
from tests.awkward_tables import RULES
from tests.support import to_multiset, utc, write_table

JUL, AUG, SEP, OCT, NOV = (
    date(2024, month + 1, 1) - timedelta(1) for month in range(7, 12)
)
BALANCES = [
    *[
        ("a", JUL, 3e5),
        ("a", AUG, 3e6),
        ("a", SEP, 4_999_999),
        ("a", OCT, 3e6),
        ("a", NOV, 3e6),
    ],
    *[
        ("a", date(2024, 12, 1), 9e6),
        ("b", JUL, 299_999),
        ("b", OCT, 5e6),
        ("b", NOV, 1e6),
    ],
    *[
        ("c", SEP, 5e6),
        ("c", OCT, 5e6),
        ("c", NOV, 5e6),
        ("d", NOV, 1),
        ("g", OCT, 3e6),
    ],
]
WITHDRAWALS = [
    ("b", OCT),
    ("c", "2024-12-01"),
    ("d", "2024-11-01"),
    ("e", JUL),
    ("a", ""),
]

R1 = "20240101_0800"
R2 = "20240201_0800"
R3 = "20240301_0800"
R4 = "untimed"
ONE, TWO, OLD, SHARED = (f"+57300{digit * 7}" for digit in "1209")
FOREIGN_PHONE = "+18095550100"
EVE = utc(2023, 12, 31, 20)
JAN = utc(2024, 1, 1, 7)
FEB5 = utc(2024, 2, 1, 5)
FEB6 = utc(2024, 2, 1, 6)
LEAP = utc(2024, 2, 29, 8)
DEC = utc(2024, 12, 14, 8)
RECORDS = [
    *[(1, "a", "300 111 1111", "co", "CRM", EVE, R1)] * 2,
    (2, "b", TWO, None, "KYC", JAN, R1),
    (12, "a", ONE, "CO", "CRM", LEAP, R3),
    (13, "b", FOREIGN_PHONE, " do ", "KYC", LEAP, R3),
    (3, "a", ONE, "CO", "CRM", FEB6, R2),
    (4, " a", ONE, "US", "KYC", FEB6, R2),
    (5, "b", "NA", None, "CRM", FEB5, R2),
    (6, None, TWO, None, "KYC", FEB5, R2),
    *(
        (7 + n, customer, SHARED, None, "CRM", FEB5, R2)
        for n, customer in enumerate("cdef")
    ),
    (11, "b", " ", None, "KYC", FEB5, R2),
    (14, "b", "12", None, "CRM", DEC, R4),
]

AUG23 = date(2023, 8, 31)
SEP23 = date(2023, 9, 30)
OCT22 = date(2022, 10, 31)
GOLD = [
    *[("a", OLD, "CO", "mobile", True, "valid", "CRM", AUG23, None, EVE, "p1")] * 2,
    ("b", TWO, "", "mobile", None, "valid", "KYC", SEP23, None, EVE, "p2"),
    (
        "b",
        TWO,
        "XX",
        "mobile",
        False,
        "suspect",
        "KYC",
        date(2022, 10, 1),
        OCT22,
        EVE,
        "p1",
    ),
    ("b", "+999", *[None] * 9),
    ("z", None, "zz", "home", True, None, None, SEP23, AUG23, None, None),
]
LOOKUPS = [
    (1, "a", AUG23),
    (2, "a", date(2023, 8, 30)),
    (3, "b", OCT22),
    (4, None, SEP23),
]

NOV15 = utc(2024, 11, 15, 23, 59)
DEC8 = utc(2024, 12, 8, 10)
DEC15 = utc(2024, 12, 15, 6)
METRICS = [
    ("m1", NOV15, "silver", "valid_rate", 0.9499),
    ("m2", utc(2024, 12, 8, 9), "silver", "valid_rate", 0.99),
    ("m2", DEC8, "silver", "valid_rate", 0.95),
    ("m3", DEC15, "silver", "valid_rate", 1.0),
    ("m4", DEC15, "silver", "valid_rate", 0.98),
    ("m4", DEC15, "silver", "valid_rate", None),
    ("m4", DEC15, "silver", "valid_rate", 0.9799, "CRM"),
    ("m4", DEC15, "silver", "Valid_Rate", 0.1),
    ("m4", DEC15, "gold", "freshness_hours", 48.0),
    ("m4", DEC15, "gold", "missing_rate", float("nan")),
]
END10, END11, END13 = (utc(2024, 12, day, 0, 15) for day in (10, 11, 13))
JOB_RUNS = [
    ("j1", utc(2024, 12, 10), END10, True),
    ("j2", END10, utc(2024, 12, 10, 0, 29), False),
    ("j3", utc(2024, 12, 11, 0, 14, 30), END11, True),
    ("j4", utc(2024, 12, 12)),
    ("j5", utc(2024, 12, 13, 0, 20), END13, True),
]
RAW = "phone_raw"
VALID = "phone_valid"
TRUSTED = "phone_trusted"
EDGES = {
    "sound": [
        ("crm", RAW),
        (RAW, VALID),
        (VALID, TRUSTED),
        (TRUSTED, "crm"),
        (TRUSTED, "report"),
    ],
    "bypass": [
        ("crm", RAW),
        (RAW, VALID),
        (VALID, TRUSTED),
        ("crm", "fix"),
        ("fix", TRUSTED),
    ],
    "no source": [(None, TRUSTED), (TRUSTED, TRUSTED), (RAW, VALID)],
    "elsewhere": [(RAW, VALID)],
}
TABLES = {
    "historia": [
        (n, c, str(day), float(amount)) for n, (c, day, amount) in enumerate(BALANCES)
    ],
    "retiros": [
        (n, customer, str(day)) for n, (customer, day) in enumerate(WITHDRAWALS)
    ],
    "phone_raw": RECORDS,
    "phone_rules": RULES,
    "customer_master": [("a", "CO"), ("a", " co "), ("b", "US"), ("b", None)],
    "phone_trusted_prior": GOLD,
    "phone_lookups": LOOKUPS,
    "dq_metrics_history": METRICS,
    "job_runs": JOB_RUNS,
    "lineage_logs": [
        (*edge, None, run) for run, edges in EDGES.items() for edge in edges
    ],
}


def build_metric_rows(
    run_id, run_ts, silver_values, valid_rate_by_source, reasons, gold_values
):
    silver_names = ("valid_rate", "invalid_rate", "duplicates_rate")
    gold_names = ("valid_rate", "missing_rate", "freshness_hours")
    rows = [
        ("silver", name, value, None, None)
        for name, value in zip(silver_names, silver_values)
    ]
    rows += [
        ("silver", "valid_rate", value, source, None)
        for source, value in valid_rate_by_source.items()
    ]
    rows += [
        ("silver", f"top_invalid_reason_{n}", 1.0, None, r)
        for n, r in enumerate(reasons, 1)
    ]
    rows += [
        ("gold", name, value, None, None)
        for name, value in zip(gold_names, gold_values)
    ]
    return [(run_id, run_ts, *row) for row in rows]


INVALID_REASONS = ["missing_customer", "missing_phone", "placeholder"]
SOUND = (1.0, 0.0, 0.0)
CLEAN = {"CRM": 1.0, "KYC": 1.0}
NULL_FIELD = (None,)
EXPECTED = {
    balances.withdrawal_reconciliation: [
        ("b", OCT, 2, NOV, 1_000_000, "some_ignored"),
        ("c", date(2024, 12, 1), 0, None, None, "clean"),
        ("d", date(2024, 11, 1), 1, NOV, 1, "all_ignored"),
        ("e", JUL, 0, None, None, "no_history"),
    ],
    streaks.customer_active_range: [
        ("a", JUL, NOV, 5, "cutoff"),
        ("b", JUL, SEP, 3, "withdrawal"),
        ("c", SEP, NOV, 3, "cutoff"),
        ("g", OCT, NOV, 2, "cutoff"),
    ],
    streaks.level_timeline: [
        ("a", JUL, 300_000, "N1", False),
        ("a", SEP, 4_999_999, "N3", False),
        *(("a", month, 3_000_000, "N3", False) for month in (AUG, OCT, NOV)),
        ("b", JUL, 299_999, "N0", False),
        *(("b", month, None, "N0", True) for month in (AUG, SEP)),
        *(("c", month, 5_000_000, "N4", False) for month in (SEP, OCT, NOV)),
        ("g", OCT, 3_000_000, "N3", False),
        ("g", NOV, None, "N0", True),
    ],
    streaks.all_streaks: [
        ("a", 2, "N3", 4, AUG, NOV, 0, True),
        ("b", 1, "N0", 3, JUL, SEP, 2, False),
        ("c", 1, "N4", 3, SEP, NOV, 0, True),
    ],
    streaks.level_mix_by_month: [
        *[(JUL, "N0", 1, 0, 299_999.0, 0.5), (JUL, "N1", 1, 0, 3e5, 0.5)],
        *[(AUG, "N0", 1, 1, None, 0.5), (AUG, "N3", 1, 0, 3e6, 0.5)],
        *[(SEP, "N0", 1, 1, None, 1 / 3), (SEP, "N3", 1, 0, 4_999_999.0, 1 / 3)],
        (OCT, "N3", 2, 0, 3e6, 2 / 3),
        *[(NOV, "N0", 1, 1, None, 1 / 3), (NOV, "N3", 1, 0, 3e6, 1 / 3)],
        *((month, "N4", 1, 0, 5e6, 1 / 3) for month in (SEP, OCT, NOV)),
    ],
    streaks.level_transitions: [
        *[(JUL, "N0", "N0", 1, 1.0), (JUL, "N1", "N3", 1, 1.0)],
        *[(AUG, "N0", "N0", 1, 1.0), (AUG, "N3", "N3", 1, 1.0)],
        *[
            (SEP, "N0", "withdrawn", 1, 1.0),
            (SEP, "N3", "N3", 1, 1.0),
            (SEP, "N4", "N4", 1, 1.0),
        ],
        *[
            (OCT, "N3", "N3", 1, 0.5),
            (OCT, "N3", "N0", 1, 0.5),
            (OCT, "N4", "N4", 1, 1.0),
        ],
    ],
    streaks.high_debt_contact_list: [
        ("a", 4, "N3", ONE, "valid"),
        ("c", 3, "N4", None, "suspect"),
    ],
    phones.phone_country_type: [
        *(
            (record_id, ONE, "CO", record_id == 4, "mobile")
            for record_id in (1, 3, 4, 12)
        ),
        *((record_id, SHARED, "CO", False, "mobile") for record_id in (7, 8, 9, 10)),
        (2, TWO, "CO", False, "mobile"),
        (13, FOREIGN_PHONE, "DO", False, "unknown"),
    ],
    phones.phone_status: [
        *(
            (record_id, run, "a", ONE, "valid", [])
            for record_id, run in [(1, R1), (3, R2), (12, R3)]
        ),
        *[(2, R1, "b", TWO, "valid", []), (13, R3, "b", FOREIGN_PHONE, "valid", [])],
        (4, R2, "a", ONE, "suspect", ["country_mismatch"]),
        (5, R2, "b", "NA", "invalid", ["placeholder"]),
        (6, R2, None, TWO, "invalid", ["missing_customer"]),
        *(
            (n, R2, customer, SHARED, "suspect", ["shared"])
            for n, customer in enumerate("cdef", 7)
        ),
        (11, R2, "b", None, "invalid", ["missing_phone"]),
        (14, R4, "b", "12", "invalid", ["bad_format"]),
    ],
    phones.phone_trace: [
        ("a", ONE, "CRM", R1, EVE, LEAP, 4, 0, None, R1),
        ("b", TWO, "KYC", R1, JAN, JAN, 1, 0, None, R1),
        ("b", "NA", "CRM", R2, FEB5, FEB5, 1, 1, "placeholder", None),
        ("b", FOREIGN_PHONE, "KYC", R3, LEAP, LEAP, 1, 0, None, R3),
        ("b", "12", "CRM", R4, DEC, DEC, 1, 1, "bad_format", None),
        *(
            (customer, SHARED, "CRM", R2, FEB5, FEB5, 1, 0, None, None)
            for customer in "cdef"
        ),
    ],
    phones.run_phone_changes: [
        (R2, "a", ONE, R1, "status_changed", "valid", "suspect"),
        (R2, "b", TWO, R1, "removed", "valid", None),
        *((R2, customer, SHARED, R1, "added", None, "suspect") for customer in "cdef"),
        (R3, "a", ONE, R2, "status_changed", "suspect", "valid"),
        (R3, "b", FOREIGN_PHONE, R2, "added", None, "valid"),
        *(
            (R3, customer, SHARED, R2, "removed", "suspect", None)
            for customer in "cdef"
        ),
        (R4, "a", ONE, R3, "removed", "valid", None),
        (R4, "b", FOREIGN_PHONE, R3, "removed", "valid", None),
    ],
    phones.customers_without_phone: [
        *[(R2, "a", "only_suspect"), (R2, "b", "only_invalid")],
        *[(R4, "a", "no_record"), (R4, "b", "only_invalid")],
    ],
    phones.profile_country_conflicts: [
        ("b", TWO, False, "valid", "CO", ["US"]),
        ("b", FOREIGN_PHONE, True, "valid", "DO", ["US"]),
    ],
    phones.phone_households: [
        ("a", "a", 1),
        ("b", "b", 1),
        *((c, "c", 4) for c in "cdef"),
    ],
    gold.phone_as_of: [
        (1, "a", AUG23, OLD, AUG23),
        (2, "a", date(2023, 8, 30), None, None),
        (3, "b", OCT22, TWO, date(2022, 10, 1)),
        (4, None, SEP23, None, None),
    ],
    gold.gold_merge: [
        *[
            (
                *GOLD[0][:4],
                False,
                "valid",
                "CRM",
                AUG23,
                date(2024, 2, 28),
                EVE,
                "p1",
                "closed",
            )
        ]
        * 2,
        (
            "a",
            ONE,
            "CO",
            "mobile",
            True,
            "valid",
            "CRM",
            LEAP.date(),
            None,
            LEAP,
            R3,
            "inserted",
        ),
        (
            "b",
            FOREIGN_PHONE,
            "DO",
            "unknown",
            False,
            "valid",
            "KYC",
            LEAP.date(),
            None,
            LEAP,
            R3,
        )
        + ("inserted",),
        *(
            (
                c,
                SHARED,
                "CO",
                "mobile",
                False,
                "suspect",
                "CRM",
                FEB5.date(),
                None,
                FEB5,
                R2,
            )
            + ("inserted",)
            for c in "cdef"
        ),
        *((*row, "kept") for row in GOLD[2:]),
    ],
    gold.gold_monthly_snapshots: [
        (OCT22, "b", TWO, "mobile", "suspect", date(2022, 10, 1)),
        *(
            (day, "a", OLD, "mobile", "valid", AUG23)
            for day in (AUG23, AUG23, SEP23, SEP23)
        ),
        (SEP23, "b", TWO, "mobile", "valid", SEP23),
    ],
    gold.history_interval_audit: [
        ("a", "mobile", 2, 0, 0, 473, 0),
        ("b", "mobile", 2, 0, 0, 0, 333),
        ("b", None, 1, 1, 0, 0, 0),
        ("z", "home", 1, 0, 1, 0, 0),
    ],
    gold.gold_run_kpis: [("p1", 3, 2, 0.6667, 2, 1, 0.5), ("p2", 1, 1, 1.0, 2, 1, 0.5)],
    gold.contract_key_violations: [
        ("duplicate_phone_per_customer", "a", OLD, 2),
        ("primary_phone_per_customer", "a", None, 2),
    ],
    gold.customer_phone_lookup: [
        *[(*GOLD[0], True)] * 2,
        *(
            (customer, *NULL_FIELD * 10, False)
            for customer in ("G0000000001", "NO-SUCH-CUSTOMER")
        ),
    ],
    gold.gold_country_backfill: [
        *((*row[:2], "CO", *row[3:], row[2], "prefix") for row in GOLD[:4]),
        ("b", "+999", "US", *NULL_FIELD * 9, "profile"),
        (*GOLD[5], "zz", "stored"),
    ],
    quality.dq_metrics_calculate: [
        *build_metric_rows(R1, utc(2024, 1, 1, 8), SOUND, CLEAN, [], (1.0, 0.0, 1.0)),
        *build_metric_rows(
            R2,
            utc(2024, 2, 1, 8),
            (0.6667, 0.3333, 0.1667),
            {"CRM": 0.8333, "KYC": 0.3333},
            INVALID_REASONS,
            (0.0, 1.0, 2.0),
        ),
        *build_metric_rows(R3, utc(2024, 3, 1, 8), SOUND, CLEAN, [], (1.0, 0.0, 24.0)),
        *build_metric_rows(
            R4, None, (0.0, 1.0, None), {"CRM": 0.0}, ["bad_format"], (None, 1.0, None)
        ),
    ],
    quality.valid_rate_by_source: [
        *((run, source, 1, *SOUND) for run in (R1, R3) for source in ("CRM", "KYC")),
        *((run, None, 2, *SOUND) for run in (R1, R3)),
        *[(R2, "CRM", 6, 0.8333, 0.1667, 0.0), (R2, "KYC", 3, 0.3333, 0.6667, 0.3333)],
        (R2, None, 9, 0.6667, 0.3333, 0.1111),
        *[(R4, "CRM", 1, 0.0, 1.0, 0.0), (R4, None, 1, 0.0, 1.0, 0.0)],
        *[(None, "CRM", 9, 0.7778, 0.2222, 0.0), (None, "KYC", 5, 0.6, 0.4, 0.2)],
    ],
    quality.duplicate_rates: [
        *((run, 2, 0, 0.0, 2, 0, 0.0) for run in (R1, R3)),
        (R2, 6, 1, 0.1667, 2, 1, 0.5),
        (R4, 0, 0, None, 0, 0, None),
    ],
    quality.run_counters: [
        *[(R1, "bronze", 3, *NULL_FIELD * 7), (R2, "bronze", 9, *NULL_FIELD * 6, 3.0)],
        *[
            (R3, "bronze", 2, *NULL_FIELD * 6, 2 / 9),
            (R4, "bronze", 1, *NULL_FIELD * 6, 0.5),
        ],
        (R1, "silver", 2, 2, 0, None, 0, 0, 0, None),
        (R2, "silver", 9, 6, 3, None, 1, 1, 0, 4.5),
        (R3, "silver", 2, 2, 0, None, 0, 0, 0, 2 / 9),
        (R4, "silver", 1, 0, 1, None, 0, 0, 1, 0.5),
        *[
            (R1, "gold", 2, 2, None, 0, *NULL_FIELD * 4),
            (R2, "gold", 5, 0, None, 5, *NULL_FIELD * 3, 2.5),
        ],
        *[
            (R3, "gold", 2, 2, None, 0, *NULL_FIELD * 3, 0.4),
            (R4, "gold", 0, 0, None, 0, *NULL_FIELD * 3, 0.0),
        ],
    ],
    quality.invalid_reason_share: [
        (R2, "missing_customer", 1, 1, 0.3333, "KYC"),
        (R2, "missing_phone", 2, 1, 0.3333, "KYC"),
        (R2, "placeholder", 3, 1, 0.3333, "CRM"),
        (R4, "bad_format", 1, 1, 1.0, "CRM"),
    ],
    quality.source_freshness: [
        *((source, DEC, 24.0, "ok", False) for source in ("CRM", None)),
        ("KYC", LEAP, 290 * 24.0, "error", False),
    ],
    quality.gold_publication_lag: [
        *[
            (R1, "CRM", 1, 0, 0, 1, 1.0, 12.0, 12.0),
            (R1, "KYC", 1, 0, 1, 1, 1.0, 1.0, 1.0),
        ],
        *[
            (R2, "CRM", 4, 4, 0, 0, 0.0, None, None),
            (R2, "KYC", 1, 0, 0, 0, 0.0, 698.0, 698.0),
        ],
        *((R3, source, 1, 0, 0, 0, 0.0, 24.0, 24.0) for source in ("CRM", "KYC")),
    ],
    monitoring.dq_check_alerts: [
        ("m4", "silver", "CRM", "valid_rate", 0.9799, 0.98, "warning", "chat"),
        ("m4", "gold", None, "freshness_hours", 48.0, 24.0, "warning", "chat"),
        ("m4", "gold", None, "missing_rate", None, 0.05, "error", "chat,email"),
    ],
    monitoring.threshold_verdicts: [
        ("m1", "silver", "valid_rate", None, NOV15, 0.9499, "error", "error"),
        ("m2", "silver", "valid_rate", None, DEC8, 0.95, "warning", "warning"),
        ("m3", "silver", "valid_rate", None, DEC15, 1.0, "ok", "ok"),
        ("m4", "silver", "valid_rate", None, DEC15, 0.98, "ok", "error"),
        ("m4", "silver", "valid_rate", "CRM", DEC15, 0.9799, "warning", "error"),
        ("m4", "gold", "freshness_hours", None, DEC15, 48.0, "warning", "error"),
        ("m4", "gold", "missing_rate", None, DEC15, None, "error", "error"),
    ],
    monitoring.kpi_trend_30d: [
        (DEC8.date(), "silver", "valid_rate", 0.95, 0.95, 0.95, 1),
        (DEC15.date(), "silver", "valid_rate", 0.98, 0.98, 1.0, 2),
        (DEC15.date(), "gold", "freshness_hours", 48.0, 48.0, 48.0, 1),
    ],
    monitoring.daily_traffic_light: [
        (NOV15.date(), "silver", None, "m1", 0.9499, "red"),
        (DEC8.date(), "silver", None, "m2", 0.95, "yellow"),
        (DEC15.date(), "silver", None, "m4", 0.98, "green"),
        (DEC15.date(), "silver", "CRM", "m4", 0.9799, "yellow"),
    ],
    monitoring.valid_rate_vs_week: [
        (NOV15.date(), "silver", None, 0.9499, 0, None, None),
        (DEC8.date(), "silver", None, 0.95, 0, None, None),
        (DEC15.date(), "silver", None, 0.98, 1, 0.95, 0.98 / 0.95),
        (DEC15.date(), "silver", "CRM", 0.9799, 0, None, None),
    ],
    monitoring.monthly_slo: [
        (date(2024, 11, 1), 1, 0.9499, 0.9499, 1, False, 0, None),
        (date(2024, 12, 1), 3, 2.93 / 3, 0.95, 0, False, 1, False),
    ],
    monitoring.run_health: [
        ("j1", "succeeded", 15.0, False, None),
        ("j2", "failed", 14.0, True, None),
        ("j3", "succeeded", 0.5, True, END10),
        ("j4", "unfinished", None, None, END11),
        ("j5", "succeeded", None, None, END13),
    ],
    monitoring.staleness_alerts: [
        ("gold", None, END11, END13, 48.0, "warning", "chat"),
        ("gold", None, END13, None, 55.75, "error", "chat,email"),
        *(
            ("bronze", *ingestion_gap, "error", "chat,email")
            for ingestion_gap in [
                *[("CRM", EVE, FEB5, 753.0), ("CRM", FEB6, LEAP, 674.0)],
                *[("KYC", JAN, FEB5, 742.0), ("KYC", FEB6, LEAP, 674.0)],
                *[("CRM", LEAP, DEC, 6936.0), ("KYC", LEAP, None, 6960.0)],
            ]
        ),
    ],
    monitoring.contract_lineage_check: [
        *[("sound", VALID, 1, "confirmed", True), ("sound", RAW, 2, "confirmed", True)],
        ("sound", "crm", 3, "indirect", True),
        *[
            ("bypass", VALID, 1, "confirmed", False),
            ("bypass", RAW, 2, "confirmed", False),
        ],
        *[
            ("bypass", "fix", 1, "undeclared", False),
            ("bypass", "crm", 2, "undeclared", False),
        ],
        *(("no source", name, None, "missing", False) for name in (RAW, VALID)),
    ],
    streams.stream_quality_windows: [
        *((hour, "CRM", 1, 1, 1.0, "ok") for hour in (EVE, FEB6, LEAP)),
        *((hour, "KYC", 1, 1, 1.0, "ok") for hour in (JAN, FEB6, LEAP)),
        *[(FEB5, "CRM", 5, 4, 0.8, "error"), (FEB5, "KYC", 2, 0, 0.0, "error")],
        (DEC, "CRM", 1, 0, 0.0, "error"),
    ],
    streams.stream_shared_phones: [(SHARED, 4, FEB5)],
    streams.stream_current_phones: [
        ("a", "mobile", ONE, 12, "CRM", LEAP, R3),
        ("b", "mobile", TWO, 2, "KYC", JAN, R1),
        ("b", "unknown", FOREIGN_PHONE, 13, "KYC", LEAP, R3),
        *(
            (customer, "mobile", SHARED, n, "CRM", FEB5, R2)
            for n, customer in enumerate("cdef", 7)
        ),
    ],
}


@pytest.fixture(scope="module")
def running(request, spark, tmp_path_factory):
    """Yield a future per selected query. They run concurrently because none saturates the cores."""
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(data_dir / f"{name}.parquet", SCHEMAS[name], rows)
    selected_queries = [
        t.callspec.params["query"]
        for t in request.session.items
        if t.parent is request.node
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            q: pool.submit(lambda query: to_multiset(query(spark, str(data_dir))), q)
            for q in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(running, query):
    assert running[query].result() == to_multiset(EXPECTED[query])

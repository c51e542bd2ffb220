"""DuckDB reference queries for :mod:`quilate.queries.balances`."""

from quilate.queries.common_sql import trimmed

_TIME_PATTERN = r"([01]\d|2[0-3])(:?[0-5]\d(:?[0-5]\d([.,]\d+)?)?)?"
_TIME_SUFFIX_PATTERN = rf"[T ]{_TIME_PATTERN}(Z|[+-]{_TIME_PATTERN})?"

# Accepted date formats in priority order: (regex, SQL for the date part, strptime format).
_DATE_FORMATS = [
    (r"\d{4}-\d\d?-\d\d?", "typed", "%Y-%m-%d"),
    (r"\d\d?/\d\d?/\d{4}", "typed", "%d/%m/%Y"),
    (r"\d{4}/\d\d?/\d\d?", "typed", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d{4}", "typed", "%m/%d/%Y"),
    (rf"\d{{8}}({_TIME_SUFFIX_PATTERN})?", "left(typed, 8)", "%Y%m%d"),
    (rf"\d{{4}}-\d\d-\d\d{_TIME_SUFFIX_PATTERN}", "left(typed, 10)", "%Y-%m-%d"),
]
_DATE_PARSE_ATTEMPTS = ", ".join(
    f"CASE WHEN regexp_full_match(typed, '{pattern}') THEN try_strptime({date_expr}, '{date_format}')::DATE END"
    for pattern, date_expr, date_format in _DATE_FORMATS
)
_PARSED_DATE = f"list_filter([{_DATE_PARSE_ATTEMPTS}], lambda day: year(day) >= 1)[1]"

BALANCE_ROWS_CLEAN = f"""
WITH parsed AS (
    SELECT row_no, {trimmed("identificacion")} AS id, last_day({_PARSED_DATE}) AS month_end,
        CASE
            WHEN saldo IS NOT NULL THEN TRY_CAST(round_even(saldo, 0) AS BIGINT)
            WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT)
        END AS amount
    FROM (
        SELECT *, {trimmed("corte_mes")} AS typed,
            regexp_replace({trimmed("saldo_text")}, '[,.]', '', 'g') AS digits
        FROM historia
    )
)
SELECT row_no, id AS identificacion, month_end AS corte_mes,
    CASE WHEN amount < 0 THEN 0 ELSE amount END AS saldo,
    coalesce(amount < 0, false) AS was_negative,
    CASE
        WHEN id IS NULL THEN 'missing_id'
        WHEN month_end IS NULL THEN 'bad_date'
        WHEN amount IS NULL THEN 'bad_amount'
    END AS reject_reason
FROM parsed
"""


def build_balances_sql(predicate: str) -> str:
    """Return SQL that builds the balance table from the raw rows matching ``predicate``."""
    return f"""
    SELECT identificacion, corte_mes, saldo
    FROM ({BALANCE_ROWS_CLEAN})
    WHERE reject_reason IS NULL AND row_no IN (SELECT row_no FROM historia WHERE {predicate})
    QUALIFY row_number() OVER (PARTITION BY identificacion, corte_mes ORDER BY row_no DESC) = 1
    """


def build_withdrawals_sql(predicate: str) -> str:
    """Return SQL that builds the withdrawal table from the raw rows matching ``predicate``."""
    return f"""
    SELECT id AS identificacion, {_PARSED_DATE} AS fecha_retiro
    FROM (
        SELECT row_no, {trimmed("identificacion")} AS id, {trimmed("fecha_retiro")} AS typed
        FROM retiros WHERE {predicate}
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
    """


BALANCES_LOAD = build_balances_sql("true")
WITHDRAWALS_LOAD = build_withdrawals_sql("true")

LOAD_STATS = f"""
SELECT 'historia' AS sheet, count(*) AS rows_read,
    count(*) FILTER (reject_reason IS NULL) AS loaded, count(reject_reason) AS skipped,
    count(*) FILTER (reject_reason IS NULL AND was_negative) AS negatives,
    (SELECT count(*) FROM ({BALANCES_LOAD})) AS "stored"
FROM ({BALANCE_ROWS_CLEAN})
UNION ALL
SELECT 'retiros', count(*), count(DISTINCT id), count(*) - count(id), 0, count(DISTINCT id)
FROM (SELECT {trimmed("identificacion")} AS id FROM retiros)
"""

BALANCES_UPSERT = f"""
SELECT identificacion, corte_mes, coalesce(d.saldo, s.saldo) AS saldo, s.saldo AS previous_saldo,
    CASE
        WHEN s.saldo IS NULL THEN 'inserted'
        WHEN d.saldo IS NULL THEN 'kept'
        WHEN d.saldo = s.saldo THEN 'unchanged'
        ELSE 'replaced'
    END AS outcome
FROM ({build_balances_sql("loaded_on < DATE '2024-10-01'")}) s
FULL JOIN ({build_balances_sql("loaded_on >= DATE '2024-10-01'")}) d USING (identificacion, corte_mes)
"""

WITHDRAWAL_RECONCILIATION = f"""
SELECT identificacion, fecha_retiro,
    count(*) FILTER (ignored) AS ignored_months,
    max(corte_mes) FILTER (ignored) AS last_ignored_month,
    arg_max(saldo, corte_mes) FILTER (ignored) AS last_ignored_saldo,
    CASE
        WHEN count(corte_mes) = 0 THEN 'no_history'
        WHEN bool_and(ignored) THEN 'all_ignored'
        WHEN bool_or(ignored) THEN 'some_ignored'
        ELSE 'clean'
    END AS finding
FROM (
    SELECT *, corte_mes >= date_trunc('month', fecha_retiro) AS ignored
    FROM ({WITHDRAWALS_LOAD}) LEFT JOIN ({BALANCES_LOAD}) USING (identificacion)
    WHERE fecha_retiro IS NOT NULL
)
GROUP BY identificacion, fecha_retiro
"""

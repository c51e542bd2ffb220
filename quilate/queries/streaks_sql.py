"""DuckDB SQL equivalents of :mod:`quilate.queries.streaks`, computed over dense timelines."""

from quilate.queries.balances_sql import build_balances_sql, build_withdrawals_sql
from quilate.queries.phones_sql import PRIMARY_PHONES

_AS_OF = "SELECT DATE '2024-12-15'"


def _timelines_sql(dates_sql: str, raw_filter: str = "true") -> str:
    return f"""
    WITH balances AS ({build_balances_sql(raw_filter)}),
    months AS (
        SELECT identificacion, fecha_base, last_day(unnest(generate_series(
            date_trunc('month', first_month), fecha_base, INTERVAL 1 MONTH))) AS corte_mes
        FROM (SELECT identificacion, min(corte_mes) AS first_month FROM balances GROUP BY 1),
            ({dates_sql}) dates (fecha_base)
    )
    SELECT fecha_base, identificacion, corte_mes, saldo,
        CASE
            WHEN saldo >= 5000000 THEN 'N4' WHEN saldo >= 3000000 THEN 'N3'
            WHEN saldo >= 1000000 THEN 'N2' WHEN saldo >= 300000 THEN 'N1' ELSE 'N0'
        END AS nivel,
        saldo IS NULL AS filled
    FROM months
    LEFT JOIN balances USING (identificacion, corte_mes)
    LEFT JOIN ({build_withdrawals_sql(raw_filter)}) USING (identificacion)
    WHERE corte_mes <= fecha_base AND coalesce(corte_mes < fecha_retiro, true)
    """


def _streaks_sql(dates_sql: str, raw_filter: str = "true") -> str:
    return f"""
    SELECT fecha_base, identificacion, nivel, count(*) AS racha, min(corte_mes) AS fecha_inicio,
        max(corte_mes) AS fecha_fin, count(*) FILTER (filled) AS filled_months
    FROM (
        SELECT *, year(corte_mes) * 12 + month(corte_mes) - row_number() OVER (
            PARTITION BY fecha_base, identificacion, nivel ORDER BY corte_mes) AS island
        FROM ({_timelines_sql(dates_sql, raw_filter)})
    )
    GROUP BY fecha_base, identificacion, nivel, island
    """


def _longest_streaks_sql(dates_sql: str, raw_filter: str = "true") -> str:
    return f"""
    SELECT DISTINCT ON (fecha_base, identificacion)
        fecha_base, identificacion, racha, fecha_fin, nivel
    FROM ({_streaks_sql(dates_sql, raw_filter)})
    WHERE racha >= 3
    ORDER BY racha DESC, fecha_fin DESC
    """


LEVEL_TIMELINE = f"SELECT * EXCLUDE (fecha_base) FROM ({_timelines_sql(_AS_OF)})"

LONGEST_STREAKS = f"SELECT * EXCLUDE (fecha_base) FROM ({_longest_streaks_sql(_AS_OF)})"

STREAKS_BACKFILL = _longest_streaks_sql(
    "SELECT last_day(make_date(2024, range, 1)) FROM range(1, 13)"
)

CUSTOMER_ACTIVE_RANGE = f"""
SELECT identificacion, min(corte_mes) AS first_month, max(corte_mes) AS last_month,
    count(*) AS months,
    CASE WHEN max(corte_mes) < DATE '2024-11-30' THEN 'withdrawal' ELSE 'cutoff' END AS ended_by
FROM ({LEVEL_TIMELINE})
GROUP BY identificacion
"""

ALL_STREAKS = f"""
SELECT identificacion,
    row_number() OVER (PARTITION BY identificacion ORDER BY fecha_inicio) AS racha_id,
    nivel, racha, fecha_inicio, fecha_fin, filled_months, fecha_fin = DATE '2024-11-30' AS is_open
FROM ({_streaks_sql(_AS_OF)})
QUALIFY racha >= 3
"""

STREAKS_MONTH_CLOSE = f"""
SELECT identificacion,
    CASE WHEN o.racha IS NULL THEN 'added' WHEN n.racha IS NULL THEN 'removed' ELSE 'updated' END
        AS change,
    o.racha AS old_racha, o.fecha_fin AS old_fecha_fin, o.nivel AS old_nivel,
    n.racha, n.fecha_fin, n.nivel
FROM ({_longest_streaks_sql(_AS_OF, "loaded_on <= DATE '2024-12-15'")}) o
FULL JOIN ({_longest_streaks_sql("SELECT DATE '2025-01-15'")}) n USING (identificacion)
WHERE (o.racha, o.fecha_fin, o.nivel) IS DISTINCT FROM (n.racha, n.fecha_fin, n.nivel)
"""

LEVEL_MIX_BY_MONTH = f"""
SELECT corte_mes, nivel, count(*) AS customers, count(*) FILTER (filled) AS filled_customers,
    avg(saldo) AS mean_saldo, count(*) / sum(count(*)) OVER (PARTITION BY corte_mes) AS share
FROM ({LEVEL_TIMELINE})
GROUP BY corte_mes, nivel
"""

LEVEL_TRANSITIONS = f"""
WITH timeline AS ({LEVEL_TIMELINE})
SELECT a.corte_mes, a.nivel AS from_nivel, coalesce(b.nivel, 'withdrawn') AS to_nivel,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY a.corte_mes, a.nivel) AS share
FROM timeline a
LEFT JOIN timeline b
    ON b.identificacion = a.identificacion AND b.corte_mes = last_day(a.corte_mes + 1)
WHERE a.corte_mes < DATE '2024-11-30'
GROUP BY a.corte_mes, a.nivel, b.nivel
"""

HIGH_DEBT_CONTACT_LIST = f"""
SELECT identificacion, racha, nivel, CASE WHEN status = 'valid' THEN phone_e164 END AS phone_e164,
    coalesce(status, 'missing') AS phone_status
FROM ({ALL_STREAKS}) LEFT JOIN ({PRIMARY_PHONES}) ON customer_id = identificacion
WHERE is_open AND nivel IN ('N3', 'N4')
"""

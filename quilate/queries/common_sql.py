"""SQL expressions shared by the DuckDB reference queries."""

SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def trimmed(expr: str) -> str:
    """Return SQL that trims Unicode whitespace and converts blank strings to NULL."""
    return f"nullif(regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g'), '')"


def utc_day(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date, regardless of the session time zone."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def rounded_rate(numerator: str, denominator: str) -> str:
    """Return SQL for an integer ratio rounded half up to four decimals using exact arithmetic."""
    scaled_numerator = f"abs(CAST({numerator} AS HUGEINT)) * 20000 + ({denominator})"
    return f"CAST(sign({numerator}) * (({scaled_numerator}) // nullif(2 * ({denominator}), 0)) AS DOUBLE) / 10000"


def severity_level_sql(metric: str, value: str) -> str:
    """Return SQL for a KPI's severity under the default thresholds: 0 ok, 1 warning, 2 error."""
    return f"""CASE
        WHEN {value} IS NULL THEN 2
        WHEN {metric} = 'valid_rate' THEN ({value} < 0.98)::INT + ({value} < 0.95)::INT
        WHEN {metric} = 'missing_rate' THEN ({value} > 0.03)::INT + ({value} > 0.05)::INT
        WHEN {metric} = 'duplicates_rate' THEN ({value} > 0.01)::INT + ({value} > 0.02)::INT
        WHEN {metric} = 'freshness_hours' THEN ({value} > 24)::INT + ({value} > 48)::INT
    END"""


def state_name_sql(level: str) -> str:
    """Return SQL that maps a level from :func:`severity_level_sql` to its name."""
    return f"['ok', 'warning', 'error'][1 + {level}]"

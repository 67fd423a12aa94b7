"""The results of :mod:`riskgauge.plans.bars`, stated in DuckDB SQL."""

from riskgauge.columns import OHLCV_COLUMNS

_CSV_HEADERS = dict(zip(OHLCV_COLUMNS, ("Open", "High", "Low", "Close", "Volume")))


def _format_value_columns(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(c=c, header=_CSV_HEADERS[c]) for c in OHLCV_COLUMNS
    )


def parse_date_prefix(expr: str) -> str:
    """Return SQL that parses a string's leading ISO date, yielding null if missing or invalid."""
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND NOT starts_with({expr}, '0000') THEN try_cast(left({expr}, 10) AS DATE) END"""


def _filled(bars_query: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * REPLACE ({_format_value_columns("last_value({c} IGNORE NULLS) OVER so_far AS {c}")})
        FROM ({bars_query})
        WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date))
    WHERE {_format_value_columns("{c} IS NOT NULL", " AND ")}"""


_FINITE_VALUES = _format_value_columns("CASE WHEN isfinite({c}) THEN {c} END AS {c}")
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

_PARSED_FILES = r"""
SELECT symbol, string_split_regex(csv_text, '\r?\n') AS lines,
       string_split(lines[1], ',')[2:] AS names,
       list_filter(['Open', 'High', 'Low', 'Close', 'Volume'],
                   lambda n: NOT list_contains(names, n)) AS missing
FROM bar_files"""

BARS_CSV_SCAN = f"""
WITH lines AS (
    SELECT symbol, names, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM ({_PARSED_FILES}) WHERE len(missing) = 0),
texts AS (
    SELECT symbol, line_no, {parse_date_prefix("line")} AS trade_date, string_split(line, ',') AS fields,
           {_format_value_columns("trim(fields[list_position(names, '{header}') + 1], ' ') AS {c}")}
    FROM lines WHERE line_no > 1),
numbers AS (
    SELECT symbol, line_no, trade_date,
        {_format_value_columns("if(regexp_full_match({c}, pattern), try_cast({c} AS DOUBLE), NULL) AS {c}")}
    FROM (SELECT *, '{_DECIMAL_PATTERN}' AS pattern FROM texts) WHERE trade_date IS NOT NULL)
SELECT symbol, line_no, trade_date, {_FINITE_VALUES} FROM numbers"""

BAR_FILE_AUDIT = f"""
WITH bars AS (
    SELECT symbol, count(*) AS n, count(DISTINCT trade_date) AS dates,
           5 * count(*) - {_format_value_columns("count({c})", " - ")} AS gaps,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM ({BARS_CSV_SCAN}) GROUP BY symbol)
SELECT symbol, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(n, 0) AS bar_lines,
       len(list_filter(lines[2:], lambda l: l <> '')) - coalesce(n, 0) AS skipped_lines,
       coalesce(gaps, 0) AS null_values, coalesce(n - dates, 0) AS repeated_dates,
       first_date, last_date
FROM ({_PARSED_FILES}) LEFT JOIN bars USING (symbol)"""

CURRENT_BARS = f"""
SELECT symbol, trade_date, {_FINITE_VALUES}
FROM daily_bars WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, bar_id DESC) = 1
"""

BARS_HISTORY = f"""
SELECT * FROM ({CURRENT_BARS})
WHERE trade_date >= DATE '2016-01-01' AND trade_date < DATE '2026-01-01'"""

BARS_CLEAN = _filled(CURRENT_BARS)

BARS_MATERIALIZE = _filled(
    f"""
WITH filed AS ({BARS_CSV_SCAN})
SELECT * EXCLUDE (line_no), 'stored' AS origin FROM filed
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_no DESC) = 1
UNION ALL
SELECT *, 'loaded' FROM ({BARS_HISTORY}) WHERE symbol NOT IN (SELECT symbol FROM filed)"""
)

BAR_QUALITY_AUDIT = f"""
WITH landed AS (
    SELECT symbol, count(*) AS n, count(DISTINCT bar_id) AS ids,
           count(DISTINCT trade_date) AS dates,
           count(DISTINCT bar_id) FILTER (trade_date IS NULL) AS undated
    FROM daily_bars GROUP BY symbol),
clean AS (
    SELECT symbol, count(*) AS kept, 5 * count(*) - {_format_value_columns("count({c})", " - ")} AS filled
    FROM ({CURRENT_BARS}) SEMI JOIN ({BARS_CLEAN}) USING (symbol, trade_date) GROUP BY symbol)
SELECT symbol, n AS landed_rows, n - ids AS repeated_rows, undated AS undated_rows,
       ids - undated - dates AS superseded_rows, dates - coalesce(kept, 0) AS dropped_rows,
       coalesce(kept, 0) AS clean_rows, coalesce(filled, 0) AS filled_values
FROM landed LEFT JOIN clean USING (symbol)"""

BAR_COLUMN_PROFILE = f"""
SELECT symbol, column_name, count(*) AS row_count, count(v) AS present_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT symbol, {_FINITE_VALUES} FROM daily_bars)
UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_format_value_columns("{c}")}))
GROUP BY ALL"""

"""DuckDB SQL for the data quality reports."""

from foldwise.plans.data_quality import CANDIDATE_KEYS, INPUT_TABLES
from foldwise.sources.tables import INT, NUMBER, SCHEMAS, TEXT

KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}.{key}' AS candidate, if({key} IS NULL, 'missing', 'repeated') AS problem,
           coalesce({key}::VARCHAR, '') AS key_value, count(*) AS n_rows
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """ for table, key in CANDIDATE_KEYS.items())

MISSING_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS variable, count(*) AS n_rows,
           count(*) - count({field.name})
               FILTER ({f"isfinite({field.name})" if field.dataType == NUMBER else "true"}) AS n_miss,
           100 * n_miss / nullif(n_rows, 0) AS pct_miss
    FROM {table}
    """ for table in INPUT_TABLES for field in SCHEMAS[table])

NUMERIC_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS variable, count(*) - count(x) AS n_missing,
           count(x) / nullif(count(*), 0) AS complete_rate, avg(x) AS mean, stddev_samp(x) AS sd,
           min(x) AS p0, quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS p100
    FROM (SELECT if(isfinite({field.name}::DOUBLE), {field.name}::DOUBLE, NULL) AS x FROM {table})
    """
    for table in ("governance", "wages")
    for field in SCHEMAS[table]
    if field.dataType in (INT, NUMBER)
)

TEXT_SUMMARIES = " UNION ALL ".join(rf"""
    SELECT '{table}' AS table_name, '{field.name}' AS variable, count(*) - count(x) AS n_missing,
           count(DISTINCT x) AS n_unique, min(length(x))::INT AS min_length,
           max(length(x))::INT AS max_length, count(*) FILTER (x = '') AS n_empty,
           count(*) FILTER (regexp_full_match(x, '[ \t\r\n]+')) AS n_blank,
           first(x ORDER BY copies DESC, x) AS top_value, nullif(max(copies), 0) AS top_count
    FROM (SELECT {field.name} AS x, count({field.name}) OVER (PARTITION BY {field.name}) AS copies
          FROM {table})
    """ for table in INPUT_TABLES for field in SCHEMAS[table] if field.dataType == TEXT)

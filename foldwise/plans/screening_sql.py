"""DuckDB SQL for the screening reports."""

from foldwise.plans.samples import HAPPINESS_MEASURES
from foldwise.plans.samples_sql import CONTINENT_LABEL, HAPPINESS_ROWS

_COMPLETE_ROWS = f"{HAPPINESS_ROWS} AND iso3 IS NOT NULL AND continent BETWEEN 1 AND 5"

CONTINENT_SHARES = f"""
SELECT label AS continent, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT {CONTINENT_LABEL} AS label FROM ({_COMPLETE_ROWS})) GROUP BY label
"""

HAPPINESS_HISTOGRAM = f"""
WITH complete AS ({_COMPLETE_ROWS}),
scale AS (
    SELECT count(*) AS total, min(happiness) AS low,
           coalesce(nullif((max(happiness) - min(happiness)) / 29, 0), 0.1) AS width
    FROM complete HAVING total > 0
),
bins AS (
    SELECT *, low + (bin - 1.5) * width AS x_low, low + (bin - 0.5) * width AS x_high
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM scale)
)
SELECT bin, x_low, x_high, count(happiness) AS n, count(happiness) / (total * width) AS density
FROM bins LEFT JOIN complete ON happiness > x_low + 1e-8 * width AND happiness <= x_high + 1e-8 * width
GROUP BY bin, x_low, x_high, total, width
"""

BOX_PLOTS = f"""
WITH long AS (
    SELECT variable, value FROM ({_COMPLETE_ROWS}) UNPIVOT (value FOR variable IN ({", ".join(HAPPINESS_MEASURES)}))
),
boxes AS (
    SELECT variable, quantile_cont(value, 0.25) AS q1, median(value) AS q2, quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY variable
),
marked AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 AS low, value > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM long JOIN boxes USING (variable)
)
SELECT variable, count(*) AS n, min(value) FILTER (NOT low) AS whisker_low, q1, q2, q3,
       max(value) FILTER (NOT high) AS whisker_high, count(*) FILTER (low) AS n_low,
       count(*) FILTER (high) AS n_high
FROM marked GROUP BY variable, q1, q2, q3
"""

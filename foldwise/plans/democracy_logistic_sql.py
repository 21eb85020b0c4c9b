"""DuckDB SQL for preprocessing the governance indicators."""

from foldwise.plans.samples import GOVERNANCE_INDICATORS
from foldwise.plans.samples_sql import DEMOCRACY_ROWS, split

LABELLED_ROWS = f"SELECT * FROM ({DEMOCRACY_ROWS}) WHERE democracy IS NOT NULL"

_UNPIVOTED_INDICATORS = f"""
SELECT * FROM ({DEMOCRACY_ROWS})
UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(GOVERNANCE_INDICATORS)}))
"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"""({name} - avg({name}) FILTER (is_train) OVER ())
        / nullif(stddev_samp({name}) FILTER (is_train) OVER (), 0) AS {name}"""
    for name in GOVERNANCE_INDICATORS
)

STANDARDIZED_ROWS = f"""
SELECT area_id, is_train, {_STANDARDIZED_COLUMNS} FROM ({split(LABELLED_ROWS, "area_id", 0.75, 10, within="democracy")})
"""

REDUNDANT_INDICATORS = f"""
WITH cells AS ({_UNPIVOTED_INDICATORS}),
pairs AS (
    SELECT a.variable, b.variable AS other, nullif(abs(corr(a.value, b.value)), 'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b ON a.area_id = b.area_id AND a.variable <> b.variable GROUP BY ALL
),
figures AS (
    SELECT variable, avg(r) AS mean_abs_r, max(r) AS max_abs_r,
           (round(avg(r), 13), list_position({list(GOVERNANCE_INDICATORS)}, variable)) AS redundancy
    FROM pairs GROUP BY variable
)
SELECT mine.variable, mine.mean_abs_r, mine.max_abs_r,
       count(*) FILTER (r > 0.9 AND mine.redundancy > theirs.redundancy) > 0 AS dropped
FROM pairs JOIN figures mine USING (variable) JOIN figures theirs ON other = theirs.variable
GROUP BY ALL
"""

AUC_BY_INDICATOR = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY variable ORDER BY value NULLS LAST)
              + (count(*) OVER (PARTITION BY variable, value) - 1) / 2 AS midrank
    FROM ({_UNPIVOTED_INDICATORS}) WHERE democracy IS NOT NULL
)
SELECT variable, count(value) FILTER (democracy = 'Democracy') AS n_democracy,
       count(value) FILTER (democracy = 'Other') AS n_other,
       (sum(midrank) FILTER (democracy = 'Democracy' AND value IS NOT NULL)
        - n_democracy * (n_democracy + 1) / 2) / nullif(n_democracy * n_other, 0) AS roc_auc
FROM ranked GROUP BY variable
"""

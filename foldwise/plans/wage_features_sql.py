"""DuckDB SQL for the fitted wage feature transformers."""

from foldwise.plans.samples_sql import WAGE_SPLIT

EDUCATION_INDICATORS = """
WITH levels AS (SELECT DISTINCT education AS level FROM wages WHERE education IS NOT NULL)
SELECT message_id, 'education_' || level AS term,
       if(education IN (FROM levels), (education = level)::INT, NULL) AS value
FROM (SELECT DISTINCT message_id, education FROM wage_feed), levels
WHERE level > (SELECT min(level) FROM levels)
"""

_KNOTS = " UNION ALL ".join(
    f"SELECT 'spline', '{name}', 'knot_{i}', quantile_cont({name}, {i / dof}) FROM scaled"
    for name, dof in (("age", 5), ("year", 1))
    for i in range(dof + 1)
)

FITTED_PARAMETERS = f"""
WITH train AS (SELECT * FROM ({WAGE_SPLIT}) WHERE is_train),
scaled AS (
    SELECT (age - avg(age) OVER ()) / nullif(stddev_samp(age) OVER (), 0) AS age,
           (year - avg(year) OVER ()) / nullif(stddev_samp(year) OVER (), 0) AS year
    FROM train
)
SELECT 'normalize' AS step, 'age' AS variable, 'mean' AS item, avg(age) AS value FROM train
UNION ALL SELECT 'normalize', 'age', 'sd', stddev_samp(age) FROM train
UNION ALL SELECT 'normalize', 'year', 'mean', avg(year) FROM train
UNION ALL SELECT 'normalize', 'year', 'sd', stddev_samp(year) FROM train
UNION ALL SELECT 'dummy', 'education', education, row_number() OVER (ORDER BY education)
          FROM train GROUP BY education
UNION ALL {_KNOTS}
"""

"""DuckDB SQL for the wage tables."""

from foldwise.plans.samples_sql import USABLE_WAGES

PUBLISHED_RECORDS = USABLE_WAGES

FIRST_RECORDS = """
SELECT row_number() OVER (ORDER BY record_id)::INT AS row_no, record_id, year, age, education,
       if(isnan(wage), NULL, wage) AS wage
FROM (SELECT DISTINCT * FROM wages) QUALIFY row_no <= 6
"""

TITLES_BY_MEDIAN_WAGE = """
SELECT *, row_number() OVER (ORDER BY round(median_wage, 8), job_title) AS level_no
FROM (SELECT job_title, count(*) AS n, median(wage) AS median_wage
      FROM (SELECT DISTINCT * FROM wages WHERE job_title IS NOT NULL AND isfinite(wage)) GROUP BY job_title)
"""

TOP_WAGES_BY_AREA = """
SELECT record_id, area_id, wage, rank() OVER (PARTITION BY area_id ORDER BY abs(wage) DESC)::INT AS wage_rank
FROM (SELECT DISTINCT * FROM wages WHERE isfinite(wage)) QUALIFY wage_rank <= 5
"""

PREDICTION_GRID = """
SELECT age, year, education, count(DISTINCT record_id) AS n_records
FROM (SELECT * FROM (SELECT DISTINCT age FROM wages WHERE age IS NOT NULL),
                    (SELECT DISTINCT year FROM wages WHERE year IS NOT NULL),
                    (SELECT DISTINCT education FROM wages WHERE education IS NOT NULL))
LEFT JOIN wages USING (age, year, education)
GROUP BY age, year, education
"""

WAGE_OUTLIERS = """
SELECT * FROM (
    SELECT record_id, area_id, wage, quantile_cont(wage, 0.25) OVER area AS q1,
           quantile_cont(wage, 0.75) OVER area AS q3,
           CASE WHEN wage < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                WHEN wage > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM (SELECT DISTINCT * FROM wages WHERE area_id IS NOT NULL AND isfinite(wage))
    WINDOW area AS (PARTITION BY area_id)
) WHERE side IS NOT NULL
"""

AREA_REGRESSIONS = """
WITH areas AS (
    SELECT area_id, count(*) AS n, avg(age) AS a, avg(year) AS y, avg(wage) AS w,
           var_pop(age) AS aa, var_pop(year) AS yy, if(max(wage) > min(wage), var_pop(wage), 0) AS ww,
           covar_pop(age, year) AS ay, covar_pop(age, wage) AS aw, covar_pop(year, wage) AS yw
    FROM (SELECT DISTINCT * FROM wages
          WHERE area_id IS NOT NULL AND age IS NOT NULL AND year IS NOT NULL AND isfinite(wage))
    GROUP BY area_id
),
solved AS (
    SELECT *, if(n >= 10 AND aa * yy - ay * ay > 1e-11 * aa * yy, aa * yy - ay * ay, NULL) AS determinant,
           (yy * aw - ay * yw) / determinant AS age_slope, (aa * yw - ay * aw) / determinant AS year_slope,
           abs(ww - age_slope * aw - year_slope * yw) AS residual
    FROM areas
)
SELECT area_id, n, w - age_slope * a - year_slope * y AS intercept, age_slope, year_slope,
       1 - residual / nullif(ww, 0) AS r_squared, sqrt(residual * n / (n - 3)) AS sigma
FROM solved
"""

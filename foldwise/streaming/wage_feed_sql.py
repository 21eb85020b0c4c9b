"""DuckDB reference SQL for the expected streaming results after the entire feed is processed."""

DAILY_PROFILE = """
WITH messages AS (
    SELECT coalesce(sent_at, received_at)::DATE AS sent_date, age::DOUBLE AS age,
           if(isfinite(wage), wage, NULL) AS wage
    FROM (SELECT DISTINCT * FROM wage_feed)
)
SELECT sent_date, variable, count(*) AS n, count(*) - count(value) AS n_miss, 100 * n_miss / n AS pct_miss,
       avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value, max(value) AS max_value
FROM messages UNPIVOT INCLUDE NULLS (value FOR variable IN (age, wage))
GROUP BY sent_date, variable
"""

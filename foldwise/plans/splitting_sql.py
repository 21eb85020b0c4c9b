"""DuckDB SQL for the splits and resampling plans."""

from foldwise.plans.samples_sql import (
    HAPPINESS_ROWS,
    WAGE_SPLIT,
    quartile_split,
    seeded_rank,
    split,
)

RANDOM_SPLIT = split("SELECT DISTINCT record_id FROM wages", "record_id", 0.6, 1560)

WAGE_QUARTILE_SPLIT = f"SELECT record_id, stratum, is_train FROM ({WAGE_SPLIT})"

_POOLED_REGIMES = """
SELECT area_id, regime, 10 * count(*) OVER (PARTITION BY regime) < count(*) OVER () AS pooled
FROM governance WHERE regime IS NOT NULL
"""

REGIME_SPLIT = split(
    _POOLED_REGIMES, "area_id", 0.75, 1561, within="if(pooled, NULL, regime)"
)

STABLE_SPLIT = """
SELECT record_id, md5('1671:0:' || record_id) < 'c' AS is_train
FROM (SELECT record_id FROM wages UNION SELECT record_id FROM wage_feed)
"""

REPEATED_FOLDS = f"""
SELECT rep, record_id, (({seeded_rank("record_id", 20, "rep", "rep")} - 1) % 10 + 1)::INT AS fold
FROM (SELECT DISTINCT record_id, unnest([1, 2, 3]) AS rep FROM wages)
"""

SUBSET_SUMMARIES = f"""
WITH outer_split AS ({WAGE_SPLIT}),
inner_split AS (
    {split("SELECT record_id, wage FROM outer_split WHERE is_train", "record_id", 0.75, 1671, rep="1")}
)
SELECT subset, count(*) AS n, avg(wage) AS mean_wage, stddev_samp(wage) AS sd_wage
FROM (SELECT if(is_train, 'fit', 'validation') AS subset, wage FROM inner_split
      UNION ALL SELECT 'test', wage FROM outer_split WHERE NOT is_train)
GROUP BY subset
"""

HOLDOUT_SUMMARIES = f"""
WITH train AS (
    SELECT * FROM ({quartile_split(HAPPINESS_ROWS, "area_id", "happiness", 0.8, 10)}) WHERE is_train
),
ranked AS (
    SELECT rep, happiness, {seeded_rank("area_id", 1923, "rep", "rep")} AS rank,
           count(*) OVER (PARTITION BY rep) AS n
    FROM (SELECT *, unnest(range(1, 21))::INT AS rep FROM train)
),
held_out AS (
    SELECT 'validation' AS scheme, 1::BIGINT AS fold, * FROM ranked WHERE rep = 1 AND rank > floor(0.75 * n)
    UNION ALL SELECT 'monte_carlo', 1, * FROM ranked WHERE rank > floor(0.9 * n)
    UNION ALL SELECT 'vfold', (rank - 1) % 10 + 1, * FROM ranked WHERE rep = 1
    UNION ALL SELECT 'repeated_vfold', (rank - 1) % 10 + 1, * FROM ranked WHERE rep <= 5
    UNION ALL SELECT 'leave_one_out', rank, * FROM ranked WHERE rep = 1
),
planned AS (
    SELECT scheme, rep, unnest(range(1, folds + 1)) AS fold
    FROM (SELECT *, unnest(range(1, reps + 1))::INT AS rep
          FROM (VALUES ('validation', 1, 1), ('monte_carlo', 20, 1), ('vfold', 1, 10),
                       ('repeated_vfold', 5, 10)) plans(scheme, reps, folds))
)
SELECT scheme, rep, fold, (SELECT count(*) FROM train) - count(happiness) AS n_fit,
       count(happiness) AS n_holdout, avg(happiness) AS holdout_mean
FROM (FROM held_out UNION ALL BY NAME FROM planned) GROUP BY scheme, rep, fold
"""

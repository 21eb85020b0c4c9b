"""DuckDB SQL for the shared datasets and splits, used as building blocks for the other queries."""

from foldwise.plans.samples import CONTINENTS, GOVERNANCE_INDICATORS, HAPPINESS_MEASURES


def all_finite(columns) -> str:
    return " AND ".join(f"isfinite({name})" for name in columns)


def seeded_rank(key: str, seed: int, rep: str = "0", within: str = "1") -> str:
    return f"row_number() OVER (PARTITION BY {within} ORDER BY md5(concat_ws(':', {seed}, {rep}, {key})))"


def split(
    query: str, key: str, share: float, seed: int, within: str = "1", rep: str = "0"
) -> str:
    """Return SQL that adds an `is_train` flag to the rows of `query`."""
    train_size = f"floor({share} * count(*) OVER (PARTITION BY {within}))"
    return f"SELECT *, {seeded_rank(key, seed, rep, within)} <= {train_size} AS is_train FROM ({query})"


def quartile_split(
    query: str, key: str, value_col: str, share: float, seed: int
) -> str:
    """Return SQL for a split stratified by quartile of `value_col`, adding `stratum` and `is_train`."""
    above_quartile_exprs = (
        f"({value_col} > (SELECT quantile_cont({value_col}, {p}) FROM sample))::INT"
        for p in (0.25, 0.5, 0.75)
    )
    strata_query = f"WITH sample AS ({query}) SELECT *, 1 + {' + '.join(above_quartile_exprs)} AS stratum FROM sample"
    return split(strata_query, key, share, seed, within="stratum")


CONTINENT_LABEL = f"if(continent BETWEEN 1 AND 5, {list(CONTINENTS)}[continent], NULL)"

HAPPINESS_ROWS = f"SELECT * FROM wellbeing WHERE {all_finite(HAPPINESS_MEASURES)}"

USABLE_WAGES = """
SELECT DISTINCT * FROM wages
WHERE isfinite(wage) AND age IS NOT NULL AND year IS NOT NULL AND education IS NOT NULL
"""

WAGE_SPLIT = quartile_split(USABLE_WAGES, "record_id", "wage", 0.75, 1671)

DEMOCRACY_ROWS = f"""
SELECT area_id,
       CASE WHEN regime IN ('Full Democracy', 'Flawed Democracy') THEN 'Democracy'
            WHEN regime IS NOT NULL THEN 'Other' END AS democracy,
       {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in GOVERNANCE_INDICATORS)}
FROM (SELECT *, log10(if(gdppercap > 0, gdppercap, NULL)) AS logpcgdp FROM governance)
"""

"""DuckDB SQL for the distance matrices."""

from foldwise.plans.samples import GOVERNANCE_RANKS
from foldwise.plans.samples_sql import all_finite

_RANKED_AREAS = f"SELECT * FROM governance WHERE {all_finite(GOVERNANCE_RANKS)}"

_DISTANCE_COLUMNS = f"""
sqrt({" + ".join(f"(a.{name} - b.{name}) ** 2" for name in GOVERNANCE_RANKS)}) AS euclidean,
{" + ".join(f"abs(a.{name} - b.{name})" for name in GOVERNANCE_RANKS)} AS manhattan
"""

COUNTRY_DISTANCES = f"""
WITH profiles AS (
    SELECT country, {", ".join(f"avg({name}) AS {name}" for name in GOVERNANCE_RANKS)}
    FROM ({_RANKED_AREAS}) GROUP BY country
)
SELECT a.country AS country_a, b.country AS country_b, {_DISTANCE_COLUMNS}
FROM profiles a JOIN profiles b ON a.country < b.country
"""

DISTANCES_WITHIN_PROVINCES = f"""
WITH areas AS ({_RANKED_AREAS})
SELECT a.area_id AS id_a, b.area_id AS id_b, a.province_id, {_DISTANCE_COLUMNS}
FROM areas a JOIN areas b ON a.province_id = b.province_id AND a.area_id < b.area_id
"""

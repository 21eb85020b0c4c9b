"""DuckDB SQL for the happiness modelling table."""

from foldwise.plans.samples import HAPPINESS_MEASURES
from foldwise.plans.samples_sql import CONTINENT_LABEL, HAPPINESS_ROWS

HAPPINESS_MODELLING_ROWS = f"""
SELECT area_id, country, {CONTINENT_LABEL} AS continent, {", ".join(HAPPINESS_MEASURES)}
FROM ({HAPPINESS_ROWS} AND continent BETWEEN 1 AND 5)
"""

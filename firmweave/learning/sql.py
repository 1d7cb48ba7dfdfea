"""DuckDB reference queries for the learning jobs' outputs or inputs, where these can be expressed in SQL."""

from __future__ import annotations

from firmweave.functions.sql import normalize_text, query
from firmweave.learning.agreement import FIELDS
from firmweave.plans.sql import CLEAN

STREET_ABBREVIATIONS = query(
    """SELECT short[1] AS short_form, long[1] AS long_form, count(DISTINCT cnpj) AS support,
              support / sum(support) OVER (PARTITION BY short_form) AS confidence
       FROM streets WHERE len(short) > 1 AND short[2:] = long[2:] AND length(short[1]) < length(long[1])
       GROUP BY short_form, long_form HAVING support > 1""",
    **CLEAN,
    streets=f"""SELECT cnpj, split({normalize_text("d.street_name")}, ' ') AS short, split({normalize_text("r.street_name")}, ' ') AS long
                FROM delivery d JOIN registry r USING (cnpj)""",
)
PAIR_AGREEMENTS = query(
    f"""SELECT {", ".join(f"ifnull(d.{name} = p.{name}, false)" for name in FIELDS)}
        FROM delivery d JOIN places p USING (zipcode)""",
    **CLEAN,
)
KNOWN_ACTIVITY_CODES = query(
    """SELECT slug, min(cnae_principal) AS known_cnae
       FROM delivery LEFT JOIN registry USING (cnpj) WHERE slug IS NOT NULL GROUP BY slug""",
    **CLEAN,
)

"""Reference SQL of the jobs, kept beside them as ``<job>.sql`` files.

Each file is one SELECT over the raw tables and the layer names below.  The
SQL states what a job returns in a second engine (DuckDB), so the Spark plans
can be checked against it; it is never executed by the jobs themselves.
"""

from __future__ import annotations

import re
from importlib import resources

# Jobs other SQL files refer to by name, in dependency order.
SHARED = (
    "silver_categories", "sales_flat", "check_fact_integrity", "product_performance", "customer_behavior",
    "check_primary_key", "check_whitespace", "check_domain", "check_date_order",
    "check_measures", "check_customer_keys", "check_product_keys", "sales_extract_parse",
)


def sql_text(name: str) -> str:
    """The SQL file of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """SQL of ``name`` with the shared layers that it uses inlined as CTEs.

    Layers without a file are read as tables of their name.
    """
    have = set(available()) & set(SHARED)
    body = sql_text(name)
    used, texts = set(), [body]
    while texts:
        found = set(re.findall(r"\w+", texts.pop())) & have - used - {name}
        used |= found
        texts += map(sql_text, found)
    ctes = [f"{layer} AS (\n{sql_text(layer)}\n)" for layer in SHARED if layer in used]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS q"

"""Role-based row filter: a data filter, not a security boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workflows each role may see; admin sees all, readonly and unknown roles none.
ROLE_GRANTS = {
    "admin": "*",
    "sales": ["order_to_cash"],
    "purchasing": ["procurement"],
    "warehouse": ["inventory"],
    "readonly": [],
}


def visible_to(df: DataFrame, role: str, workflow_col: str = "workflow",
               grants: dict | None = None) -> DataFrame:
    """Rows whose workflow the role may see, unchanged (repeated rows kept).

    A role's grants are a handful of workflow names, so the filter is an
    ``IN`` list evaluated inside the scan's stage: no join, no shuffle.
    """
    g = (grants or ROLE_GRANTS).get(role)
    if g == "*":
        return df
    if not g:
        return df.filter(F.lit(False))
    return df.filter(F.col(workflow_col).isin(*g))

"""Column-level helpers built from Spark built-ins (no Python UDFs)."""

from ledgerhouse.functions.dates import (
    FIRST_VALID_FROM, OPEN_END, date_key, fiscal_quarter, fiscal_year, hours_crossed,
    millis_between, ts_ntz, us_week_of_year)
from ledgerhouse.functions.text import normalized_email, normalized_name, parse_rate
from ledgerhouse.functions.quality import quality_score

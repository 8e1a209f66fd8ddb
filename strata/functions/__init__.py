"""Column expressions used by the warehouse rules (all JVM-side built-ins)."""

from strata.functions.codes import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, UNKNOWN,
    decode, normalize_country,
)
from strata.functions.dates import (
    calendar_year_age, int_to_date, is_valid_int_date, month_start, whole_years_between,
)
from strata.functions.money import derived_price, repaired_amount
from strata.functions.text import is_blank, strip_spaces, text_key

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "MARITAL_STATUS", "PRODUCT_LINE", "UNKNOWN",
    "decode", "normalize_country", "calendar_year_age", "int_to_date", "is_valid_int_date",
    "month_start", "whole_years_between", "derived_price", "repaired_amount", "is_blank",
    "strip_spaces", "text_key",
]

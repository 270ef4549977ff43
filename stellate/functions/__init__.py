"""Column functions: null handling, names, load stamps, link placeholders and text parsing."""

from stellate.functions.names import concat_full_name, full_name
from stellate.functions.nulls import MISSING_TOKENS, missing_to_null, nan_to_null, normalize_nulls
from stellate.functions.parse import parse_number_text, parse_order_time
from stellate.functions.stamps import init_link_placeholders, link_column_name, stamp_load_time

__all__ = [
    "MISSING_TOKENS", "concat_full_name", "full_name", "init_link_placeholders", "link_column_name",
    "missing_to_null", "nan_to_null", "normalize_nulls", "parse_number_text", "parse_order_time",
    "stamp_load_time",
]

"""Column expressions shared by the readers and reports."""

from txnscope.functions.parse import (
    NULL_MARKER,
    drop_final_cr,
    field_at,
    is_bad_number,
    parse_as,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
)
from txnscope.functions.predicates import (
    address_class,
    is_missing,
    is_sale,
    outside_domain,
    timestamp_class,
)

__all__ = [
    "NULL_MARKER",
    "drop_final_cr",
    "field_at",
    "is_bad_number",
    "parse_as",
    "parse_double",
    "parse_int",
    "parse_long",
    "split_fields",
    "address_class",
    "is_missing",
    "is_sale",
    "outside_domain",
    "timestamp_class",
]

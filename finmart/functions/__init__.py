"""Built-in Spark column expressions for the finance model."""

from finmart.functions.expressions import (
    add_measures,
    as_measure,
    blank_to_sentinel,
    category_or_other,
    cluster_is,
    commercial_investment,
    concat_currency_key,
    decode_version,
    mask_measure,
    null_safe_key_match,
    null_string,
    stamp_build_source,
    stamp_ingestion_time,
    sum_or_zero,
    zero_if_null,
    zero_measure,
)

__all__ = [
    "add_measures",
    "as_measure",
    "blank_to_sentinel",
    "category_or_other",
    "cluster_is",
    "commercial_investment",
    "concat_currency_key",
    "decode_version",
    "mask_measure",
    "null_safe_key_match",
    "null_string",
    "stamp_build_source",
    "stamp_ingestion_time",
    "sum_or_zero",
    "zero_if_null",
    "zero_measure",
]

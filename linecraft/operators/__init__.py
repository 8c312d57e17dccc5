"""DataFrame operators: records, aggregates, joins, sorting and sketches."""

from linecraft.operators.aggregates import checked_sum, count_tokens, last_per_key, sum_by_key
from linecraft.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    current_values,
    enrich,
    join_names,
    join_pairs,
    join_tagged,
    materialize,
    measured_bytes,
    usable_names,
)
from linecraft.operators.records import (
    drop_blank,
    format_lines,
    parse_fields,
    require_fields,
    tokenize,
    with_join_key,
    with_long_key,
)

__all__ = [
    "BROADCAST_LIMIT_BYTES",
    "broadcast_if_small",
    "checked_sum",
    "count_tokens",
    "current_values",
    "drop_blank",
    "enrich",
    "format_lines",
    "join_names",
    "join_pairs",
    "join_tagged",
    "last_per_key",
    "materialize",
    "measured_bytes",
    "parse_fields",
    "require_fields",
    "sum_by_key",
    "tokenize",
    "usable_names",
    "with_join_key",
    "with_long_key",
]

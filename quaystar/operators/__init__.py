"""DataFrame operators that know nothing about transit."""

from quaystar.operators.batches import latest_batch, newest_timestamp, rank_batches
from quaystar.operators.clean import (
    distinct_rows,
    drop_incomplete,
    filter_flag,
    first_per_key,
    is_complete,
    last_per_key,
)
from quaystar.operators.load import (
    assign_ids,
    dimension_keys,
    id_bucket,
    insert_ignore,
    match_dimensions,
    orphans,
    upsert,
)
from quaystar.operators.nested import FeedSpec, Level, classify, unknown_field_occurrences, unnest, unnest_parents
from quaystar.sources.warehouse import check_not_null, check_unique

__all__ = [
    "latest_batch",
    "newest_timestamp",
    "rank_batches",
    "distinct_rows",
    "drop_incomplete",
    "filter_flag",
    "first_per_key",
    "is_complete",
    "last_per_key",
    "assign_ids",
    "dimension_keys",
    "id_bucket",
    "insert_ignore",
    "match_dimensions",
    "orphans",
    "upsert",
    "FeedSpec",
    "Level",
    "classify",
    "unknown_field_occurrences",
    "unnest",
    "unnest_parents",
    "check_not_null",
    "check_unique",
]

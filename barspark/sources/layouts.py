"""Table partition layouts and the SQL expressions that derive partition values."""

from collections.abc import Sequence

from barspark.functions.clock import month_of

SYMBOL_PARTITION_COLUMN = "symbol_dir"

BY_MONTH = ("timeframe_dir", "month")
BY_SYMBOL_AND_MONTH = (*BY_MONTH, SYMBOL_PARTITION_COLUMN)
BY_MONTH_AND_DAY = (*BY_MONTH, "day")
BY_DAY = ("day",)
BY_BATCH = ("batch",)

_SYMBOL_BUCKET_PREFIX = "symbol_bucket_of_"
_REQUEST_BUCKET_PREFIX = "request_bucket_of_"


def with_symbol_buckets(layout: Sequence[str], num_buckets: int) -> Sequence[str]:
    """Prepend a symbol hash bucket column to a layout, unless there is only one bucket."""
    return (
        layout
        if num_buckets == 1
        else (f"{_SYMBOL_BUCKET_PREFIX}{num_buckets}", *layout)
    )


def by_request_hash(num_buckets: int) -> Sequence[str]:
    return (f"{_REQUEST_BUCKET_PREFIX}{num_buckets}",)


def instrument_partition_columns(columns: Sequence[str]) -> list[str]:
    """Return the partition columns in ``columns`` that are derived from symbol or timeframe."""
    return [
        name
        for name in columns
        if name in (SYMBOL_PARTITION_COLUMN, "timeframe_dir")
        or name.startswith(_SYMBOL_BUCKET_PREFIX)
    ]


def partition_value_sql(column: str) -> str:
    """Return the SQL expression that computes a partition column's value."""
    if column.startswith(_SYMBOL_BUCKET_PREFIX):
        return f"string(crc32(binary(symbol)) % {column.removeprefix(_SYMBOL_BUCKET_PREFIX)})"
    if column.startswith(_REQUEST_BUCKET_PREFIX):
        return f"string(pmod(xxhash64(request_id), {column.removeprefix(_REQUEST_BUCKET_PREFIX)}))"
    return {
        SYMBOL_PARTITION_COLUMN: _sanitize_name("symbol"),
        "timeframe_dir": f"IF(timeframe IN ('1m', '5m', '15m', '1h'), timeframe, {_sanitize_name('timeframe')})",
        "month": month_of(),
        "day": "string(date(ts))",
        "batch": "string(batch_id)",
    }[column]


def _sanitize_name(column: str) -> str:
    """Return SQL for a short ASCII directory name. Collisions are safe, as the files store the original value."""
    return f"IF({column} = '', '-', left(translate(url_encode({column}), '%*+_', '----'), 100))"

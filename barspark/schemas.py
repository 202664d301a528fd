"""Column groups and the declared schemas of the input tables.

All timestamps are ``TIMESTAMP_NTZ`` in exchange local time, and a bar's ``ts`` is its start time.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SERIES_KEY = ["symbol", "timeframe", "series"]
BAR_KEY = [*SERIES_KEY, "ts"]
RANGE_COLUMNS = [*SERIES_KEY, "range_start", "range_end"]
INDICATOR_KEY = ["symbol", "timeframe", "ts"]
PRICES = ["open", "high", "low", "close"]
OHLCV = [*PRICES, "volume"]
BAR_COLUMNS = [*BAR_KEY, *OHLCV]

# The indicator columns that are precomputed and stored for every bar.
STANDARD_INDICATORS = [
    "ema_9",
    "ema_20",
    "ema_50",
    "ema_200",
    "sma_20",
    "sma_50",
    "rsi_14",
    "atr_14",
    "bb_upper_20",
    "bb_lower_20",
    "macd_line",
    "macd_signal",
]

OHLCV_FIELDS = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
BAR_FIELDS = (
    f"symbol STRING, timeframe STRING, series STRING, ts TIMESTAMP_NTZ, {OHLCV_FIELDS}"
)
INDICATOR_FIELDS = ", ".join(f"{name} DOUBLE" for name in STANDARD_INDICATORS)
RULES_TYPE = (
    "ARRAY<STRUCT<left_indicator STRING, operator STRING, right_value DOUBLE, "
    "right_indicator STRING, case_id INT>>"
)
TEMPLATES_TYPE = (
    "ARRAY<STRUCT<purpose STRING, rule_name STRING, left_operand STRING, operator STRING, "
    "right_operand STRING, right_value DOUBLE, logic_notes STRING>>"
)

INPUT_SCHEMAS = {
    "ohlc_bars": (
        f"{BAR_FIELDS}, open_interest BIGINT, delta DOUBLE, source STRING, ingested_at TIMESTAMP_NTZ"
    ),
    "upstream_bars": f"row_id BIGINT, {BAR_FIELDS}, received_at TIMESTAMP_NTZ",
    "csv_lines": "line_id BIGINT, file_name STRING, line STRING",
    "indicator_bars": (
        f"symbol STRING, timeframe STRING, ts TIMESTAMP_NTZ, {INDICATOR_FIELDS}, computed_at TIMESTAMP_NTZ"
    ),
    "extension_updates": (
        "update_id BIGINT, symbol STRING, timeframe STRING, ts TIMESTAMP_NTZ, payload STRING, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "instruments": "symbol STRING, segment STRING, description STRING, created_at TIMESTAMP_NTZ",
    "catalog_entries": (
        "entry_no BIGINT, slug STRING, display_name STRING, category STRING, indicator_type STRING, "
        "default_params STRING, precompute BOOLEAN, implementation_status STRING, description STRING, "
        f"rules {TEMPLATES_TYPE}"
    ),
    "backtest_requests": (
        "request_id BIGINT, symbol STRING, timeframe STRING, series STRING, start_ts TIMESTAMP_NTZ, "
        f"end_ts TIMESTAMP_NTZ, entry_rules {RULES_TYPE}, exit_rules {RULES_TYPE}, logic STRING, "
        "formula STRING, initial_capital DOUBLE, submitted_at TIMESTAMP_NTZ"
    ),
    "builder_payloads": "payload_id BIGINT, body STRING, received_at TIMESTAMP_NTZ",
    "grid_requests": (
        f"grid_id BIGINT, symbols ARRAY<STRING>, timeframe STRING, entry_rules {RULES_TYPE}, "
        f"param_grid ARRAY<STRUCT<label STRING, entry_rules {RULES_TYPE}>>, submitted_at TIMESTAMP_NTZ"
    ),
    "external_signals": (
        "signal_id BIGINT, provider STRING, symbol STRING, kind STRING, fired_at TIMESTAMP_NTZ, "
        "note STRING, received_at TIMESTAMP_NTZ"
    ),
    "basket_legs": (
        "leg_id BIGINT, basket_id BIGINT, kind STRING, symbol STRING, series STRING, quantity INT, "
        "from_ts TIMESTAMP_NTZ, to_ts TIMESTAMP_NTZ"
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing)}")

"""Jobs that load, upsert and delete bars in the warehouse."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from barspark.functions.clock import month_number, time_literal, expand_to_whole_months
from barspark.functions.columns import named_columns
from barspark.operators.lookup import with_join_hint
from barspark.plans.changes import changed_months
from barspark.plans.manifest import refresh_manifest
from barspark.schemas import BAR_COLUMNS, SERIES_KEY
from barspark.session import checkpoint, checkpoint_narrow
from barspark.settings import DEFAULT_TIMEFRAME, MAX_RANGE_DAYS
from barspark.sources import csv_lines, upstream
from barspark.sources.table import Table
from barspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SERIES_MONTH_KEY = [*SERIES_KEY, "month_no"]


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("*", f"{month_number()} AS month_no")


def _anti_join_months(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose (series, month) key is not in ``other_df``."""
    existing_months = with_join_hint(
        _with_month(other_df).select(*_SERIES_MONTH_KEY).distinct()
    )
    return (
        _with_month(df)
        .join(existing_months, _SERIES_MONTH_KEY, "left_anti")
        .drop("month_no")
    )


def to_monthly_store_schema(bars: DataFrame) -> DataFrame:
    """Project bars to the monthly store schema. ``row_id`` is null for bars that are not from the feed."""
    return bars.selectExpr(
        *BAR_COLUMNS, "row_id" if "row_id" in bars.columns else "bigint(NULL) AS row_id"
    )


def replace_months(
    table: Table,
    bars: DataFrame,
    keys: DataFrame | None = None,
    by_series: bool = False,
) -> None:
    """Fully overwrite each (series, month) present in ``bars``, leaving all others unchanged.

    Pass the bar keys as ``keys`` when they are cheaper to compute than ``bars``.
    """
    keys = bars if keys is None else keys
    affected_months = table.months_of(keys)

    def apply_replacement(existing: DataFrame) -> DataFrame:
        return (
            _anti_join_months(existing, keys) if affected_months else existing
        ).unionByName(bars)

    table.rewrite(affected_months, apply_replacement, by_series)


def store_months(warehouse: Warehouse, bars: DataFrame) -> None:
    """Write bars to the monthly store, overwriting by (series, month), and refresh the manifest.

    Unchanged months are not rewritten.
    """
    store = warehouse.bar_files
    incoming = to_monthly_store_schema(bars)
    if store.is_empty():
        store.append(incoming)
    else:
        incoming = checkpoint(incoming)
        changed = checkpoint_narrow(
            changed_months(store.read(store.months_of(incoming)), incoming).where(
                "bars_after > 0"
            )
        )
        if changed_count := changed.count():
            months = with_join_hint(
                _with_month(changed).select(*_SERIES_MONTH_KEY), changed_count
            )
            replace_months(
                store,
                _with_month(incoming).join(months, _SERIES_MONTH_KEY).drop("month_no"),
                keys=changed,
            )
    refresh_manifest(warehouse)


def import_csv(
    warehouse: Warehouse, lines: DataFrame, timeframe: str = DEFAULT_TIMEFRAME
) -> int:
    """Overwrite the imported-bars table from one-minute CSV lines and return its row count.

    Invalid lines and candles whose total volume overflows 64 bits are written to reject tables.
    """
    candles, bad_lines = csv_lines.candles_and_bad_lines(lines, timeframe)
    warehouse.rejects("csv_lines").overwrite(bad_lines)
    warehouse.rejects("csv_candles").overwrite(candles.where("volume IS NULL"))
    warehouse.imported_bars.overwrite(candles.where("volume IS NOT NULL"))
    imported_count = warehouse.imported_bars.read().count()
    log.info("imported %d %s bars", imported_count, timeframe)
    return imported_count


def export_bars(
    warehouse: Warehouse,
    feed: DataFrame,
    run_date: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    days_back: int | None = None,
    symbols: Sequence[str] | None = None,
    timeframe: str = DEFAULT_TIMEFRAME,
    num_splits: int = 1,
) -> None:
    """Export the feed's current bars to the monthly store, by default for the five years up to the run date.

    Each (series, month) is overwritten in full, so a custom range (from ``start``, or ``days_back``
    days, up to ``end``) is expanded to month boundaries. The expansion stops at the run date.
    A database source is read with ``num_splits`` parallel range queries.
    """
    range_end = end or run_date
    range_start = start or range_end - timedelta(
        days=MAX_RANGE_DAYS if days_back is None else days_back
    )
    upstream.require_bounded(range_start, range_end)
    if (start, end, days_back) != (None, None, None):
        range_start, month_end = expand_to_whole_months(range_start, range_end)
        range_end = min(month_end, max(range_end, run_date))
    filtered_feed = upstream.bounded(
        feed,
        timeframe,
        range_start,
        range_end,
        symbols,
        (range_end - range_start).days + 1,
        num_splits,
    )
    store_months(warehouse, upstream.current_bars(filtered_feed))
    log.info("exported %s bars from %s to %s", timeframe, range_start, range_end)


def fill_missing_months(warehouse: Warehouse, feed: DataFrame) -> None:
    """Backfill from the feed each (series, month) that is missing from the monthly store."""
    store = warehouse.bar_files
    store.append(
        upstream.current_bars(
            _anti_join_months(feed, store.read(store.months_of(feed)))
        )
    )
    refresh_manifest(warehouse)


def upsert_bars(
    warehouse: Warehouse, feed: DataFrame, instruments: DataFrame, run_date: datetime
) -> DataFrame:
    """Upsert the latest version of each complete bar for listed symbols and return the upserted batch."""
    valid, rejected = upstream.screen(feed, instruments)
    batch = checkpoint(
        upstream.current_bars(valid).selectExpr(
            *BAR_COLUMNS,
            "'upstream' AS source",
            f"{time_literal(run_date)} AS ingested_at",
        )
    )
    warehouse.rejects("upstream_bars").overwrite(rejected)
    warehouse.bars.upsert(batch)
    log.info("upserted %d bars", batch.count())
    return batch


def delete_bars(warehouse: Warehouse, keys: DataFrame | None = None) -> DataFrame:
    """Delete rows of the keyed bar table that match ``keys`` on all its columns, or all rows if ``keys`` is None.

    Returns the ``deleted_rows`` count per symbol and timeframe.
    """
    table = warehouse.bars
    to_delete = table.read()
    if keys is None:
        table.clear()
    else:
        keys = with_join_hint(keys.distinct())
        to_delete = to_delete.join(keys, keys.columns, "left_semi")
        if affected_partitions := table.partitions_of(to_delete):
            table.rewrite(
                affected_partitions,
                lambda existing: existing.join(keys, keys.columns, "left_anti"),
            )
    return to_delete.groupBy("symbol", "timeframe").agg(
        *named_columns(deleted_rows="count(*)")
    )


def register_symbols(
    warehouse: Warehouse, referencing_dfs: Sequence[DataFrame], run_date: datetime
) -> DataFrame:
    """Insert an instrument for each symbol in ``referencing_dfs`` that is missing from the instruments table.

    Returns all instruments with an ``inserted`` flag and a ``referring_rows`` count.
    """
    table = warehouse.instruments
    symbol_refs = reduce(
        DataFrame.union, [df.select("symbol") for df in referencing_dfs]
    ).dropna()
    ref_counts = symbol_refs.groupBy("symbol").agg(
        *named_columns(referring_rows="count(*)")
    )
    ref_counts = checkpoint(
        ref_counts.join(
            table.read().selectExpr("symbol", "true AS listed"), "symbol", "left"
        )
    )
    new_instruments = ref_counts.where("listed IS NULL").selectExpr(
        "symbol", "'index' AS segment", f"{time_literal(run_date)} AS created_at"
    )
    if not new_instruments.isEmpty():
        table.upsert(new_instruments)

    instruments = table.read()
    orphan = ref_counts.join(instruments, "symbol", "left_anti").first()
    if orphan is not None:
        raise RuntimeError(f"symbol {orphan.symbol!r} is still without an instrument")
    return instruments.join(ref_counts, "symbol", "left").selectExpr(
        *instruments.columns,
        "referring_rows IS NOT NULL AND listed IS NULL AS inserted",
        "coalesce(referring_rows, 0) AS referring_rows",
    )

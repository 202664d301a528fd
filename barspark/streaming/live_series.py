"""Stateful stream processing of bars, using a small fixed-size state per series instead of reading history.

Micro-batches must arrive in event-time order; bars within a batch may be unordered. A bar that is
not newer than the last one processed for its series (a duplicate, correction or late arrival) is skipped
and emitted with ``skipped_bar`` set, for ``plans.indicator_store.refresh_indicators`` to handle.
A task loads all of a series' rows in a batch into memory, so limit batch size with ``maxBytesPerTrigger``.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from barspark.backtest.entry_counts import trend_with_momentum
from barspark.backtest.positions import LONG, Limits, follow_signal, position_kernel
from barspark.backtest.results import CLOSED, TRADE_COLUMNS
from barspark.functions.columns import ddl, named_columns
from barspark.indicators.standard import STANDARD_KERNEL, standard_step
from barspark.operators.kernels import Columns, Kernel, dump_state
from barspark.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    OHLCV,
    OHLCV_FIELDS,
    SERIES_KEY,
    STANDARD_INDICATORS,
)
from barspark.sources.warehouse import Warehouse
from barspark.streaming.feed import checkpointed

_BAR_COLUMNS = ["ts", *OHLCV]


def _apply_stateful_kernel(bars: DataFrame, kernel: Kernel) -> DataFrame:
    """Apply a kernel to each series, keeping state across batches, and return the series key and kernel outputs.

    The kernel receives ``ts`` in addition to its declared inputs.
    """

    def process_series(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = json.loads(group_state.get[0]) if group_state.exists else {}
        batch_pdf = pd.concat(pdf_iter, ignore_index=True)
        series_key = dict(zip(SERIES_KEY, key))
        timestamps, indices = np.unique(batch_pdf["ts"].to_numpy(), return_index=True)
        if "last_ts" in state:
            indices = indices[timestamps > np.datetime64(state["last_ts"])]
        if len(indices):
            with np.errstate(divide="ignore", invalid="ignore"):
                outputs = kernel.step(
                    {
                        name: batch_pdf[name].to_numpy()[indices]
                        for name in ["ts", *kernel.inputs]
                    },
                    state,
                )
            group_state.update((dump_state({**state, "last_ts": str(timestamps[-1])}),))
            values = {name: np.ma.getdata(outputs[name]) for name in kernel.outputs}
            yield pd.DataFrame({**series_key, **values, "skipped_bar": None})
        if len(indices) < len(batch_pdf):
            skipped = [
                json.dumps(bar, default=str)
                for bar in batch_pdf.drop(index=indices)[_BAR_COLUMNS].to_dict(
                    "records"
                )
            ]
            yield pd.DataFrame(
                {**series_key, **dict.fromkeys(kernel.outputs), "skipped_bar": skipped}
            )

    schema = ddl(
        {
            **dict.fromkeys(SERIES_KEY, "string"),
            **kernel.outputs,
            "skipped_bar": "string",
        }
    )
    grouped = bars.select(*BAR_COLUMNS).groupBy(*SERIES_KEY)
    return grouped.applyInPandasWithState(
        process_series, schema, "state STRING", "append", GroupStateTimeout.NoTimeout
    )


def live_indicators(bars: DataFrame) -> DataFrame:
    """Return a stream of the twelve standard indicators for each incoming bar."""

    def step(columns: Columns, state: dict) -> Columns:
        values = standard_step(columns, state)
        return {
            **values,
            "ts": columns["ts"],
            "is_first": np.ma.getmaskarray(values["rsi_14"]),
        }

    outputs = {"ts": "timestamp_ntz", **STANDARD_KERNEL.outputs, "is_first": "boolean"}
    indicators_df = _apply_stateful_kernel(
        bars, Kernel(step, STANDARD_KERNEL.inputs, outputs)
    )
    # Conversion from pandas turns NaN into null. Restore it, since RSI is null only on a series' first bar.
    nan_restore_exprs = {
        "rsi_14": "IF(is_first, NULL, coalesce(rsi_14, double('NaN'))) AS rsi_14"
    }
    return indicators_df.selectExpr(
        *BAR_KEY,
        *(nan_restore_exprs.get(name, name) for name in STANDARD_INDICATORS),
        "skipped_bar",
    )


def live_trades(bars: DataFrame, limits: Limits | None = None) -> DataFrame:
    """Return a stream of the benchmark strategy's long trades, each emitted on its exit bar."""
    trade_kernel = position_kernel(follow_signal(LONG, limits))

    def step(columns: Columns, state: dict) -> Columns:
        signal = trend_with_momentum(columns["close"], standard_step(columns, state))
        return trade_kernel.step(
            {"times": columns["ts"], "close": columns["close"], "signal": signal}, state
        )

    positions_df = _apply_stateful_kernel(
        bars, Kernel(step, STANDARD_KERNEL.inputs, trade_kernel.outputs)
    )
    output_df = positions_df.where(f"{CLOSED} OR skipped_bar IS NOT NULL")
    return output_df.select(*SERIES_KEY, *named_columns(**TRADE_COLUMNS), "skipped_bar")


def append_stream(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    """Return a stream writer that appends results and skipped bars to separate partitions of the directory ``name``.

    The file sink's metadata log provides exactly-once semantics for both.
    """
    writer = stream_df.selectExpr(
        "*", "skipped_bar IS NOT NULL AS skipped"
    ).writeStream.partitionBy("skipped")
    return checkpointed(
        writer.format("parquet").option("path", f"{warehouse.root}/{name}"),
        warehouse,
        name,
    )


def read_results(
    warehouse: Warehouse, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the results from the sink ``name``. Pass the stream's ``schema`` if the sink may still be empty."""
    reader = warehouse.spark.read.schema(schema) if schema else warehouse.spark.read
    return (
        reader.parquet(f"{warehouse.root}/{name}")
        .where("skipped_bar IS NULL")
        .drop("skipped_bar", "skipped")
    )


def read_skipped(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the skipped bars from the sink ``name``."""
    bar_expr = f"from_json(skipped_bar, 'ts STRING, {OHLCV_FIELDS}') AS bar"
    skipped_df = (
        warehouse.spark.read.parquet(f"{warehouse.root}/{name}")
        .where("skipped = 'true'")
        .selectExpr("*", bar_expr)
    )
    return skipped_df.selectExpr(
        *SERIES_KEY,
        "CAST(bar.ts AS TIMESTAMP_NTZ) AS ts",
        *(f"bar.{name}" for name in OHLCV),
    )

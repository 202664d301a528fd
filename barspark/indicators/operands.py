"""Registry of operands: single indicator series, such as ``rsi_14``, that rules and callers reference by name.

An operand is an indicator family with default parameters. Users can register custom families and operands.
Registered operands can be referenced in rules and are stored by the precompute job.
"""

import re
from collections.abc import Collection, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from barspark.functions.columns import text_literal
from barspark.indicators.catalog_operands import CATALOG_OPERANDS
from barspark.indicators.families import BUILT_IN_FAMILIES
from barspark.indicators.graph import Family, Operand, OperandGraph, to_canonical_json
from barspark.operators.kernels import Columns, Kernel, double_outputs
from barspark.operators.timeline import Timeline
from barspark.schemas import BAR_COLUMNS, BAR_KEY, OHLCV, PRICES

FAMILIES: dict[str, Family] = dict(BUILT_IN_FAMILIES)

OPERANDS: dict[str, Operand] = {
    **{price: Operand(price, {}) for price in PRICES},
    "current_close": Operand("close", {}),
    **{f"ema_{span}": Operand("ema", {"span": span}) for span in (9, 20, 50, 200)},
    **{f"sma_{window}": Operand("sma", {"window": window}) for window in (20, 50)},
    "rsi_14": Operand("rsi", {"period": 14}),
    "atr_14": Operand("atr", {"period": 14}),
    "bb_upper_20": Operand("bollinger", {"window": 20, "std": 2, "band": "upper"}),
    "bb_lower_20": Operand("bollinger", {"window": 20, "std": 2, "band": "lower"}),
    "macd_line": Operand(
        "macd", {"fast": 12, "slow": 26, "signal": 9, "component": "line"}
    ),
    "macd_signal": Operand(
        "macd", {"fast": 12, "slow": 26, "signal": 9, "component": "signal"}
    ),
}

OPERAND_NAME_PATTERN = "[a-z][a-z0-9_]*"

# Operand names become column names, so they must not collide with these columns.
_RESERVED_COLUMNS = [
    *BAR_COLUMNS,
    *"open_interest delta source ingested_at row_id month_end_state timeframe_dir symbol_dir month day write".split(),
    *"state times bitmaps tier range_start range_end since since_month is_new affected month_no".split(),
]

# These families accept any period from 2 to 9999 as a name suffix (e.g. ema_21), which sets the mapped parameter.
PERIOD_PARAMETERS = {"ema": "span", "sma": "window", "rsi": "period", "atr": "period"}
CUSTOM_PERIOD_PATTERN = f"({'|'.join(PERIOD_PARAMETERS)})_([2-9]|[1-9][0-9]{{1,3}})"


def register_family(name: str, family: Family) -> None:
    if FAMILIES.setdefault(name, family) is not family:
        raise ValueError(f"a family named {name!r} is already registered")


def register_operand(name: str, family: str | None = None, **defaults: object) -> None:
    """Register an operand in the current process. If ``family`` is omitted, ``resolve`` infers it from the name."""
    operand = resolve(name, defaults) if family is None else Operand(family, defaults)
    validate_operand(name, operand)
    if name in OPERANDS:
        raise ValueError(f"an operand named {name!r} is already registered")
    OPERANDS[name] = operand


def validate_operand(
    name: str, operand: Operand, columns: Collection[str] = OHLCV
) -> None:
    """Raise ``ValueError`` unless the name is valid in rules and the operand reads only ``ts`` and ``columns``.

    ``columns`` defaults to the columns of the monthly files, the only input to the precompute job.
    """
    if not re.fullmatch(OPERAND_NAME_PATTERN, name) or name in _RESERVED_COLUMNS:
        raise ValueError(f"{name!r} cannot be the name of an operand")
    if missing_columns := sorted(
        build_operand_graph({name: operand}).columns - {"ts", *columns}
    ):
        raise ValueError(
            f"{name!r} reads columns that the bars lack: {', '.join(missing_columns)}"
        )


def resolve(name: str, overrides: Mapping[str, object] | None = None) -> Operand:
    """Look up an operand by name and merge ``overrides`` into its default parameters."""
    if known_operand := OPERANDS.get(name, CATALOG_OPERANDS.get(name)):
        family, defaults = known_operand
    elif period_match := re.fullmatch(CUSTOM_PERIOD_PATTERN, name):
        family = period_match[1]
        defaults = {PERIOD_PARAMETERS[period_match[1]]: int(period_match[2])}
    else:
        raise KeyError(f"unknown indicator: {name!r}")
    if unknown_params := sorted(set(overrides or {}) - set(defaults)):
        raise KeyError(f"{name} has no parameter named: {', '.join(unknown_params)}")
    return Operand(family, {**defaults, **(overrides or {})})


def build_operand_graph(operands: Mapping[str, Operand]) -> OperandGraph:
    return OperandGraph(operands, FAMILIES)


def evaluate_operands(
    operands: Sequence[Operand], bars: Columns, state: dict
) -> list[np.ndarray]:
    """Evaluate operands on the next batch of bars, computing outputs with the same family and parameters together."""
    graph = build_operand_graph(
        {str(index): operand for index, operand in enumerate(operands)}
    )
    return list(graph.compute(bars, state).values())


def compute_operands(
    bars: DataFrame, calls: Sequence[tuple[str, Mapping[str, object]]]
) -> DataFrame:
    """Return one row per bar and distinct ``(name, overrides)`` call, computed in a single pass over each series.

    ``indicator`` holds the name, ``params`` the resolved parameters as JSON, and ``indicator_value`` the result.
    """
    resolved = [(name, resolve(name, overrides)) for name, overrides in calls]
    operands_by_key = {
        (name, to_canonical_json(operand.parameters)): operand
        for name, operand in resolved
    }
    columns = {
        f"value_{index}": operand
        for index, operand in enumerate(operands_by_key.values())
    }
    graph = build_operand_graph(columns)
    kernel = Kernel(graph.compute, sorted(graph.columns), double_outputs(*columns))
    stack_args = (
        f"{', '.join(map(text_literal, key))}, {column}"
        for key, column in zip(operands_by_key, columns)
    )
    unpivot_expr = f"stack({len(columns)}, {', '.join(stack_args)}) AS (indicator, params, indicator_value)"
    return (
        Timeline.of(bars, lookback=graph.lookback)
        .apply(kernel)
        .trimmed()
        .rows.selectExpr(*BAR_KEY, unpivot_expr)
    )

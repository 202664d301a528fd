"""Runs a NumPy kernel over each sorted group of a DataFrame.

A kernel is ``kernel(columns, state) -> outputs``:

* ``columns`` maps each input to a NumPy array in row order;
* ``state`` is a dict of JSON values that the kernel updates so that a later call can resume from it;
* ``outputs`` maps each output to an array with one value per row. A kernel that emits a different
  set of rows lists their indices under ``ROWS``. NaN becomes null, except in a masked array, where
  the mask determines which values are null.

Rows may be *packed*, holding many bars each. All inputs are then arrays of equal length, and each
is passed to the kernel as one flat array. An output declared as an array has a value for every position,
and each emitted row collects the values since the previous emitted row. An output that is already an
Arrow array is used as is.

Groups are sliced from the partition's Arrow batches, which is much cheaper than one
``applyInArrow`` exchange per group when there are many small groups. A task processes about
``MAX_BATCH_BYTES`` of small groups, or one large group, at a time; ``Timeline`` bounds the group size.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barspark.functions.bitmaps import unpack_daily_bitmap
from barspark.functions.columns import ddl

Columns = Mapping[str, np.ndarray]
Partitioner = Callable[[DataFrame], DataFrame]

ROWS = "_rows"
STATE_COL = "state"
_GROUP_START_COL = "_first"

# A batch of packed rows can hold millions of bars, and a kernel needs many times their size in working memory.
MAX_BATCH_BYTES = 2**20

# A resumable kernel processes a large group in day-aligned segments of about this many bars.
STINT_BARS = 2**15

_ARROW_TYPES = {
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class Kernel:
    """A kernel function with its input columns and the names and SQL types of its output columns.

    Inputs listed in ``bitmaps`` are unpacked to one flag per bar. Inputs listed in ``ragged`` have independent
    lengths, so the function receives all their elements for the group's rows. Neither can be the first input.

    A ``resumable`` kernel can resume from its state at any day boundary. Its first input must be the timestamps.
    """

    step: Callable[[Columns, dict], Columns]
    inputs: Sequence[str]
    outputs: Mapping[str, str]
    bitmaps: Sequence[str] = ()
    ragged: Sequence[str] = ()
    resumable: bool = False


class _GroupResult(NamedTuple):
    first_row: int
    rows: np.ndarray
    outputs: Columns
    state: dict


def double_outputs(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def to_array_types(outputs: Mapping[str, str]) -> dict[str, str]:
    return {name: f"array<{sql_type}>" for name, sql_type in outputs.items()}


def concatenate(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate output arrays, preserving each one's nulls, whether masked or NaN."""
    if not any(map(np.ma.isMaskedArray, parts)):
        return np.concatenate(parts)
    null_masks = [
        np.ma.getmaskarray(part) if np.ma.isMaskedArray(part) else np.isnan(part)
        for part in parts
    ]
    return np.ma.array(
        np.concatenate([np.ma.getdata(part) for part in parts]),
        mask=np.concatenate(null_masks),
    )


def day_end_mask(times: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the last timestamp of each day."""
    days = times.astype("datetime64[D]")
    return np.append(days[1:] != days[:-1], True)


def make_daily_kernel(kernel: Kernel, resumable: bool = False) -> Kernel:
    """Wrap a kernel to emit one row per day, with its outputs and the bars' ``times`` as arrays."""

    def step(columns: Columns, state: dict) -> Columns:
        times = columns["ts"]
        return {
            **kernel.step(columns, state),
            "times": times,
            ROWS: np.flatnonzero(day_end_mask(times)),
        }

    outputs = to_array_types({"times": "timestamp_ntz", **kernel.outputs})
    return Kernel(step, ["ts", *kernel.inputs], outputs, resumable=resumable)


def run_kernel(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    keep: Sequence[str] = (),
    states: DataFrame | None = None,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Run the kernel on each group and return its outputs with the ``group``, ``order`` and ``keep`` columns.

    ``states`` provides an initial JSON ``state`` per group; groups without one start with an empty state.
    ``deal`` overrides Spark's default partitioning and must repartition by a subset of the group columns.
    """
    passthrough_cols = [
        name
        for name in dict.fromkeys([*group, *order, *keep])
        if name not in kernel.outputs
    ]
    dtypes = dict(rows.dtypes)
    schema = {**{name: dtypes[name] for name in passthrough_cols}, **kernel.outputs}

    def add_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            for results in _batch_group_results(_run_groups(batch, kernel)):
                output = batch.select(passthrough_cols).take(
                    np.concatenate([result.rows for result in results])
                )
                for name, sql_type in kernel.outputs.items():
                    output = output.append_column(
                        name,
                        _to_arrow(
                            [result.outputs for result in results], name, sql_type
                        ),
                    )
                yield output

    sorted_df = _shuffle_and_sort_groups(
        rows, group, order, [*keep, *kernel.inputs], states, deal
    )
    return sorted_df.mapInArrow(add_outputs, ddl(schema))


def pack_without_shuffle(
    rows: DataFrame, group: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pack ``columns`` into arrays without a shuffle, one row per group and batch. Group keys must be non-null."""
    dtypes = dict(rows.dtypes)
    schema = {
        **{name: dtypes[name] for name in group},
        **to_array_types({name: dtypes[name] for name in columns}),
    }

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = np.any(
                [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in group],
                axis=0,
            )
            offsets = pa.array(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)], pa.int32()
            )
            output = batch.select(group).take(offsets[:-1])
            for name in columns:
                output = output.append_column(
                    name, pa.ListArray.from_arrays(offsets, batch[name])
                )
            yield output

    return (
        rows.select(*group, *columns)
        .sortWithinPartitions(*group)
        .mapInArrow(pack_batches, ddl(schema))
    )


def run_kernel_without_shuffle(
    rows: DataFrame, kernel: Kernel, keep: Sequence[str]
) -> DataFrame:
    """Like ``run_kernel`` without a shuffle. Each packed row is a group with its own ``state`` and one output row."""
    dtypes = dict(rows.dtypes)
    schema = {**{name: dtypes[name] for name in keep}, **kernel.outputs}

    def add_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, _split_batches(batches)):
            row_outputs = [
                _run_row(batch.slice(i, 1), kernel) for i in range(len(batch))
            ]
            output = batch.select(keep)
            for name, sql_type in kernel.outputs.items():
                output = output.append_column(
                    name, _to_arrow(row_outputs, name, sql_type)
                )
            yield output

    return rows.select(*dict.fromkeys([*keep, *kernel.inputs, STATE_COL])).mapInArrow(
        add_outputs, ddl(schema)
    )


def final_states(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    states: DataFrame | None,
) -> DataFrame:
    """Return one row per group with the kernel's final JSON ``state``."""
    dtypes = dict(rows.dtypes)
    schema = {**{name: dtypes[name] for name in group}, STATE_COL: "string"}

    def compute_final_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            group_states = {
                result.first_row: dump_state(result.state)
                for result in _run_groups(batch, kernel)
            }
            keys = batch.select(group).take(pa.array(group_states.keys(), pa.int64()))
            yield keys.append_column(
                STATE_COL, pa.array(group_states.values(), pa.string())
            )

    return _shuffle_and_sort_groups(
        rows, group, order, kernel.inputs, states
    ).mapInArrow(compute_final_states, ddl(schema))


def dump_state(state: dict) -> str:
    """Serialise a state to JSON with sorted keys, so that equal states produce equal strings."""
    return json.dumps(state, sort_keys=True)


def _shuffle_and_sort_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    states: DataFrame | None,
    deal: Partitioner | None = None,
) -> DataFrame:
    """Shuffle and sort by group, and flag the first row of each group.

    An initial state is added as an extra row whose null order columns sort first. The window keeps each group in one
    partition: after a join, adaptive query execution may undo a plain ``repartition`` that no operator requires.
    """
    rows = rows.selectExpr(*dict.fromkeys([*group, *order, *columns]))
    if states is not None:
        rows = rows.unionByName(
            states.select(*group, STATE_COL), allowMissingColumns=True
        )
    if deal is not None:
        rows = deal(rows)
    is_first = f"row_number() OVER (PARTITION BY {', '.join(group)} ORDER BY {', '.join(order)}) = 1"
    return rows.selectExpr(
        "*", f"{is_first} AS {_GROUP_START_COL}"
    ).sortWithinPartitions(*group, *order)


def _find_group_starts(batch: pa.RecordBatch) -> list[int]:
    return pc.indices_nonzero(batch[_GROUP_START_COL]).to_pylist()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each is a single row or fits in ``MAX_BATCH_BYTES``."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
            yield from _split_batches(
                iter([batch[: batch.num_rows // 2], batch[batch.num_rows // 2 :]])
            )
        else:
            yield batch


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to group boundaries so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in _split_batches(batches):
        group_starts = _find_group_starts(batch)
        if group_starts and (pending or group_starts[-1]):
            pending.append(batch[: group_starts[-1]])
            yield _flush_batches(pending)
            batch = batch[group_starts[-1] :]
        pending.append(batch)
    if pending:
        yield _flush_batches(pending)


def _flush_batches(pending: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate and clear the pending batches, so a large group is not held in memory twice during processing."""
    combined = pa.concat_batches(pending)
    pending.clear()
    return combined


def _batch_group_results(
    results: Iterator[_GroupResult],
) -> Iterator[list[_GroupResult]]:
    """Buffer results until their outputs, which can be much larger than the inputs, reach ``MAX_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for result in results:
        buffer.append(result)
        buffered_bytes += sum(values.nbytes for values in result.outputs.values())
        if buffered_bytes >= MAX_BATCH_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _flatten_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's flattened values and the row offsets into them, including the final end offset."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False), np.arange(len(column) + 1)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate(
        [[0], np.cumsum(lengths)]
    )


def _run_groups(batch: pa.RecordBatch, kernel: Kernel) -> Iterator[_GroupResult]:
    flat = {name: _flatten_column(batch[name]) for name in kernel.inputs}
    offsets = flat[kernel.inputs[0]][1]
    columns = [
        (
            unpack_daily_bitmap(*flat[name], offsets)
            if name in kernel.bitmaps
            else flat[name][0]
        )
        for name in kernel.inputs
    ]
    row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    states = batch[STATE_COL] if STATE_COL in batch.schema.names else None
    for group_start, group_end in pairwise(
        [*_find_group_starts(batch), batch.num_rows]
    ):
        state = {}
        if states is not None and states[group_start].is_valid:
            state = json.loads(states[group_start].as_py())
            group_start += 1
        splits = (
            _find_segment_starts(columns[0], offsets[group_start : group_end + 1])
            + group_start
            if kernel.resumable
            else ()
        )
        for start, stop in pairwise([group_start, *splits, group_end]):
            span = slice(offsets[start], offsets[stop])
            if span.start < span.stop:
                ragged_spans = {
                    name: slice(flat[name][1][start], flat[name][1][stop])
                    for name in kernel.ragged
                }
                inputs = {
                    name: values[ragged_spans.get(name, span)]
                    for name, values in zip(kernel.inputs, columns)
                }
                outputs = _call_kernel(kernel, inputs, state)
                yield _GroupResult(
                    group_start,
                    row_indices[span][outputs.get(ROWS, slice(None))],
                    outputs,
                    state,
                )


def _find_segment_starts(times: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start row of each segment after the first. These depend only on the group, not on its batch."""
    if offsets[-1] - offsets[0] <= STINT_BARS:
        return np.empty(0, int)
    rows = np.flatnonzero((offsets[0] < offsets) & (offsets < offsets[-1]))
    rows = rows[
        times[offsets[rows] - 1].astype("datetime64[D]")
        != times[offsets[rows]].astype("datetime64[D]")
    ]
    return rows[np.diff((offsets[rows] - offsets[0]) // STINT_BARS, prepend=0) > 0]


def _call_kernel(kernel: Kernel, inputs: Columns, state: dict) -> Columns:
    """Call the kernel, keeping only its declared outputs and ``ROWS`` so intermediate arrays can be freed."""
    with np.errstate(divide="ignore", invalid="ignore"):
        outputs = kernel.step(inputs, state)
    return {
        name: values
        for name, values in outputs.items()
        if name == ROWS or name in kernel.outputs
    }


def _run_row(row: pa.RecordBatch, kernel: Kernel) -> Columns:
    inputs = {name: _flatten_column(row[name])[0] for name in kernel.inputs}
    return _call_kernel(kernel, inputs, json.loads(row[STATE_COL][0].as_py()))


def _to_arrow(outputs: list[Columns], name: str, kind: str) -> pa.Array:
    """Concatenate the output ``name`` of consecutive groups into an Arrow array of SQL type ``kind``."""
    if isinstance(outputs[0][name], pa.Array):
        return pa.concat_arrays([out[name] for out in outputs])
    if kind.startswith("array<"):
        lengths = np.concatenate(
            [[0], *(np.diff(out[ROWS], prepend=-1) for out in outputs)]
        )
        elements = _to_arrow(
            outputs, name, kind.removeprefix("array<").removesuffix(">")
        )
        return pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), elements)
    values = concatenate([out[name] for out in outputs])
    if np.ma.isMaskedArray(values):
        return pa.array(
            values.data, _ARROW_TYPES[kind], mask=np.ma.getmaskarray(values)
        )
    return pa.array(values, _ARROW_TYPES[kind], from_pandas=True)

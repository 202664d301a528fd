"""Resolve operand dependencies so that shared inputs are computed once and unused ones are skipped."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from barspark.operators.kernels import Columns
from barspark.schemas import PRICES


class Operand(NamedTuple):
    family: str
    parameters: Mapping[str, object]


class Family(NamedTuple):
    """Definition of a parameterized indicator.

    ``step(bars, state, **parameters)`` computes the next batch of bars, and ``lookback(**parameters)``
    returns the number of preceding bars it requires.

    If the family has multiple output lines, ``step`` returns them all by name and the parameter named by
    ``selector`` selects one. ``bars`` contains the required ``columns`` and the operands returned by
    ``inputs(**parameters)``, under their keys. ``step`` must not mutate them, and ``lookback`` need not
    include the inputs' lookback. ``columns`` can also be a function of the parameters.

    A family that evaluates an operand on a different set of bars sets ``nested`` to that parameter's name.
    ``step`` and ``lookback`` then receive a separate graph in its place, with the operand under that name.
    """

    step: Callable[..., np.ndarray | Columns]
    lookback: Callable[..., float]
    selector: str | None = None
    columns: Sequence[str] | Callable[..., Sequence[str]] = PRICES
    inputs: Callable[..., Mapping[str, Operand]] | None = None
    nested: str | None = None


class _Line(NamedTuple):
    node: str
    selected: str | None


class _Node(NamedTuple):
    step: Callable[[Columns, dict], np.ndarray | Columns]
    inputs: Mapping[str, _Line]
    lookback: float


class OperandGraph:
    """Dependency graph of named operands, with one node per distinct family and parameter set.

    ``columns`` holds the required input columns, and ``lookback`` is the largest total along any dependency path.
    """

    def __init__(
        self, operands: Mapping[str, Operand], families: Mapping[str, Family]
    ) -> None:
        self._nodes: dict[str, _Node] = {}
        self.columns: set[str] = set()
        self._lines = {
            name: self._add(operand, families, ()) for name, operand in operands.items()
        }
        self.lookback = max((node.lookback for node in self._nodes.values()), default=0)

    def compute(
        self, bars: Columns, state: dict, wanted: Collection[str] | None = None
    ) -> dict[str, np.ndarray]:
        """Compute all operands, or only those in ``wanted``, for the next batch of bars in a series."""
        cache = {}
        lines = {
            name: line
            for name, line in self._lines.items()
            if wanted is None or name in wanted
        }
        return {
            name: self._values(line, bars, state, cache) for name, line in lines.items()
        }

    def _values(
        self, line: _Line, bars: Columns, state: dict, cache: dict
    ) -> np.ndarray:
        # A recursive closure would create a reference cycle, keeping bars and cache alive until garbage collection.
        if line.node not in cache:
            step, inputs, _ = self._nodes[line.node]
            input_values = {
                name: self._values(source, bars, state, cache)
                for name, source in inputs.items()
            }
            cache[line.node] = step(
                {**bars, **input_values}, state.setdefault(line.node, {})
            )
        return (
            cache[line.node]
            if line.selected is None
            else cache[line.node][line.selected]
        )

    def _add(
        self,
        operand: Operand,
        families: Mapping[str, Family],
        dependents: Sequence[str],
    ) -> _Line:
        if operand.family not in families:
            raise KeyError(f"unknown indicator family: {operand.family!r}")
        family = families[operand.family]
        params = dict(operand.parameters)
        selected_line = params.pop(family.selector) if family.selector else None
        node_key = operand.family + to_canonical_json(params)
        if node_key in dependents:
            raise ValueError(f"{node_key} depends on itself")
        if node_key not in self._nodes:
            if nested_param := family.nested:
                params[nested_param] = OperandGraph(
                    {nested_param: Operand(**params[nested_param])}, families
                )
                self.columns.update(params[nested_param].columns)
            sources = family.inputs(**params) if family.inputs else {}
            inputs = {
                name: self._add(source, families, [*dependents, node_key])
                for name, source in sources.items()
            }
            if (node_lookback := family.lookback(**params)) < 0:
                raise ValueError(f"{node_key} has an empty window or would look ahead")
            input_lookback = max(
                (self._nodes[line.node].lookback for line in inputs.values()), default=0
            )
            self._nodes[node_key] = _Node(
                partial(family.step, **params), inputs, node_lookback + input_lookback
            )
            self.columns.update(
                family.columns(**params) if callable(family.columns) else family.columns
            )
        return _Line(node_key, selected_line)


def to_canonical_json(params: Mapping[str, object]) -> str:
    return json.dumps(params, sort_keys=True, separators=(",", ":"))

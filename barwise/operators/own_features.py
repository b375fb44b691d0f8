"""A user's own features, with windows and built on each other, next to the catalogue's."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.features import available_features, feature_frame
from barwise.operators.labels import lead_values
from barwise.operators.long_windows import Rolling, exponential_mean, rolling
from barwise.operators.series import POS
from barwise.session import materialize

BAR_VALUES = ("open", "high", "low", "close", "volume")


@dataclass(frozen=True)
class Formula:
    """``build`` makes the feature of a row from the columns of ``inputs``, in this order."""

    inputs: tuple[str, ...]
    build: Callable[..., Column]


@dataclass(frozen=True)
class Earlier:
    """The value of ``of`` so many ``rows`` earlier."""

    of: str
    rows: int


@dataclass(frozen=True)
class Exponential:
    """The adjusted exponential mean of ``of`` with this ``span``."""

    of: str
    span: float


Definition = Formula | Earlier | Exponential | Rolling


def inputs_of(definition: Definition) -> tuple[str, ...]:
    return definition.inputs if isinstance(definition, Formula) else (definition.of,)


@dataclass
class OwnFeatures:
    """Definitions by name. They may use bar columns, catalogue features and each other, in any order."""

    definitions: dict[str, Definition] = field(default_factory=dict)

    def register(self, name: str, definition: Definition) -> None:
        if name in self.definitions or name in available_features() or name in BAR_VALUES:
            raise ValueError(f"feature {name} is already defined")
        self.definitions[name] = definition

    def steps(self, names: Sequence[str]) -> tuple[list[str], list[list[str]]]:
        """Catalogue features that ``names`` need, and the own features in groups that only need earlier groups."""
        graph, open_names, catalogue = {}, list(names), []
        while open_names:
            name = open_names.pop()
            if name in self.definitions and name not in graph:
                graph[name] = inputs_of(self.definitions[name])
                open_names += graph[name]
            elif name in available_features() and name not in catalogue:
                catalogue.append(name)
            elif name not in (*graph, *catalogue, *BAR_VALUES):
                raise ValueError(f"unknown feature name: {name}")
        order = TopologicalSorter({name: [i for i in needs if i in graph] for name, needs in graph.items()})
        try:
            order.prepare()
        except CycleError as error:
            raise ValueError(f"features defined through themselves: {', '.join(error.args[1])}") from None
        groups = []
        while order.is_active():
            groups.append(sorted(order.get_ready()))
            order.done(*groups[-1])
        return catalogue, groups

    def add_to(self, bars: DataFrame, names: Sequence[str], keys: Sequence[str] = ("symbol",)) -> DataFrame:
        """``bars`` with the features ``names``, own or from the catalogue; no row is dropped.

        One blocked pass computes all catalogue features. The own ones follow group by
        group: windows of one length share a pass, and formulas need none.
        """
        keys = list(keys)
        catalogue, groups = self.steps(names)
        # Columns of own features carry a number, as names that differ only in case are different features.
        column = {name: f"_own{k}" for k, name in enumerate(self.definitions)}
        at = lambda name: column.get(name, name)
        rows = materialize(feature_frame(bars, sorted(catalogue), keys))
        for group in groups:
            chosen = {name: self.definitions[name] for name in group}
            windows = {at(name): Rolling(d.statistic, at(d.of), d.rows) for name, d in chosen.items() if isinstance(d, Rolling)}
            rows = rolling(rows, windows, keys) if windows else rows
            for name, d in chosen.items():
                if isinstance(d, Formula):
                    rows = rows.withColumn(at(name), d.build(*[F.col(f"`{at(i)}`") for i in d.inputs]))
                elif isinstance(d, Earlier):
                    rows = lead_values(rows, at(d.of), [-d.rows], keys, POS, prefix="_back_").withColumnRenamed(f"_back_{-d.rows}", at(name))
                elif isinstance(d, Exponential):
                    rows = exponential_mean(rows, at(d.of), at(name), span=d.span, keys=keys)
            rows = materialize(rows) if any(not isinstance(d, Formula) for d in chosen.values()) else rows
        return rows.select(*[c for c in bars.columns if c != POS], *[F.col(f"`{at(name)}`").alias(name) for name in dict.fromkeys(names)])

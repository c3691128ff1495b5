"""Named metrics over semantic models, grouped by any reachable dimension.

A semantic model is a DataFrame plus its entities (join keys), dimensions,
default time column and measures. A metric is either one measure (simple) or
the quotient of two metrics taken after aggregation (ratio). A request names
metrics and group-by items:

* ``metric_time__<grain>``: the measure model's default time column cut to a
  grain (day, week, month, quarter, year);
* ``<entity>__<dimension>``: a dimension of the measure model itself, or of
  the model where that entity is primary, joined on the entity's key;
* ``<entity>__<time dimension>__<grain>``: a time dimension cut to a grain.

Only the models a request needs are joined, each once, and always from the
measure side with a left join on a key that is primary on the other side, so
measures are never multiplied by a one-to-many join. Filters name the same
items and apply before aggregation; Catalyst pushes them down to the scans.
Everything is one DataFrame plan: Spark parses, optimises and runs it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.functions.ratios import safe_ratio
from tagmart.functions.time import GRAINS, truncate_to

METRIC_TIME = "metric_time"


@dataclass(frozen=True)
class Measure:
    """An aggregate over one expression of its model: ``sum``,
    ``count_distinct`` or ``count_true`` (rows where a condition holds)."""
    name: str
    agg: str
    expr: str

    def column(self, source: str) -> Column:
        """The aggregate over the column holding this measure's input."""
        value = F.col(source)
        if self.agg == "sum":
            return F.sum(value)
        if self.agg == "count_distinct":
            return F.count_distinct(value)
        if self.agg == "count_true":
            return F.count_if(value)
        raise ValueError(f"unknown aggregation {self.agg!r} for measure {self.name}")


@dataclass(frozen=True)
class SemanticModel:
    """A table with its entities, dimensions, default time and measures."""
    name: str
    frame: DataFrame
    primary_entity: str
    entities: dict[str, str]
    dimensions: dict[str, str] = field(default_factory=dict)
    time_dimensions: dict[str, str] = field(default_factory=dict)
    default_time: str | None = None
    measures: dict[str, Measure] = field(default_factory=dict)


@dataclass(frozen=True)
class Metric:
    """A simple metric (one measure) or a ratio of two metrics."""
    name: str
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None

    @property
    def is_ratio(self) -> bool:
        """Whether the metric divides two metrics."""
        return self.numerator is not None


class MetricQueryError(ValueError):
    """A request that the semantic models cannot answer."""


GROUPED_BY = "grouped_by"

_ITEM = re.compile(r"\b([a-z][a-z0-9_]*?__[a-z0-9_]+)\b")
_QUOTED = re.compile(r"'(?:[^']|'')*'|\"(?:[^\"]|\"\")*\"")


def filter_items(where: str | None) -> list[str]:
    """The group-by style items a filter names (quoted literals skipped)."""
    return _ITEM.findall(_QUOTED.sub("''", where or ""))


class SemanticLayer:
    """A set of semantic models and metrics that can answer requests."""

    def __init__(self, models: Sequence[SemanticModel], metrics: Sequence[Metric]):
        self.models = {m.name: m for m in models}
        self.metrics = {m.name: m for m in metrics}
        self._measure_home: dict[str, SemanticModel] = {}
        for model in models:
            for measure in model.measures:
                self._measure_home[measure] = model
        for measure in self._measure_home:
            # Every measure is queryable by name, as a simple metric of itself.
            self.metrics.setdefault(measure, Metric(measure, measure=measure))

    # -- resolution -------------------------------------------------------
    def measures_of(self, metric: str) -> list[str]:
        """The measures a metric is computed from."""
        if metric not in self.metrics:
            raise MetricQueryError(f"unknown metric {metric!r}")
        m = self.metrics[metric]
        if m.is_ratio:
            return self.measures_of(m.numerator) + self.measures_of(m.denominator)
        return [m.measure]

    def _home_of(self, metric: str) -> SemanticModel:
        homes = {self._measure_home[x].name for x in self.measures_of(metric)}
        if len(homes) != 1:
            raise MetricQueryError(f"metric {metric!r} mixes models {sorted(homes)}")
        return self.models[homes.pop()]

    def _resolve_item(self, fact: SemanticModel, item: str) -> tuple[SemanticModel | None, Column]:
        """The model to join (None for the measure model itself) and the
        column an item stands for, qualified by its model's name."""
        parts = item.split("__")
        if parts[0] == METRIC_TIME:
            if len(parts) != 2 or parts[1] not in GRAINS:
                raise MetricQueryError(f"bad time item {item!r}; grains: {GRAINS}")
            if not fact.default_time:
                raise MetricQueryError(f"model {fact.name} has no default time")
            return None, truncate_to(parts[1], F.col(f"{fact.name}.{fact.default_time}"))
        if len(parts) not in (2, 3):
            raise MetricQueryError(f"bad group-by item {item!r}")
        entity, dim = parts[0], parts[1]
        grain = parts[2] if len(parts) == 3 else None
        if grain is not None and grain not in GRAINS:
            raise MetricQueryError(f"bad grain in {item!r}; grains: {GRAINS}")
        for model in self._candidates(fact, entity):
            joined = None if model is fact else model
            if grain is None and dim in model.dimensions:
                return joined, F.col(f"{model.name}.{model.dimensions[dim]}")
            if dim in model.time_dimensions:
                col = F.col(f"{model.name}.{model.time_dimensions[dim]}")
                return joined, (truncate_to(grain, col) if grain else col)
        raise MetricQueryError(f"{item!r} is not reachable from model {fact.name}")

    def _candidates(self, fact: SemanticModel, entity: str) -> list[SemanticModel]:
        """Models an entity's dimensions can come from: the measure model's
        own dimensions belong to its primary entity; any entity it holds can
        reach the model where that entity is primary."""
        if entity not in fact.entities:
            return []
        out = [fact] if entity == fact.primary_entity else []
        out += [m for m in self.models.values()
                if m is not fact and m.primary_entity == entity]
        return out

    # -- evaluation -------------------------------------------------------
    def _one_fact(self, fact: SemanticModel, metrics: Sequence[str], group_by: Sequence[str],
                  where: str | None, subtotals: bool = False) -> DataFrame:
        items = list(group_by)
        where_items = [x for x in filter_items(where) if x not in items]
        joins: dict[str, SemanticModel] = {}
        cols: dict[str, Column] = {}
        for item in items + where_items:
            model, col = self._resolve_item(fact, item)
            if model is not None:
                joins[model.name] = model
            cols[item] = col
        measures = []
        for metric in metrics:
            for m in self.measures_of(metric):
                if m not in measures:
                    measures.append(m)
        frame = fact.frame.select(
            "*", *[F.expr(fact.measures[m].expr).alias(f"__in_{m}") for m in measures])
        frame = frame.alias(fact.name)
        for model in joins.values():
            key = model.entities[model.primary_entity]
            fact_key = fact.entities[model.primary_entity]
            other = model.frame.alias(model.name)
            frame = frame.join(other, F.col(f"{fact.name}.{fact_key}")
                               == F.col(f"{model.name}.{key}"), "left")
        frame = frame.select(*[c.alias(name) for name, c in cols.items()],
                             *[F.col(f"__in_{m}") for m in measures])
        if where:
            frame = frame.where(F.expr(where))
        values = [fact.measures[m].column(f"__in_{m}").alias(m) for m in measures]
        if subtotals:
            values.append(F.concat_ws(",", *[F.when(F.grouping(item) == 0, item) for item in items]).alias(GROUPED_BY))
        agg = (frame.cube(*items) if subtotals else frame.groupBy(*items)).agg(*values)
        return agg.select(*([GROUPED_BY] if subtotals else []), *items, *[self._metric_column(x) for x in metrics])

    def _metric_column(self, metric: str) -> Column:
        return self._metric_expr(metric).alias(metric)

    def _metric_expr(self, metric: str) -> Column:
        m = self.metrics[metric]
        if m.is_ratio:
            return safe_ratio(self._metric_expr(m.numerator), self._metric_expr(m.denominator))
        return F.col(m.measure)

    def query(self, metrics: Sequence[str], group_by: Sequence[str] = (),
              where: str | None = None, order_by: Sequence[str] = (),
              limit: int | None = None, subtotals: bool = False) -> DataFrame:
        """Answer one request: the group-by items, then the metrics, in the
        order given. ``order_by`` names items or metrics, ``-`` meaning
        descending (ascending puts NULLs first, descending last).

        With ``subtotals``, the metrics are also given for every subset of the
        items, none included. A first column ``grouped_by`` names the subset of
        each row, which tells a subtotal from a NULL value.
        """
        metrics = list(metrics)
        by_home: dict[str, list[str]] = {}
        for metric in metrics:
            by_home.setdefault(self._home_of(metric).name, []).append(metric)
        if len(by_home) == 1:
            fact = self.models[next(iter(by_home))]
            out = self._one_fact(fact, metrics, group_by, where, subtotals)
        elif subtotals:
            raise MetricQueryError("subtotals need metrics of one model")
        else:
            out = self._across_facts(by_home, group_by, where)
            out = out.select(*group_by, *metrics)
        if order_by:
            out = out.orderBy(*[F.col(o[1:]).desc_nulls_last() if o.startswith("-")
                                else F.col(o).asc_nulls_first() for o in order_by])
        if limit is not None:
            out = out.limit(limit)
        return out

    def _across_facts(self, by_home: dict[str, list[str]], group_by: Sequence[str],
                      where: str | None) -> DataFrame:
        """Metrics of several facts: each fact aggregated on its own, then
        matched on the shared time items with a full outer join."""
        bad = [g for g in group_by if not g.startswith(METRIC_TIME + "__")]
        if not group_by or bad or (where and any(
                not x.startswith(METRIC_TIME + "__") for x in filter_items(where))):
            raise MetricQueryError(
                "metrics from different models share only metric_time; group by a "
                f"metric_time grain and nothing else (got {list(group_by)}, where={where!r})")
        parts = [self._one_fact(self.models[home], ms, group_by, where)
                 for home, ms in by_home.items()]
        out = parts[0]
        for part in parts[1:]:
            out = out.join(part, list(group_by), "full_outer")
        return out

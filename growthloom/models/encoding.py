"""Feature encoding: numeric columns followed by one-hot encoded categorical columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthloom.functions.sql import (
    alias_expressions,
    array_sql,
    finite_sql,
    level_code_sql,
    literal,
    quoted,
)
from growthloom.operators.levels import collect_distinct_levels


@dataclass(frozen=True)
class FeatureSpace:
    """Features defined by ``measures`` (numeric or boolean columns) and categorical ``levels``.

    Non-finite measures are imputed with ``missing``. Within Spark, each categorical column is stored as an
    integer code and is one-hot encoded only inside tasks and in saved tables. Levels set to None can be
    inferred from data with ``completed_from``.
    """

    measures: Sequence[str]
    levels: Mapping[str, Sequence | None] = field(default_factory=dict)
    missing: float | None = 0.0

    @property
    def names(self) -> list[str]:
        """Ordered feature names. Indicators are named ``<column>_<level>``."""
        indicators = [
            f"{column}_{str(level).lower() if isinstance(level, bool) else level}"
            for column, levels in self.levels.items()
            for level in levels
        ]
        return [*self.measures, *indicators]

    @property
    def boundaries(self) -> list[int]:
        """End offsets of the measures and of each one-hot group. The last offset is the feature count."""
        return np.cumsum([len(self.measures), *map(len, self.levels.values())]).tolist()

    @property
    def measure_sql(self) -> list[str]:
        """SQL expressions that convert each measure to a double."""
        return [finite_sql(name, self.missing) for name in self.measures]

    @property
    def compact_columns(self) -> list[str]:
        """Column names for the compact encoding: one per measure, then one per categorical column."""
        return [f"_x{index}" for index in range(len(self.measures) + len(self.levels))]

    @property
    def headers(self) -> list[str]:
        """``names`` sanitised as column names, unique under Spark's case-insensitive resolution."""
        headers: dict[str, str] = {}
        for name in self.names:
            header = re.sub(r"\W+", "_", name)
            while header.casefold() in headers:
                header += "_"
            headers[header.casefold()] = header
        return list(headers.values())

    def completed_from(self, df: DataFrame) -> FeatureSpace:
        """Return a copy with any unspecified levels inferred from the distinct values in ``df``."""
        inferred = {
            name: collect_distinct_levels(df, name)
            for name, levels in self.levels.items()
            if levels is None
        }
        return replace(self, levels={**self.levels, **inferred})

    def encode(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the compact encoding of ``df``, followed by ``extra_exprs``."""
        codes = [
            level_code_sql(column, levels) for column, levels in self.levels.items()
        ]
        return df.selectExpr(
            *alias_expressions(
                dict(zip(self.compact_columns, [*self.measure_sql, *codes]))
            ),
            *extra_exprs,
        )

    def one_hot(
        self, df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """One-hot encode ``df`` into ``headers``, between the passthrough columns ``before`` and ``after``."""
        indicators = [
            f"int({quoted(column)} <=> {literal(level)})"
            for column, levels in self.levels.items()
            for level in levels
        ]
        features = alias_expressions(
            dict(zip(self.headers, [*self.measure_sql, *indicators]))
        )
        return df.selectExpr(*map(quoted, before), *features, *map(quoted, after))

    def with_nearest(
        self,
        df: DataFrame,
        centres: Sequence[Sequence[float]],
        output_column: str,
        distance_name: str | None = None,
    ) -> DataFrame:
        """Add the index of the nearest centre (lowest on ties) and, optionally, its Euclidean distance."""
        distances = [
            f"named_struct('distance', {self._distance_sql(np.asarray(centre, float))}, 'number', {index})"
            for index, centre in enumerate(centres)
        ]
        output_exprs = {output_column: "_nearest.number"}
        if distance_name:
            output_exprs[distance_name] = "sqrt(greatest(_nearest.distance, 0D))"
        nearest_df = self.encode(df, "*").withColumn(
            "_nearest", F.expr(f"array_min({array_sql(distances)})")
        )
        return nearest_df.selectExpr(
            *map(quoted, df.columns), *alias_expressions(output_exprs)
        )

    def offset_sql(self, origin: Sequence[float]) -> list[str]:
        """Build SQL expressions that subtract ``origin`` from the measures of a compact row."""
        return [
            f"({column} - {literal(value)})"
            for column, value in zip(self.compact_columns, origin)
        ]

    def _distance_sql(self, centre: np.ndarray) -> str:
        """Build SQL for a compact row's squared distance to ``centre``, looking up categorical terms by code."""
        numeric_centre, *categorical_centres, _ = np.split(centre, self.boundaries)
        terms = [f"{offset} * {offset}" for offset in self.offset_sql(numeric_centre)]
        for code_column, proportions in zip(
            self.compact_columns[len(numeric_centre) :], categorical_centres
        ):
            distance_by_code = proportions @ proportions + np.concatenate(
                [[0.0], 1 - 2 * proportions]
            )
            terms.append(f"{literal(distance_by_code)}[{code_column}]")
        return " + ".join(terms)

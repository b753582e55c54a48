"""Computed columns, which are derived on read from other columns of the same row instead of being stored.

Hashes compress poorly, so a single hash key can take more space than the rest of its row. The table and its
SQL view expose a computed column like any other, and it is only evaluated when selected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import quote_identifier
from starsift.sources.schemas import Columns, to_ddl


@dataclass(frozen=True)
class ComputedColumns:
    """The SQL expression for each computed column, and the ``hidden`` columns stored only as inputs to them."""

    formulas: Mapping[str, str] = field(default_factory=dict)
    hidden: Columns = field(default_factory=dict)

    def sql(self, name: str) -> str:
        """Return a column's SQL expression if it is computed, or its quoted name otherwise."""
        return self.formulas.get(name, quote_identifier(name))

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read Parquet directories with the full schema, deriving the computed columns that weren't written."""
        if not self.formulas:
            return spark.read.schema(schema).parquet(*paths)
        hidden_fields = StructType.fromDDL(to_ddl(self.hidden)) if self.hidden else []
        physical_schema = StructType(
            [
                column
                for column in (*schema, *hidden_fields)
                if column.name not in self.formulas
            ]
        )
        projection = [
            F.expr(self.sql(column.name)).alias(column.name, metadata=column.metadata)
            for column in schema
        ]
        return spark.read.schema(physical_schema).parquet(*paths).select(projection)


NO_COMPUTED_COLUMNS = ComputedColumns()

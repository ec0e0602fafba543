"""Schema contracts that define which kinds of schema drift are allowed and which fail a load."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.schema import Schema, is_type_compatible
from quayside.runtime import create_small_df


@dataclass(frozen=True)
class Contract:
    """The mode (``evolve`` or ``freeze``) for new tables, new columns and type mismatches. Unset means ``evolve``."""

    tables: str | None = None
    columns: str | None = None
    data_type: str | None = None

    def __post_init__(self) -> None:
        if not set(asdict(self).values()) <= {None, "evolve", "freeze"}:
            raise ValueError(f"a rule must be 'evolve' or 'freeze': {self}")

    def overridden_by(self, other: Contract) -> Contract:
        """Return a copy with the rules set in ``other`` taking precedence, e.g. a table's over its source's."""
        return Contract(
            **{
                rule: getattr(other, rule) or mode
                for rule, mode in asdict(self).items()
            }
        )

    @property
    def frozen_rules(self) -> list[str]:
        """The rules set to ``freeze``, which fail a load when violated."""
        return [rule for rule, mode in asdict(self).items() if mode == "freeze"]

    def forbids(self, rule: Column) -> Column:
        """Return whether schema drift under ``rule`` fails a load."""
        return rule.isin(self.frozen_rules)


def find_schema_drift(cells_df: DataFrame, schema: Schema) -> DataFrame:
    """Return the cells (or cell counts) that do not conform to ``schema``, with the contract ``rule`` that applies.

    The rule is ``tables`` for an unknown table, ``columns`` for an unknown or untyped column, and ``data_type``
    for an incompatible value. Nulls never count as drift. The schema is safe to broadcast because its size is
    checked as it evolves.
    """
    spark = cells_df.sparkSession
    tables_df = create_small_df(
        spark,
        [(name, True) for name in schema.tables],
        "table_name string, _known boolean",
    )
    columns_df = schema.to_columns(spark).selectExpr(
        "table_name", "column_name", "data_type AS _stored"
    )
    rule = (
        F.when(F.col("_known").isNull(), "tables")
        .when(F.col("_stored").isNull(), "columns")
        .when(~is_type_compatible(F.col("value_type"), F.col("_stored")), "data_type")
    )
    return (
        cells_df.filter("value_type IS NOT NULL")
        .join(F.broadcast(tables_df), "table_name", "left")
        .join(F.broadcast(columns_df), ["table_name", "column_name"], "left")
        .withColumn("rule", rule)
        .filter("rule IS NOT NULL")
        .drop("_known", "_stored")
    )

"""Dictionary-encode long string IDs as integers for operations that replicate each ID heavily."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrank.operators.ranking import with_global_row_number
from tillrank.operators.skew import lookup_join
from tillrank.session import materialize


@dataclass(frozen=True)
class Codes:
    """A materialized lookup ``table`` from string ``_id`` to ``_code``; None for non-string IDs."""

    table: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, column: str, ordered: bool = False) -> "Codes":
        """Assign a code to each distinct ID. If ``ordered``, codes preserve the IDs' sort order."""
        if dict(df.dtypes)[column] != "string":
            return cls(None)
        ids = df.select(F.col(column).alias("_id")).distinct()
        if ordered:
            return cls(with_global_row_number(ids, ["_id"], "_code"))
        return cls(
            materialize(ids.withColumn("_code", F.monotonically_increasing_id()))
        )

    def encode(self, df: DataFrame, column: str, how: str = "inner") -> DataFrame:
        """Replace IDs with codes. Unknown IDs are dropped, or become null with a 'left' join."""
        return self._swap(df, column, "_id", "_code", how)

    def decode(self, df: DataFrame, column: str, how: str = "inner") -> DataFrame:
        return self._swap(df, column, "_code", "_id", how)

    def _swap(
        self, df: DataFrame, column: str, from_col: str, to_col: str, how: str
    ) -> DataFrame:
        if self.table is None:
            return df
        joined = lookup_join(
            df, self.table.withColumnRenamed(from_col, column), column, how
        )
        return joined.withColumn(column, F.col(to_col)).select(*df.columns)

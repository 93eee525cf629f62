"""Per-row binary search in a small sorted array, without a join or a shuffle."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SortedLookup:
    """Structs in ascending order. They are sent with every task, so callers must limit the size."""

    values: list[dict]
    data_type: ArrayType

    @classmethod
    def collect(cls, df: DataFrame, struct_col: Column) -> Self:
        """Collect and sort the non-null values of a struct column, keeping duplicates."""
        collected_df = df.agg(F.array_sort(F.collect_list(struct_col)).alias("values"))
        values_json = collected_df.select(F.to_json("values", _JSON_OPTIONS)).first()[0]
        return cls(
            json.loads(values_json), collected_df.schema["values"].dataType.toNullable()
        )

    def count_up_to(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the number of lookup entries less than or equal to ``value``; 0 if it is null.

        This is a binary search with one projection per level, which Spark compiles into the scan.
        A higher-order function would be interpreted and is several times slower.
        """
        search_key = value.cast(self.data_type.elementType)
        result_df = df.withColumns({"_sought": search_key, output_col: F.lit(0)})
        for level in reversed(range(len(self.values).bit_length())):
            stride = 1 << level
            pivots_json = F.lit(json.dumps(self.values[stride - 1 :: 2 * stride]))
            pivot = F.get(
                F.from_json(pivots_json, self.data_type, _JSON_OPTIONS),
                F.col(output_col),
            )
            next_bit = F.when(pivot <= F.col("_sought"), 1).otherwise(0)
            result_df = result_df.withColumn(
                output_col, F.col(output_col) * 2 + next_bit
            )
        return result_df.drop("_sought")

"""Model persistence, so a model trained in one run can be applied in later runs."""

from dataclasses import fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from minutegauge.sources.tables import (
    create_single_row_df,
    create_table_reader,
    write_table,
)


class TableBackedModel:
    """Base class for model dataclasses whose fields are DataFrames and numeric scalars."""

    def save(self, root: str) -> None:
        """Write each field as a Parquet table under `root`, which must not already hold a model."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        spark = next(
            v.sparkSession for v in values.values() if isinstance(v, DataFrame)
        )
        for name, value in values.items():
            if not isinstance(value, DataFrame):
                value = create_single_row_df(spark, lit(value).alias(name))
            write_table(value, f"{root}/{name}", overwrite=False)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Load a model previously saved under `root`."""
        values = {}
        for field in fields(cls):
            df = create_table_reader(spark, "parquet").load(f"{root}/{field.name}")
            values[field.name] = df if field.type is DataFrame else df.first()[0]
        return cls(**values)

"""Writers for named job outputs under a user-specified folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named outputs. Each write overwrites only the output with that name."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write Parquet and read it back, so that downstream actions do not recompute the input."""
        df.write.mode("overwrite").parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV and read it back. Every file has a header, even if there are no rows."""
        df.write.mode("overwrite").csv(self.path(name), header=True)
        return df.sparkSession.read.csv(
            self.path(name), df.schema, header=True, enforceSchema=False
        )

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines, including null fields, and read it back."""
        df.write.mode("overwrite").json(self.path(name), ignoreNullFields=False)
        return df.sparkSession.read.json(self.path(name), df.schema)

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write a single string column as text, one value per line, dropping nulls."""
        lines.dropna().write.mode("overwrite").text(self.path(name))

"""Table schemas and constraints. Parquet doesn't enforce constraints, so the operators do."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession


class DynamicDefault(Enum):
    """Default values that are evaluated at write time."""

    NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column definition: Spark SQL type, constraints and default value."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: bool | str | DynamicDefault | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the key.

    `unique` lists additional columns with a unique constraint. A `delivered` table arrives as
    Parquet in the data directory; other tables only exist once a job has written them.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    delivered: bool = True

    @classmethod
    def internal(cls, name: str, /, **types: str) -> "Table":
        """Define a job's internal table, without constraints, from column names and types."""
        return cls(
            name, tuple(Field(*column) for column in types.items()), delivered=False
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in order, and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        columns = (
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.fields
        )
        return spark.range(0).selectExpr(*columns).limit(0)


def get_table_name(table: Table | str) -> str:
    """Return the table name, given either a `Table` or a name."""
    return table if isinstance(table, str) else table.name

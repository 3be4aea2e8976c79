"""Typed scans of the marketplace tables.

Each table lives at ``<root>/<table>.parquet`` (a file or a folder of part
files). The file schema is compared with the declared one before the scan, so a
column of another type fails loudly instead of being silently widened or
nulled. The scan itself uses the declared schema, which lets Catalyst prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_schema(name: str, found: StructType, declared: StructType) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"missing column {field.name}")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = set(found_types) - {f.name for f in declared.fields}
    if extra:
        problems.append(f"undeclared columns {sorted(extra)}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_checked: set[str] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema, failing on a type mismatch.

    The stored schema is checked once per path and process.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if path not in _checked:
        _check_schema(name, spark.read.parquet(path).schema, declared)
        _checked.add(path)
    return spark.read.schema(declared).parquet(path)


def load_tables(
    spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """Typed scans of the named tables (all ten by default), keyed by table name."""
    return {name: read_table(spark, root, name) for name in names}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, repeated rows counted.

    The counts are global aggregates of each scan (Parquet answers them from
    footers), combined with ``unionByName`` into one small frame.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_marketplace_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all ten tables with their declared schemas and report their row counts."""
    return table_row_counts(load_tables(spark, root))


def table_job(analysis: Callable[..., DataFrame], *tables: str) -> Callable[..., DataFrame]:
    """Turn an analysis over DataFrames into a job over a folder of tables.

    The job reads the named tables from ``root`` in the order the analysis
    takes them and passes any keyword parameters through.
    """

    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        frames = load_tables(spark, root, tables)
        return analysis(*(frames[t] for t in tables), **params)

    run.__name__ = f"run_{analysis.__name__}"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Read {', '.join(tables)} under ``root`` and run ``{analysis.__name__}``."
    return run

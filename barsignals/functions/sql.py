"""Helpers for using SQL expression strings with the DataFrame API.

Expressions are built as strings because the plans here have hundreds of terms: a string reaches
the JVM in one call, while a ``Column`` tree costs several calls for every operator.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType


def double(value: float) -> str:
    """Format a double literal. Spark SQL would parse a bare ``0.05`` as a decimal."""
    return f"{float(value)!r}D"


def array(items: Iterable) -> str:
    return f"array({', '.join(map(str, items))})"


def struct(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"


def quote_columns(names: Iterable[str]) -> list[str]:
    """Escape and backtick-quote column names for use in SQL expressions."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return f"(abs({value}) < double('Infinity'))"


def estimate_table_bytes(df: DataFrame, condition: str = "true") -> str:
    """Build an aggregate that estimates the rows' size in memory, including strings and arrays."""
    field_sizes = map(
        _estimate_value_bytes,
        quote_columns(df.columns),
        (field.dataType for field in df.schema),
    )
    return f"coalesce(sum(IF({condition}, 24L + {' + '.join(field_sizes)}, 0L)), 0L)"


def _estimate_value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"12 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        fields = (f"{value}.{name}" for name in quote_columns(kind.names))
        return " + ".join(
            [
                "16",
                *map(_estimate_value_bytes, fields, (field.dataType for field in kind)),
            ]
        )
    if isinstance(kind, ArrayType):
        item_size = _estimate_value_bytes("_item", kind.elementType)
        total_size = f"aggregate({value}, 0L, (_total, _item) -> _total + {item_size})"
        return f"24 + coalesce({f'{item_size}L * size({value})' if item_size.isdigit() else total_size}, 0)"
    return "8"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys``, which may be ``expression AS name``, and aggregate."""
    return df.groupBy(*map(F.expr, keys)).agg(*to_aliased_columns(aggregates))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, partially aggregating before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    payload = quote_columns(name for name in value_columns if name not in order_by)
    max_rows = aggregate(df, keys, _row=f"max({struct([*order_by, *payload])})")
    return max_rows.select(
        *keys, *(f"_row.{name}" for name in quote_columns(value_columns))
    )

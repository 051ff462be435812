"""The size of a table's rows in memory.

The size of its files says nothing about that: Parquet can hold millions of ids in a few kilobytes.
But each file's footer counts its rows, its array elements and the bytes of its texts. That bounds
every selection of rows and columns without a job. Any other table is measured when asked for.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    TimestampType,
)

from halfstar.functions.formulas import sql_name
from halfstar.storage import files

WORD_BYTES = 8
# With more files than this, a job is quicker than reading their footers one by one.
MOST_FOOTERS = 16

_IN_ONE_WORD = (
    IntegralType | FloatType | DoubleType | BooleanType | DateType | TimestampType
)
_FLAT = StringType | BinaryType


def size_upper_bound(table: DataFrame) -> int | None:
    """No less than ``measured_bytes``, if the footers of a few files tell; otherwise None."""
    origins = _resolve_source_columns(table)
    wide = [
        (f.dataType, name)
        for f, name in zip(table.schema, origins or ())
        if _is_variable_width(f)
    ]
    if origins is None or any(name is None for _, name in wide):
        return None
    groups = files.read_row_group_metadata(table, MOST_FOOTERS)
    if groups is None:
        return None
    extras = [
        _row_group_variable_bytes(group, name, kind)
        for group in groups
        for kind, name in wide
    ]
    n_rows = sum(group.getRowCount() for group in groups)
    return None if None in extras else n_rows * _fixed_row_bytes(table) + sum(extras)


def measured_bytes(table: DataFrame) -> int:
    """About the bytes that all rows take in memory, from one pass over them."""
    extras = (
        _variable_bytes_expr(sql_name(field.name), field.dataType)
        for field in table.schema
    )
    row_bytes = " + ".join([f"{_fixed_row_bytes(table)}L", *extras])
    return table.selectExpr(f"sum({row_bytes})").collect()[0][0] or 0


def _fixed_row_bytes(table: DataFrame) -> int:
    return WORD_BYTES * (1 + len(table.schema))


def _is_variable_width(field: StructField) -> bool:
    return not isinstance(field.dataType, _IN_ONE_WORD)


def _is_numeric_array(kind: DataType) -> bool:
    return isinstance(kind, ArrayType) and isinstance(kind.elementType, _IN_ONE_WORD)


def _variable_bytes_expr(value: str, kind: DataType) -> str:
    """A formula for the bytes that a value takes besides its word in the row."""
    if isinstance(kind, _IN_ONE_WORD):
        return "0"
    if isinstance(kind, _FLAT):
        return f"coalesce(octet_length({value}), 0)"
    if _is_numeric_array(kind):
        return f"{WORD_BYTES}L * (2 + coalesce(array_size({value}), 0))"
    if isinstance(kind, MapType) and isinstance(kind.keyType, _IN_ONE_WORD):
        entry = f"{2 * WORD_BYTES} + {_variable_bytes_expr('entry', kind.valueType)}"
        entries = f"aggregate(map_values({value}), 0L, (size, entry) -> size + {entry})"
        return f"{3 * WORD_BYTES} + coalesce({entries}, 0)"
    return f"{WORD_BYTES}L + coalesce(octet_length(string({value})), 0)"


def _row_group_variable_bytes(row_group, name: str, kind: DataType) -> int | None:
    """The sum of ``_extra_bytes`` over a row group's column, if its writer has recorded enough."""
    chunks = row_group.getColumns()
    own = (
        c
        for c in map(chunks.get, range(chunks.size()))
        if c.getPath().toArray()[0] == name
    )
    chunk = next(own, None)
    if chunk is not None and _is_numeric_array(kind):
        return WORD_BYTES * (2 * row_group.getRowCount() + chunk.getValueCount())
    statistics = (
        chunk.getSizeStatistics() if chunk and isinstance(kind, _FLAT) else None
    )
    # A count that the writer left out reads as 0.
    return (
        statistics and statistics.getUnencodedByteArrayDataBytes().orElse(None)
    ) or None


def _resolve_source_columns(table: DataFrame) -> list[str | None] | None:
    """If a table only filters and projects Parquet files: each column's name there, if any."""
    plan, origins = table._jdf.queryExecution().optimizedPlan(), table.columns
    if plan.nodeName() == "Project":
        outputs = plan.projectList()
        plan, origins = plan.child(), [
            _source_column_name(outputs.apply(n)) for n in range(len(origins))
        ]
    if plan.nodeName() == "Filter":
        plan = plan.child()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return origins if is_scan else None


def _source_column_name(output) -> str | None:
    value = output.child() if output.nodeName() == "Alias" else output
    return value.name() if value.nodeName() == "AttributeReference" else None

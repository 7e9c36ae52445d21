"""Convert loosely typed values to named, typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import get
from pyspark.sql.types import StructType

from aerolake.functions.parsing import choice_to_string, cast_to_schema, lenient_cast


def array_to_columns(df: DataFrame, array_col: str, schema: StructType) -> DataFrame:
    """Replace ``array_col`` with one typed column per field of ``schema``, matched by position.

    Elements may be scalars or structs with one field per type. Missing or unparseable elements
    become null, extra elements are ignored, and no rows are dropped.
    """
    element_type = df.schema[array_col].dataType.elementType
    columns = {
        field.name: lenient_cast(
            choice_to_string(get(array_col, idx), element_type), field.dataType
        )
        for idx, field in enumerate(schema)
    }
    return df.withColumns(columns).drop(array_col)


def resolve_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to its types, including nested fields.

    Use this for fields that mix integers, decimals and strings. Other columns are unchanged, and
    no rows are dropped.
    """
    source_schema = df.schema
    return df.withColumns(
        {
            f.name: cast_to_schema(f.name, source_schema[f.name].dataType, f.dataType)
            for f in schema
        }
    )

"""Detect schema drift by profiling the fields and types in the raw weather files."""

from __future__ import annotations

import json
import sys
from collections import Counter
from typing import NoReturn

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, udf
from pyspark.sql.types import ArrayType

from aerolake.schemas import LONG, STRING, struct

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "double",
    type(None): "null",
}
_FIELD_COUNTS_TYPE = ArrayType(
    struct(field_path=STRING, json_type=STRING, occurrences=LONG)
)


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _count_fields(body: str) -> list[tuple[str, str, int]]:
    """Count occurrences of each (field path, JSON type) pair in one document's records."""
    try:
        records = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return []
    if not isinstance(records, list):
        return []
    counts: Counter[tuple[str, str]] = Counter()
    stack = [
        field
        for record in records
        if isinstance(record, dict)
        for field in record.items()
    ]
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    # Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode.
    return [
        (path.encode(errors="replace").decode(), json_type, n)
        for (path, json_type), n in counts.items()
    ]


def profile_fields(files: DataFrame) -> DataFrame:
    """Return value counts, file counts and the first and last run per field path and JSON type.

    A path with mixed types has multiple rows. The run range reveals added or removed fields.

    This uses a Python UDF because built-in functions cannot recurse to arbitrary depth.
    Each file is pre-aggregated to one row per path and type before the shuffle.
    """
    count_fields_udf = udf(_count_fields, _FIELD_COUNTS_TYPE, useArrow=True)
    return (
        files.select("run_at", inline(count_fields_udf("body")))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("files"),
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
        )
    )

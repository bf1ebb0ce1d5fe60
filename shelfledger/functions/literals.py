"""Embed small constants, such as a sheet layout, in a query plan."""

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import StructType


def date_literal(day: date) -> Column:
    """Build a date literal that, unlike ``lit``, is also correct for mistyped years before 1583."""
    return expr(f"DATE '{day}'")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a typed array literal.

    The result is a single expression regardless of length, which keeps query plans small for
    sheets with hundreds of columns. Empty and all-null arrays retain their element type.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def records_literal(records: Iterable[Sequence], schema: str) -> Column:
    """Build a struct array literal from tuples and a DDL schema like ``"code string, n int"``."""
    struct = StructType.fromDDL(schema)
    return array_literal(
        (dict(zip(struct.names, r)) for r in records), struct.simpleString()
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    return spark.tvf.inline(records_literal(records, schema))

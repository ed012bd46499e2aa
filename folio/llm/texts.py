"""Running a Python function over the texts of a column, in Arrow batches, beside whatever other columns there are."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def per_text(function: Callable, fields: str):
    """A column function that gives `function`'s result for each text as a struct of `fields`.

    `function` gets a row's values (a text, or None, and whatever other columns are passed)
    and returns a tuple in the order of `fields` (a DDL list such as ``"n long, hit boolean"``). It is marked as non-deterministic only so that
    Spark runs it once, also when a filter and a projection both use its result.
    """
    schema = StructType.fromDDL(fields)
    kind = to_arrow_type(schema)

    def batch(*values: pa.Array) -> pa.Array:
        rows = [function(*(x.as_py() for x in row)) for row in zip(*values)]
        columns = list(zip(*rows)) if rows else [()] * len(kind)
        return pa.StructArray.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, kind)], fields=list(kind))

    return F.arrow_udf(batch, returnType=schema, functionType=F.ArrowUDFType.SCALAR).asNondeterministic()


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """A name like each of `names` that no column of `df` has, for columns that only a step in between needs."""
    longest = max(map(len, df.columns), default=0)
    return [f"_{name}".ljust(longest + 1, "_") for name in names]

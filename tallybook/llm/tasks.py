"""Apply a Python function to a text column using an Arrow UDF."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_texts(
    texts: Column, function: Callable[[str], Any], result_type: str
) -> Column:
    """Apply `function` to each text, treating null as "". Texts are converted from Arrow to Python one at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(
            (function(text.as_py() or "") for text in batch),
            arrow_type,
            size=len(batch),
        )

    return F.arrow_udf(apply, spark_type)(texts)

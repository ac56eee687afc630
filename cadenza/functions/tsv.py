"""Tab-separated encoding of values for bulk export.

Null is ``\\N``; booleans are 1 or 0; timestamps are ``YYYY-MM-DD HH:MM:SS`` with fractions
dropped; in strings a backslash, tab, line feed and carriage return are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"


def escape_text(col: Column) -> Column:
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def encode(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(dtype, T.TimestampNTZType):
        # The value's own text, not a rendering through the session time zone (which would
        # move wall-clock times that a daylight-saving change skips); fractions dropped.
        text = F.substring(col.cast("string"), 1, 19)
    elif isinstance(dtype, T.TimestampType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.StringType):
        text = escape_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL))


def tsv_line(df_schema: T.StructType, columns: list[str]) -> Column:
    fields = {f.name: f.dataType for f in df_schema.fields}
    return F.concat_ws("\t", *[encode(F.col(c), fields[c]) for c in columns])

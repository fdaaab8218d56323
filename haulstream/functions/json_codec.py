"""Decoding message values against a fixed schema and encoding rows as JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Timestamps in published messages: UTC, always three fraction digits, 'Z'.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
JSON_WRITE_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"}

# Neither 'text' in single quotes nor NaN and Infinity are JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_text(value: Column | str) -> Column:
    """The message value as text; binary values are read as UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object (``{}`` included).

    Null, empty, cut-off, non-JSON and non-object values (arrays, bare
    strings, ``null``) give false.
    """
    parsed = _parse(text, StructType([StructField("_", StringType())]))
    return F.coalesce(parsed["v"].isNotNull() & parsed["end"].isNotNull(), F.lit(False))


def _parse(text: Column, schema: StructType) -> Column:
    """Parse as the first of two members, ``v``; ``end`` is null if anything but one whole JSON value stands there.

    Text after the value could pass for more members (``{...},"x":1``), so text with a comma after a closing
    brace must also be the only element when read as an array.
    """
    whole = StructType([StructField("v", schema), StructField("end", IntegerType())])
    alone = ~text.rlike(r"\}\s*,") | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.from_json(F.when(alone, F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))), whole, STRICT_JSON)


def decode_json(df: DataFrame, schema: StructType, value_col: str = "value",
                keep: Sequence[str] = (), valid_col: str | None = None) -> DataFrame:
    """Decode ``value_col`` with a fixed schema and flatten it; no inference.

    Field names match exactly (case counts), extra fields are ignored, a
    missing or wrongly typed field is null, and a value that is not a JSON
    object gives a row of nulls. Bad messages are kept, not filtered.
    ``keep`` names input columns carried in front of the decoded fields;
    ``valid_col`` adds whether the value is one well-formed JSON object.

    The decoded struct is expanded through a one-element ``inline`` so the
    text is parsed once per record: filters on decoded fields stay above
    the parse instead of being pushed below it as one re-parse per field.
    """
    parsed = df.select(*keep, F.inline(F.array(_parse(json_text(value_col), schema))).alias("_v", "_end"))
    valid = F.col("_v").isNotNull() & F.col("_end").isNotNull()
    fields = [F.when(F.col("_end").isNotNull(), F.col("_v")[name]).alias(name) for name in schema.fieldNames()]
    return parsed.select(*keep, *fields, *([valid.alias(valid_col)] if valid_col else []))


def encode_json(df: DataFrame, columns: Sequence[str] | None = None, name: str = "value") -> DataFrame:
    """Pack the columns (all by default, in order) into one JSON text column.

    Null members are left out, so an all-null row gives ``{}``; nested
    structs such as a window stay nested; timestamps are written in UTC
    with millisecond precision; non-ASCII characters are not escaped.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_WRITE_OPTIONS).alias(name))

"""Typed values out of JSON text: an absent key, an explicit null and a value of the wrong type stay apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO 8601; a time without a zone is taken as UTC.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
PLAIN_KINDS = {T.LongType: "BIGINT", T.IntegerType: "BIGINT", T.StringType: "STRING", T.BooleanType: "BOOLEAN"}


def whole_json(text: Column) -> Column:
    """The JSON value that ``text`` holds, as a variant; null for broken JSON and for text after the value."""
    # The parser ignores what follows a value. Set before another element, only a whole value gives two elements.
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.get(F.transform(F.filter(F.array(pair), lambda p: F.size(p) == 2), lambda p: p[0]), F.lit(0))


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("ARRAY"), F.lit(False))


@dataclass
class JsonField:
    """One key of a JSON object: its typed value, whether the key is absent, and whether its value has another type."""

    value: Column
    absent: Column
    wrong: Column


def json_field(value: Column, name: str, dtype: T.DataType, text: Column | None = None) -> JsonField:
    """Key ``name`` of the object ``value`` as ``dtype``: numbers must be whole and unquoted, times ISO text.

    With ``text``, the key's value as JSON text, any value will do, and the field is its compact JSON.
    """
    found = F.try_variant_get(value, f"$.{name}", "variant")
    kind = F.schema_of_variant(found)
    if text is not None:
        typed = F.when(kind == "STRING", F.to_json(found)).otherwise(text)
    elif type(dtype) in PLAIN_KINDS:
        typed = F.when(kind == PLAIN_KINDS[type(dtype)], F.try_variant_get(found, "$", dtype.simpleString()))
    elif isinstance(dtype, (T.DateType, T.TimestampType)):
        written = F.when(kind == "STRING", F.try_variant_get(found, "$", "string"))
        if isinstance(dtype, T.DateType):
            typed = F.when(written.rlike(ISO_DATE), written.try_cast("date"))
        else:
            zoned = F.when(written.rlike(r"(Z|[+-]\d{2}:?\d{2})$") & written.contains(":"), written).otherwise(F.concat(written, F.lit("Z")))
            typed = F.when(written.rlike(ISO_TIME), zoned.try_cast("timestamp"))
    else:
        typed = F.try_variant_get(found, "$", dtype.simpleString())
    return JsonField(typed, found.isNull(), found.isNotNull() & (kind != "VOID") & typed.isNull())

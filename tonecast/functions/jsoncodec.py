"""Encoding and decoding of the JSON records that travel through the message broker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tonecast import schemas

_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def utf8_text(value: Column | str) -> Column:
    """Binary message value as text; invalid UTF-8 sequences become U+FFFD."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object (not an array, scalar, empty or broken record)."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


# Ids are numbers whose digits are kept as text; all other text fields must be JSON strings.
_ID_FIELDS = ("tweet_id", "user_id")
_TEXT_FIELDS = [f.name for f in schemas.PARSED_POST.fields
                if isinstance(f.dataType, StringType) and f.name not in _ID_FIELDS]
_PARSED = StructType([StructField(f.name, VariantType() if f.name in _TEXT_FIELDS else f.dataType)
                      for f in schemas.PARSED_POST.fields])


def decode_post(value: Column | str) -> Column:
    """Parse a broker value; ``post_field`` reads the fields of the result.

    Unknown fields are ignored and missing ones are null. A value that is not a JSON object gives
    a struct of nulls: ``from_json`` yields null fields for arrays, scalars and broken records.
    Used bare, so the optimizer can prune the parse to the fields a query reads."""
    return F.from_json(utf8_text(value), _PARSED, _JSON_OPTIONS)


def post_field(parsed: str, name: str) -> Column:
    """A field of the parsed post in column ``parsed``. A wrongly typed one is null while the rest
    is kept, so a number or an object is no text."""
    field = F.col(f"{parsed}.{name}")
    if name not in _TEXT_FIELDS:
        return field
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def encode_record(*cols: Column | str) -> Column:
    """One JSON object per row with null fields written out, as the indexer expects."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

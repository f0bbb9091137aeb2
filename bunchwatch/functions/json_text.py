"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
parsed as the first element of a two-element array. The second element is a random sentinel that
the input cannot forge, and it is reached only if the first element spans the entire input.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

VARIANT_ROOT = "$[0]"

_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one complete JSON object, returning null for any other input.

    A type mismatch nulls only the affected field. ``from_json`` recovers from some syntax errors
    in the same way, so the few records it flags as corrupt get a second syntax check.
    """
    item_schema = StructType(list(schema)).add(_END_SENTINEL, BooleanType())
    wrapper_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped = _wrap_with_sentinel(text)
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_END_SENTINEL}":'), wrapped, F.lit("}")),
        wrapper_schema,
        _OPTIONS,
    )

    def extract_object(result: Column) -> Column:
        items = result[_END_SENTINEL]
        well_formed = result[_CORRUPT_RECORD_COLUMN].isNull() | (
            F.json_array_length(wrapped) == 2
        )
        return F.when(
            F.get(items, 1)[_END_SENTINEL] & well_formed,
            items[0].dropFields(_END_SENTINEL),
        )

    return _let(parsed, extract_object)


def parse_variant(text: Column) -> Column:
    """Parse one complete JSON value into a variant, returning null for any other input.

    The value stays in its wrapper array, at ``VARIANT_ROOT``, because extracting it would
    require a full copy.
    """

    def validate_sentinel(items: Column) -> Column:
        return F.when(
            F.try_variant_get(items, f"$[1].{_END_SENTINEL}", "boolean"), items
        )

    return _let(F.try_parse_json(_wrap_with_sentinel(text)), validate_sentinel)


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so ``body`` can reuse it without re-evaluating it."""
    return F.transform(F.array(value), body)[0]

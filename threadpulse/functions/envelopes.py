"""JSON envelopes of the raw and scored topics.

Decoding uses ``from_json`` with an explicit schema; generic re-encoding of
arbitrary objects uses the VARIANT type so nested keys and JSON nulls survive
untouched. Only whole objects count: text before or behind one makes it malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schemas

TRANSPORT_FIELDS = ("host", "port", "@timestamp", "@version")

_ANY_OBJECT = T.MapType(T.StringType(), T.VariantType())


def utf8_text(value: Column) -> Column:
    """Binary message value as text; null unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _only_object(text: Column, kind: T.DataType) -> Column:
    """The text decoded as one JSON object; null if it is anything else.

    The parser overlooks text behind a value. So the object is read as the only
    element of an array, where a second value or other text is an error, and the
    text must also be whole as the value of a key, where a stray ``]`` is one.
    """
    options = {"allowSingleQuotes": "false"}
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), options)
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v struct<>", options)["v"].isNotNull()
    # An array of one names the result, so that the text is parsed once.
    return F.get(F.transform(F.array(decoded), lambda a: F.when((F.size(a) == 1) & whole, F.get(a, F.lit(0)))), F.lit(0))


def decode_envelope(value: Column, data_schema=schemas.ENVELOPE_DATA) -> Column:
    """The ``data`` struct of a ``{"data": {...}}`` message.

    Null when the value is null, not UTF-8, malformed, not an object, or its
    ``data`` is missing, null or not an object. JSON numbers in string fields
    become their text; unknown keys vanish.
    """
    envelope = T.StructType([T.StructField("data", data_schema)])
    return _only_object(utf8_text(value), envelope).getField("data")


def decode_flat(value: Column, schema: T.StructType = schemas.SCORED_MESSAGE) -> Column:
    """A flat JSON value decoded with ``schema``; null unless it is one JSON object in UTF-8."""
    return _only_object(utf8_text(value), schema)


def evaluate_once(df, keep, **exprs):
    """Select ``keep`` plus the named expressions, each evaluated once per row.

    The expressions are produced by a generator, which the optimizer does not
    inline into later filters, so an expensive parse is not repeated by a
    filter pushed beneath it. One row in gives exactly one row out.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return _only_object(text, T.StructType([])).isNotNull()


def drop_top_level_keys(text: Column, keys=TRANSPORT_FIELDS) -> Column:
    """Re-encode a JSON object without the given top-level keys.

    Everything else is kept, including repeated keys, nested keys of the same
    names and JSON nulls. Null when the text is not one JSON object.
    """
    kept = F.map_filter(_only_object(text, _ANY_OBJECT), lambda k, v: ~k.isin(list(keys)))
    return F.to_json(kept)


def encode_envelope(data: Column) -> Column:
    """Wrap a document struct as ``{"data": {...}}`` with nulls written as null."""
    return F.to_json(F.struct(data.alias("data")), {"ignoreNullFields": "false"})


def encode_flat(*cols: Column) -> Column:
    """Flat JSON of the given columns with null fields left out (``{}`` if all null)."""
    return F.to_json(F.struct(*cols))


def document_payload(time_text: Column) -> Column:
    """Struct of the ten normalized document fields, with the time already rendered as text."""
    cols = []
    for name in schemas.DOCUMENT_FIELDS:
        cols.append(time_text.alias(name) if name == "document_time" else F.col(name).alias(name))
    return F.struct(*cols)

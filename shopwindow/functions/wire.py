"""The JSON wire format between the ingest job and the streaming counter.

A message is a UTF-8 JSON object ``{event_time, event_type, product_id,
category_id, user_id}`` with the ids as JSON integers and no key. Decoding reads
the four fields the counter needs as text, whatever their JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwindow.functions.util import as_col
from shopwindow.schemas import DECODED_FIELDS, WIRE_COLUMNS

_END = "_end_of_payload"  # key of an element put behind the payload, to see where it ends
_PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in [*DECODED_FIELDS, _END]]))

# Spark turns 1.10 into 1.1 when it reads a number as text, so such numbers are quoted first. The pattern goes on
# from where it last matched, over strings as a whole, so that it never changes what stands inside one.
_FRACTION = r"[0-9][.eE][-+0-9]"
_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*[,}\]])")


def payload_text(value) -> Column:
    """Binary payload to text, byte for byte as UTF-8; null stays null."""
    return as_col(value).cast("string")


def decode_event(text) -> Column:
    """Parse a JSON payload into a struct of the four event fields as text.

    A JSON string gives its content with escapes decoded; a number gives its
    digits as written; JSON null or an absent key gives null; other keys are
    ignored; keys match case-sensitively. A payload that is not one complete JSON
    object (null, empty, truncated, an array or a bare value) gives a null struct.

    Spark's parser stops after the first value and would ignore what follows. So
    the payload is parsed as the first of two elements, of which the second is
    known; both must be there, and nothing else.
    """
    text = as_col(text)
    text = F.when(text.rlike(_FRACTION), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}": 1}}]')), _PAYLOAD_SCHEMA,
                           {"allowSingleQuotes": "false"})
    whole = lambda found: (F.size(found) == 2) & F.try_element_at(found, F.lit(2))[_END].isNotNull()
    # The lambda names the parsed elements, so that they are parsed once though used three times.
    return F.transform(F.array(elements), lambda found: F.when(whole(found), found[0].dropFields(_END)))[0]


def decode_fields(text) -> Column:
    """The four event fields of a JSON payload as a multi-column generator.

    Use as ``df.select(decode_fields(c).alias(*DECODED_FIELDS))``. Same rules
    as ``decode_event``; a payload that is not one complete JSON object gives null
    in all four fields. A later filter on a field cannot be pushed beneath the
    parse.
    """
    return F.inline_outer(F.array(decode_event(text)))


def encode_event(*columns) -> Column:
    """The wire message for one event row as UTF-8 JSON bytes.

    Null fields are left out of the object; 64-bit ids are written as exact
    JSON integers.
    """
    names = list(columns) or WIRE_COLUMNS
    return F.to_json(F.struct(*[as_col(c) for c in names]),
                     {"ignoreNullFields": "true"}).cast("binary")

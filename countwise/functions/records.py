"""Record decoding and encoding: delimited lines and probe JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.functions.text import col_of
from countwise.functions.times import epoch_seconds_floor, seconds_to_timestamp
from countwise.schemas import PROBE_RECORD_FIELDS

# ISO-8601 instants with a zone offset ('Z', +hh:mm, +hhmm or +hh); seconds and fraction optional.
ISO_WITH_OFFSET = ["yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][.SSS]" + offset for offset in ("XXX", "X")]

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_INTEGER_TYPES) | type_name.startswith("DECIMAL") | (type_name == "DOUBLE") | (
        type_name == "FLOAT")


def _number_literal(text: Column, name: str, value: Column) -> Column:
    """The literal text of a JSON number member, as written in the payload.

    A nested object may have a member of the same name, so the literal is the
    first one that stands for the decoded ``value``."""
    pattern = r'[{,]\s*"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    literals = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    return F.get(F.filter(literals, lambda literal: literal.try_cast("double") == value), F.lit(0))


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value: a parser stops after the first, so
    what follows shows only inside an array and an object."""
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    return F.coalesce((F.size(listed) == 1) & member.isNotNull(), F.lit(False))


def decode_probe_json(text: str | Column, parsed: Column | None = None) -> tuple[Column, list[Column]]:
    """Decode probe JSON text into the 19 record fields.

    Returns ``(is_object, fields)``: ``is_object`` is true when the text is
    one JSON object; ``fields`` are the 19 typed record columns.  String
    fields take JSON strings as they are and JSON numbers as their literal
    text; ``id`` and ``terminal_fieldstrenth`` take JSON integers within 32
    bits; coordinates take JSON numbers; ``capture_time`` takes a JSON
    integer as epoch seconds or ISO-8601 text with a zone offset.  Anything
    else is NULL.  ``parsed`` is the text as a variant, if a column holds it:
    otherwise each field parses the text anew.
    """
    text = col_of(text)
    v = F.try_parse_json(text) if parsed is None else parsed
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & _is_one_value(text)
    fields = []
    for name, dtype in PROBE_RECORD_FIELDS:
        jtype = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
        if name == "capture_time":
            said = F.try_variant_get(v, f"$.{name}", "string")
            value = (F.when(jtype.isin(*_INTEGER_TYPES),
                            seconds_to_timestamp(F.try_variant_get(v, f"$.{name}", "bigint")))
                     .when(jtype == "STRING",
                           F.coalesce(*[F.try_to_timestamp(said, F.lit(form)) for form in ISO_WITH_OFFSET])))
        elif isinstance(dtype, T.StringType):
            value = (F.when(jtype == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
                     .when(_is_number(jtype), _number_literal(text, name, F.try_variant_get(v, f"$.{name}", "double"))))
        elif isinstance(dtype, T.IntegerType):
            value = F.when(jtype.isin(*_INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "int"))
        elif isinstance(dtype, T.DoubleType):
            value = F.when(_is_number(jtype), F.try_variant_get(v, f"$.{name}", "double"))
        else:
            raise TypeError(f"no decoder for {name}: {dtype}")
        fields.append(value.cast(dtype).alias(name))
    return is_object, fields


def decode_probe_payloads(messages: DataFrame, payload: str = "payload",
                          keep: tuple[str, ...] = ("msg_offset", "publish_time")) -> DataFrame:
    """Decode binary probe payloads; adds ``reject_reason`` (NULL when accepted).

    A payload is accepted when it is valid UTF-8 holding one JSON object and
    its decoded mac, capture_time and lng_lat are all non-NULL.
    """
    raw = F.col(payload)
    text = F.when(F.is_valid_utf8(raw), raw.cast("string"))
    decoded = messages.select(*keep, text.alias("__text")).withColumn("__parsed", F.try_parse_json("__text"))
    is_object, fields = decode_probe_json(F.col("__text"), F.col("__parsed"))
    decoded = decoded.select(*keep, "__text", is_object.alias("__is_object"), *fields)
    reason = (F.when(F.col("__text").isNull(), F.lit("payload missing or not UTF-8"))
              .when(~F.col("__is_object"), F.lit("not one JSON object"))
              .when(F.col("mac").isNull(), F.lit("mac missing"))
              .when(F.col("capture_time").isNull(), F.lit("capture_time missing or unusable"))
              .when(F.col("lng_lat").isNull(), F.lit("lng_lat missing")))
    return decoded.withColumn("reject_reason", reason).drop("__text", "__is_object")


def probe_record_json(df: DataFrame) -> Column:
    """One JSON object of the 19 record fields; NULL fields left out.

    ``capture_time`` is written as an integer of epoch seconds.
    """
    members = [epoch_seconds_floor(name).alias(name) if name == "capture_time" else F.col(name)
               for name, _ in PROBE_RECORD_FIELDS]
    return F.to_json(F.struct(*members))

"""Parsing of event-time text, locations and JSON payment records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.schemas import PAYMENT_COLUMNS, PAYMENT_SCHEMA

# Accepted event-time text: date, 'T' or one space, time, an optional
# fraction of up to six digits and an optional trailing 'Z'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"


def parse_event_time(text: Column) -> Column:
    """Event-time text to a UTC timestamp; any other form, or an impossible date, gives null."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.rtrim(text, F.lit("Z")).try_cast("timestamp"))


def parse_event_time_ntz(text: Column) -> Column:
    """Same rule as :func:`parse_event_time`, as a zone-less date-time (session must be UTC)."""
    return parse_event_time(text).cast("timestamp_ntz")


def city_of(location: Column) -> Column:
    """Text before the first ', ' (the whole text when there is none)."""
    return F.get(F.split(location, ", "), 0)


def country_of(location: Column) -> Column:
    """Text between the first and second ', '; null without ', '."""
    return F.get(F.split(location, ", "), 1)


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (an empty object counts)."""
    return decode_payment(text).isNotNull()


def decode_payment(text: Column) -> Column:
    """Decode a JSON payment record into a struct of the nine payment fields.

    A field that is missing, JSON null or of the wrong JSON type is null on
    its own; text that is not one JSON object gives a null struct, so all
    nine fields read as null.  Unknown fields are ignored.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Inside brackets, text after the object is a second element or an error, unless
    # it begins with the closing bracket.  That is an error inside braces.
    records = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYMENT_SCHEMA), strict)
    in_braces = F.from_json(F.concat(F.lit('{"record":'), text, F.lit("}")), "record string", strict)
    whole = ~F.contains(text, F.lit("]")) | in_braces["record"].isNotNull()
    # A lambda's argument is computed once, so the text is parsed once.
    single = F.filter(F.array(records), lambda found: (F.size(found) == 1) & whole)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def payment_fields(struct_col: str) -> list[Column]:
    """The nine payment columns out of a decoded struct column."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in PAYMENT_COLUMNS]

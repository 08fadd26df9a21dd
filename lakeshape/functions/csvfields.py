"""CSV text as Spark column expressions.

Rules: fields are separated by commas; a field that starts with a double
quote runs to its closing quote and may hold commas and line breaks; a
doubled quote inside it stands for one quote; the enclosing quotes are
removed.  A quote inside an unquoted field is an ordinary character.  A quote
that the record never closes groups nothing: its field ends at the next comma,
and the quote is left out.

Text that holds no quote is told apart by a plain search; the rest is
regular-expression work inside the JVM.  Possessive quantifiers (``*+``) make the quoted-field pattern linear: inside quotes a
doubled quote is always an escaped quote and a lone quote always closes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A closed quoted field, then any text up to the next comma.
_QUOTED = r'"(?:[^"]|"")*+"[^,]*'
# A field as it appears in a record: quoted, or any run of non-commas.
_FIELD = f"(?:{_QUOTED}|[^,]*)"
# Zero or more complete fields, each followed by its comma, from a field start.
# Possessive, so a line of any number of fields is matched without recursion.
_LEADING_FIELDS = r'(?:(?:"(?:[^"]|"")*+"[^,]*|[^",][^,]*|),)*+'
# A quoted field opened and not closed before the end of the text.
_OPEN_QUOTE_TO_END = r'"(?:[^"]|"")*+\z'

# Text that, read from a field start, ends inside an open quoted field.
ENDS_IN_QUOTE_FROM_OUTSIDE = "^" + _LEADING_FIELDS + _OPEN_QUOTE_TO_END
# Text that, read from inside an open quoted field, still ends inside one.
ENDS_IN_QUOTE_FROM_INSIDE = (
    r'^(?:[^"]|"")*+(?:\z|"[^,]*,' + _LEADING_FIELDS + _OPEN_QUOTE_TO_END + ")"
)


def ends_in_quote(line: Column, starts_inside: bool) -> Column:
    """True when ``line`` ends inside an open quoted field.

    ``starts_inside`` says whether the line itself begins inside a quoted
    field opened on an earlier line.
    """
    pattern = ENDS_IN_QUOTE_FROM_INSIDE if starts_inside else ENDS_IN_QUOTE_FROM_OUTSIDE
    # A line without quotes ends as it begins, which needs no pattern.
    return F.when(~line.contains('"'), F.lit(starts_inside)).otherwise(F.coalesce(line.rlike(pattern), F.lit(False)))


def has_lone_quote(line: Column) -> Column:
    """True when ``line`` holds a quote that is not one of a doubled pair, so it may open or close a field."""
    return line.contains('"') & ~F.coalesce(line.rlike(r'^(?:[^"]|"")*+\z'), F.lit(True))


def raw_fields(record: Column) -> Column:
    """The fields of a complete record as stored (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("(?s)," + f"({_FIELD})"), 1)


def unquote(field: Column, empty_quoted_as_null: bool = False) -> Column:
    """A stored field's value: quotes removed and doubled quotes undone.

    An empty unquoted field is null; an empty quoted field (``""``) is the
    empty string, or null with ``empty_quoted_as_null``.
    """
    inner = F.regexp_extract(field, r'(?s)^"((?:[^"]|"")*+)"', 1)
    rest = F.regexp_extract(field, r'(?s)^"(?:[^"]|"")*+"(.*)$', 1)
    closed = field.rlike(r'(?s)^"(?:[^"]|"")*+"')
    quoted_value = F.when(closed, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(
        F.replace(F.substring(field, 2, 1 << 30), F.lit('""'), F.lit('"')))
    value = F.when(field.startswith('"'), quoted_value).otherwise(F.nullif(field, F.lit("")))
    if empty_quoted_as_null:
        value = F.nullif(value, F.lit(""))
    return value


def parse_fields(record: Column, empty_quoted_as_null: bool = False) -> Column:
    """A complete record as an array of field values."""
    # Without quotes every comma separates fields, so no pattern is needed.
    plain = F.transform(F.split(record, ","), lambda f: F.nullif(f, F.lit("")))
    quoted = F.transform(raw_fields(record), lambda f: unquote(f, empty_quoted_as_null))
    return F.when(~record.contains('"'), plain).otherwise(quoted)

"""Text and byte helpers for record payloads and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD, never an error.

    NULL stays NULL.  The cast itself does not validate, so the repair step
    keeps one bad record from failing a job under ANSI mode.
    """
    return F.make_valid_utf8(as_col(c).cast("string"))


def decode_utf8_or_empty(c: str | Column) -> Column:
    """As :func:`decode_utf8`, with a NULL payload read as an empty line."""
    return F.coalesce(decode_utf8(c), F.lit(""))


def is_valid_utf8(c: str | Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL input)."""
    return F.is_valid_utf8(as_col(c).cast("string"))


def byte_length(c: str | Column) -> Column:
    """Payload length in bytes (``octet_length`` of the binary value)."""
    return F.octet_length(as_col(c))


def is_null_or_empty(c: str | Column) -> Column:
    """True for a NULL payload or a payload of zero bytes."""
    col = as_col(c)
    return col.isNull() | (F.octet_length(col) == 0)


def closed_json(text: Column, end: Column) -> Column:
    """An array of ``text`` and ``end``, which show whether a reader took in all of the text.

    JSON readers stop after the first value, so ``{"a":1} rest`` would pass.
    Inside an array, text after the first value breaks the array or keeps the
    end out of second place.  Make ``end`` from :func:`text_mark`, which the
    text itself cannot hold.
    """
    return F.concat(F.lit("["), text, F.lit(","), end, F.lit("]"))


def text_mark(text: Column) -> Column:
    """The text's own checksum, as text."""
    return F.xxhash64(text).cast("string")


def json_object(c: str | Column) -> Column:
    """The text as a VARIANT if it is one JSON object and nothing else, else NULL; parsed once."""
    text = as_col(c)
    mark = text_mark(text)
    both = F.array(F.try_parse_json(closed_json(text, mark)))

    def first(v: Column) -> Column:
        item = F.variant_get(v, "$[0]", "variant")
        whole = F.try_variant_get(v, "$[1]", "string") == mark
        return F.when(whole & F.schema_of_variant(item).startswith("OBJECT<"), item)

    return F.get(F.transform(both, first), 0)


def literal_split(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping inner and trailing empty fields.

    Spark's ``split`` takes a regular expression, so the separator is quoted.
    NULL input splits like an empty string, giving one empty field.
    """
    return F.split(F.coalesce(as_col(c), F.lit("")), _quote(sep), -1)


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)


def quote_regex(text: str) -> str:
    """Escape ``text`` so that it matches itself in a Java regular expression."""
    return _quote(text)

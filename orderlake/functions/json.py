"""JSON payload expressions.

Payloads are parsed once into Spark's VARIANT type with ``try_parse_json``:
unparsable text (cut-short values, text after the value) becomes NULL instead of
failing the task, and members are then read with ``try_variant_get``, which
yields NULL both for a missing member and for a JSON null.  Everything stays
inside the JVM and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The substring the order repair stream looks for (no blank after the colon).
NULL_STATUS_MARKER = '"status":null'

# Follows a payload while it is parsed; no payload holds this text.
END_MARKER = "end-of-payload-6f1d2c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: str | Column) -> Column:
    """UTF-8 bytes of a record key or value as a string; NULL stays NULL."""
    return _col(c).cast("string")


def parse_payload(text: str | Column) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON or NULL gives NULL.

    Spark's parser stops after the first complete value.  The text is parsed as
    the first element of a list that ends with a marker: if anything follows its
    value, the marker isn't the second element.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{END_MARKER}"]')))
    complete = (F.try_variant_get(whole, "$[1]", "string") == END_MARKER) & ~_col(text).contains(END_MARKER)
    return F.when(complete, F.try_variant_get(whole, "$[0]", "variant"))


def is_json_object(text: str | Column, parsed: str | Column) -> Column:
    """True when the text parsed and is a JSON object (not an array or scalar).

    Never NULL: a NULL value or invalid JSON gives false.
    """
    return F.coalesce(
        _col(parsed).isNotNull() & _col(text).rlike(r"^\s*\{"), F.lit(False)
    )


def _path(member: str) -> str:
    return f"$.{member}"


def member_text(parsed: str | Column, member: str) -> Column:
    """A top-level member as text: strings unquoted, numbers printed; NULL
    when the member is missing, JSON null, or the payload did not parse."""
    return F.try_variant_get(_col(parsed), _path(member), "string")


def has_member(parsed: str | Column, member: str) -> Column:
    """True when the object has the member at top level, even as JSON null."""
    return F.coalesce(
        F.try_variant_get(_col(parsed), _path(member), "variant").isNotNull(), F.lit(False)
    )


def member_is_null(parsed: str | Column, member: str) -> Column:
    """True when the member is present with the JSON value null."""
    return F.coalesce(
        F.is_variant_null(F.try_variant_get(_col(parsed), _path(member), "variant")), F.lit(False)
    )


def null_status_marker(text: str | Column) -> Column:
    """The plain substring test for a null status; NULL text gives NULL.

    Deliberately textual: it misses ``"status": null`` with a blank and can
    match a nested member.  ``member_is_null`` is the parsed alternative.
    """
    return _col(text).contains(NULL_STATUS_MARKER)


def decode_columns(parsed: str | Column, columns: Sequence[tuple[str, str]]) -> list[Column]:
    """One column per ``(name, spark_type)``, read from the same-named top-level
    member; a missing member, JSON null or unconvertible value gives NULL."""
    return [
        F.try_variant_get(_col(parsed), _path(name), dtype).alias(name)
        for name, dtype in columns
    ]


def to_record_json(*cols: str | Column) -> Column:
    """Serialise columns as one compact JSON object, leaving NULL members out."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))

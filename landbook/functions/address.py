"""Address cleaning, the property key and property IDs, as column expressions.

A property is identified by five parts: primary name (PAON), secondary name
(SAON), street, locality and the outward code of its postcode.  The inward
code, town, district and county are left out so that a renumbered postcode or
a renamed town does not split one property into two.

All functions return ``Column`` objects so the work stays inside whole-stage
generated code; there is no Python UDF on this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key part names in key order.
KEY = ["paon", "saon", "street", "locality", "outcode"]

# Raw text columns that lose their commas during cleaning.  District and
# county keep theirs.
COMMA_FREE = ["paon", "saon", "street", "locality", "town_city"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: str | Column) -> Column:
    """Missing text is the empty string: NULL and '' are treated alike."""
    return F.coalesce(_col(c), F.lit(""))


def without_commas(c: str | Column) -> Column:
    """Delete every comma; nothing is trimmed and the case is kept."""
    return F.translate(text(c), ",", "")


def outward_code(postcode: str | Column) -> Column:
    """Postcode text before its first space, all of it if there is none."""
    return F.substring_index(text(postcode), " ", 1)


def with_property_key(df: DataFrame) -> DataFrame:
    """Add the cleaned key parts and cleaned town to a price-paid frame.

    ``paon``, ``saon``, ``street``, ``locality`` and ``town_city`` are
    replaced by their comma-free versions (those present), ``postcode``
    becomes '' when missing, and ``outcode`` is added.
    """
    present = set(df.columns)
    cleaned = {c: without_commas(c) for c in COMMA_FREE if c in present}
    cleaned["postcode"] = text("postcode")
    cleaned["outcode"] = outward_code("postcode")
    return df.withColumns(cleaned)


def with_stored_key(df: DataFrame) -> DataFrame:
    """Key parts of a stored property row.

    Stored address parts were cleaned when the property was created, so they
    are only normalised for NULL; the outward code comes from ``Postcode``.
    """
    return df.withColumns(
        {
            "paon": text("PAON"),
            "saon": text("SAON"),
            "street": text("Street"),
            "locality": text("Locality"),
            "outcode": outward_code("Postcode"),
        }
    )


def key_string(*parts: str | Column) -> Column:
    """The five key parts joined by commas, as staged between load steps."""
    cols = [text(p) for p in (parts or KEY)]
    return F.concat_ws(",", *cols)


def has_usable_outcode(outcode: str | Column = "outcode") -> Column:
    """An outward code of at least two characters; shorter means no postcode."""
    return F.length(_col(outcode)) >= 2


def format_property_id(outcode: str | Column, seq: str | Column) -> Column:
    """``<outward code>-<n>`` with n zero-padded to at least four digits.

    ``format_string`` pads but never truncates, so 10000 stays 10000.
    """
    return F.format_string("%s-%04d", _col(outcode), _col(seq).cast("long"))


def id_number(property_id: str | Column) -> Column:
    """The number after the last '-' of a property ID; NULL if not digits."""
    return F.substring_index(_col(property_id), "-", -1).try_cast("long")


def id_outcode(property_id: str | Column) -> Column:
    """The outward code part of a property ID: text before its last '-'."""
    pid = _col(property_id)
    tail = F.substring_index(pid, "-", -1)
    return F.when(F.instr(pid, "-") > 0, pid.substr(F.lit(1), F.length(pid) - F.length(tail) - 1))


def recency(date: str | Column = "date_of_transfer", tid: str | Column = "transaction_id") -> Column:
    """Sort key of a sale: later date first, transaction id to break ties."""
    return F.struct(_col(date).alias("d"), _col(tid).alias("t"))


def id_rank(property_id: str | Column) -> Column:
    """Order of stored IDs for one key: highest number, then greatest text."""
    pid = _col(property_id)
    return F.struct(id_number(pid).alias("n"), pid.alias("id"))

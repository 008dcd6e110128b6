"""Column functions over address headers and recipient values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailframe.functions.text import _col, trim_whitespace

# One piece of an address list: commas inside double quotes, angle brackets or
# parentheses do not split, so '"Lee, Ann" <a@x>' stays whole while an unquoted
# 'LEE, ANN' gives two pieces. Bare names such as 'Ann Lee' are kept whole.
ADDRESS_PIECE = r'(?:"(?:[^"\\]|\\.)*+"|<[^<>]*+>|\([^()]*+\)|[^,])++'

_LAST_ANGLE = r"(?s)\A.*<([^<>]*)>"
_BEFORE_ANGLE = r"(?s)\A(.*)<[^<>]*>"
_HAS_ANGLE = r"<[^<>]*>"
_QUOTED = r"(?s)\A(['\"])(.*)\1\z"


def split_addresses(header: Column | str) -> Column:
    """Split an unfolded address header into trimmed, non-empty pieces as written.

    Null header gives an empty array.
    """
    pieces = F.regexp_extract_all(F.coalesce(_col(header), F.lit("")), F.lit(ADDRESS_PIECE), 0)
    return F.filter(F.transform(pieces, lambda p: trim_whitespace(p)), lambda p: p != "")


def first_address(header: Column | str) -> Column:
    """First piece of an address header, or null when it has none."""
    return F.try_element_at(split_addresses(header), F.lit(1))


def tag_recipients(pieces: Column, recipient_type: str) -> Column:
    """Turn an array of address pieces into recipient structs of one type."""
    return F.transform(
        pieces,
        lambda p: F.struct(p.alias("emailAddress"), F.lit(recipient_type).alias("recipientType")),
    )


def folded_address(address: Column | str) -> Column:
    """The text inside the last '<...>' pair when there is one, else the whole
    value; trimmed, without one pair of surrounding single or double quotes,
    in lower case."""
    a = _col(address)
    inner = F.when(a.rlike(_HAS_ANGLE), F.regexp_extract(a, _LAST_ANGLE, 1)).otherwise(a)
    return F.lower(F.regexp_replace(trim_whitespace(inner), _QUOTED, "$2"))


def address_mailbox(address: Column | str) -> Column:
    """Fold the spellings of one mailbox together: `folded_address` where it
    contains '@', else null, so bare names and directory paths drop out."""
    mailbox = folded_address(address)
    return F.when(mailbox.contains("@"), mailbox)


def address_name(address: Column | str) -> Column:
    """The name in an address, folded for comparison: the text before the last
    '<...>' pair, or the whole value without one. One pair of quotes goes, 'Lee,
    Ann' is turned around, white space becomes single and letters lower-case.
    Null where nothing is left."""
    a = _col(address)
    name = F.when(a.rlike(_HAS_ANGLE), F.regexp_extract(a, _BEFORE_ANGLE, 1)).otherwise(a)
    unquoted = F.regexp_replace(trim_whitespace(name), _QUOTED, "$2")
    turned = F.regexp_replace(unquoted, r"(?s)\A([^,]*),([^,]*)\z", "$2 $1")
    folded = F.lower(trim_whitespace(F.regexp_replace(turned, r"\s+", " ")))
    return F.when(folded != "", folded)


def address_domain(mailbox: Column | str) -> Column:
    """Text after the last '@' of a folded mailbox."""
    return F.substring_index(_col(mailbox), "@", -1)

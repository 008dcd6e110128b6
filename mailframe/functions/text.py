"""Column functions over text: extensions, blanks, trimming and word counts.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular-expression fragments. Spark evaluates regular expressions with
# java.util.regex, where \s is exactly space, tab, LF, VT, FF and CR, and
# \p{javaWhitespace} is Character.isWhitespace (Unicode space separators
# except the no-break spaces, plus tab, LF, VT, FF, CR and U+001C..U+001F).
_EXTENSION = r"\.([^./\\]*)\z"
_NOT_BLANK = r"\P{javaWhitespace}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_extension(name: Column | str) -> Column:
    """Text after the last '.' of the last path segment ('/' or '\\'), else ''.

    'a.eml' gives 'eml', 'a.eml.txt' gives 'txt', 'old.eml/' and 'README'
    give ''. Case is kept.
    """
    return F.regexp_extract(_col(name), _EXTENSION, 1)


def blank_to_null(c: Column | str) -> Column:
    """Null when the value is null, empty or only whitespace; else unchanged.

    Whitespace follows Character.isWhitespace, so a no-break space is text.
    """
    c = _col(c)
    return F.when(c.rlike(_NOT_BLANK), c)


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends; inner text unchanged."""
    return F.btrim(_col(c), F.lit("".join(map(chr, range(0x21)))))


def trim_whitespace(c: Column | str) -> Column:
    """Remove space, tab, LF, VT, FF and CR from both ends."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def word_count(body: Column | str) -> Column:
    """Number of tokens of a whitespace split that keeps a leading empty token
    and drops trailing ones.

    '' counts 1, a non-empty all-whitespace body counts 0, anything else
    counts its runs of non-whitespace plus 1 when it starts with whitespace.
    Whitespace is space, tab, LF, VT, FF and CR only. Null stays null.
    """
    b = _col(body)
    return (
        F.when(b.isNull(), F.lit(None).cast("int"))
        .when(b == "", F.lit(1))
        .when(~b.rlike(r"\S"), F.lit(0))
        .otherwise(
            F.regexp_count(b, F.lit(r"\S+")).cast("int") + b.rlike(r"\A\s").cast("int")
        )
    )


def tokenize_body(body: Column | str) -> Column:
    """The tokens that word_count counts, as an array (leading '' kept)."""
    b = _col(body)
    return F.slice(F.split(b, r"\s+"), 1, F.greatest(word_count(b), F.lit(0)))


def body_terms(body: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, as written (null body: null)."""
    return F.regexp_extract_all(_col(body), F.lit(r"\S+"), 0)


def search_terms(text: Column | str) -> Column:
    """The words of a text as searches see them, in order and in lower case: runs
    of letters, combining marks and decimal digits of any script."""
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return F.transform(runs, F.lower)


def power_of_two_bucket(n: Column | str) -> Column:
    """0 for 0, else the largest power of two not above n (n >= 1)."""
    n = _col(n)
    return F.when(n <= 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n.cast("long"))) - 1)
    )

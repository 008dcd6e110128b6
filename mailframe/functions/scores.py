"""Recipient weights and type labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailframe.functions.text import _col

# Weight of one recipient occurrence in the ranking: a direct addressee counts
# fully, a carbon or blind copy counts half, any other type (null, '', 'to')
# counts nothing. The comparison is case-sensitive.
TO_WEIGHT = 1.0
COPY_WEIGHT = 0.5


def recipient_score(recipient_type: Column | str) -> Column:
    t = _col(recipient_type)
    return (
        F.when(t == "To", F.lit(TO_WEIGHT))
        .when(t.isin("Cc", "Bcc"), F.lit(COPY_WEIGHT))
        .otherwise(F.lit(0.0))
    )


def recipient_type_label(type_code: Column | str) -> Column:
    """Mailbox recipient type code to label: 1 is 'To', 2 is 'Cc', else ''."""
    c = _col(type_code)
    return F.when(c == 1, F.lit("To")).when(c == 2, F.lit("Cc")).otherwise(F.lit(""))

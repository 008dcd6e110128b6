"""Message decoding as a Spark stage, and the field rules as Spark expressions.

`decode_entries` runs the per-file MIME decoder of `mailframe.operators.mime`
in Arrow batches (`mapInArrow`). `email_fields` then turns its raw header
strings into email-table fields with built-in expressions only:

- messageId: the text inside the outer angle brackets of the trimmed
  Message-ID value; null without brackets.
- subject and body: null when blank; otherwise kept exactly (not trimmed).
- from: the first piece of the From header (Sender when there is no From).
- recipients: To pieces, then Cc, then Bcc, each list split leniently and
  kept as written; an empty array when there are none.
- A message fails when it cannot be decoded, or when id, subject, body and
  sender are all null and it has no recipient.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.functions import blank_to_null, first_address, split_addresses, tag_recipients, trim_whitespace
from mailframe.operators.mime import RAW_FIELDS, ExtraField, decode_message
from mailframe.schema import EMAIL_COLUMNS

_BATCH_BYTES = 32 << 20
_BATCH_ROWS = 1024
_EMPTY_REASON = "no field survives decoding"


def decode_entries(entries: DataFrame, with_body: bool = True, extra: tuple[ExtraField, ...] = ()) -> DataFrame:
    """Decode the `content` column of an entry table into raw message fields
    and the `extra` ones. Callers that read headers only leave the bodies
    undecoded.

    Every other input column is passed through unchanged; rows whose content
    is null keep null raw fields and no error (callers decide what a missing
    content means). Output batches are cut by decoded bytes.
    """
    passthrough = [f for f in entries.schema.fields if f.name != "content"]
    out_schema = T.StructType(
        passthrough
        + [T.StructField(n, T.StringType(), True) for n in RAW_FIELDS]
        + [T.StructField(f.name, T.DataType.fromDDL(f.spark_type), True) for f in extra]
    )
    types = [pa.string()] * len(RAW_FIELDS) + [f.arrow_type for f in extra]
    decoded = [*RAW_FIELDS, *(f.name for f in extra)]
    names = [f.name for f in passthrough]

    def run(batches):
        arrow_schema = None
        for batch in batches:
            if arrow_schema is None:
                arrow_schema = pa.schema(
                    [batch.schema.field(n) for n in names] + list(map(pa.field, decoded, types))
                )
            content = batch.column("content")
            start, size = 0, 0
            cols = [[] for _ in decoded]
            for i in range(batch.num_rows):
                raw = content[i].as_py()
                values = (None,) * len(decoded) if raw is None else decode_message(raw, with_body, extra)
                for c, v in zip(cols, values):
                    c.append(v)
                size += 0 if raw is None else len(raw)
                if size >= _BATCH_BYTES or i + 1 - start >= _BATCH_ROWS or i + 1 == batch.num_rows:
                    part = batch.slice(start, i + 1 - start)
                    arrays = [part.column(n) for n in names] + list(map(pa.array, cols, types))
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                    start, size = i + 1, 0
                    cols = [[] for _ in decoded]

    return entries.mapInArrow(run, out_schema)


def message_id(raw: Column | str) -> Column:
    """Text inside the outer angle brackets of a trimmed id; null otherwise."""
    r = trim_whitespace(raw)
    return F.when(r.rlike(r"(?s)\A<.*>\z"), F.regexp_extract(r, r"(?s)\A<(.*)>\z", 1))


def recipients_from_headers(to_h: Column | str, cc_h: Column | str, bcc_h: Column | str) -> Column:
    """To pieces, then Cc, then Bcc, as (emailAddress, recipientType) structs."""
    return F.concat(
        tag_recipients(split_addresses(to_h), "To"),
        tag_recipients(split_addresses(cc_h), "Cc"),
        tag_recipients(split_addresses(bcc_h), "Bcc"),
    )


def email_fields(decoded: DataFrame) -> DataFrame:
    """Apply the field rules to decoded raw fields.

    Adds `failed` (boolean), `reason` (why it failed, else null) and the five
    email columns, which are all null for a failed message. Raw columns are
    dropped; other columns pass through.
    """
    fields = {
        "messageId": message_id("message_id_raw"),
        "subject": blank_to_null("subject_raw"),
        "body": blank_to_null("body_raw"),
        "from": first_address(F.coalesce(F.col("from_header"), F.col("sender_header"))),
        "recipients": recipients_from_headers("to_header", "cc_header", "bcc_header"),
    }
    keep = [c for c in decoded.columns if c not in RAW_FIELDS]
    staged = decoded.select(*keep, "error", *[v.alias(f"_{k}") for k, v in fields.items()])
    empty = (
        F.col("_messageId").isNull()
        & F.col("_subject").isNull()
        & F.col("_body").isNull()
        & F.col("_from").isNull()
        & (F.size("_recipients") == 0)
    )
    reason = F.coalesce(F.col("error"), F.when(empty, F.lit(_EMPTY_REASON)))
    staged = staged.withColumn("reason", reason)
    failed = F.col("reason").isNotNull()
    return staged.select(
        *keep,
        failed.alias("failed"),
        "reason",
        *[F.when(~failed, F.col(f"_{k}")).alias(k) for k in EMAIL_COLUMNS],
    )


def decode_files(entries: DataFrame) -> DataFrame:
    """Decode an entry table (…, content) into rule-applied email fields."""
    return email_fields(decode_entries(entries))

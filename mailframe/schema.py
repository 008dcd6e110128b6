"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

RECIPIENT_TYPE = T.StructType(
    [
        T.StructField("emailAddress", T.StringType(), True),
        T.StructField("recipientType", T.StringType(), True),
    ]
)

RECIPIENTS_TYPE = T.ArrayType(RECIPIENT_TYPE, True)

# The nested email table: the only link between ingest and the analytics jobs.
# Column order matters to readers that address columns by position.
EMAIL_SCHEMA = T.StructType(
    [
        T.StructField("messageId", T.StringType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("from", T.StringType(), True),
        T.StructField("recipients", RECIPIENTS_TYPE, True),
    ]
)

EMAIL_COLUMNS = [f.name for f in EMAIL_SCHEMA.fields]

# A file as Spark's binary file listing gives it (modificationTime renamed).
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# One entry of an archive, or one loose file in entry form (archive null).
ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Failure list written beside an ingested email table.
FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

MAILBOX_FOLDERS_SCHEMA = T.StructType(
    [
        T.StructField("mailbox", T.StringType(), False),
        T.StructField("folder_id", T.LongType(), False),
        T.StructField("parent_id", T.LongType(), True),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("display_name", T.StringType(), True),
    ]
)

MAILBOX_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("mailbox", T.StringType(), False),
        T.StructField("item_id", T.LongType(), False),
        T.StructField("folder_id", T.LongType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("message_class", T.StringType(), False),
        T.StructField("internet_message_id", T.StringType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("submit_time", T.TimestampType(), True),
    ]
)

MAILBOX_RECIPIENTS_SCHEMA = T.StructType(
    [
        T.StructField("mailbox", T.StringType(), False),
        T.StructField("item_id", T.LongType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("address", T.StringType(), True),
        T.StructField("display_name", T.StringType(), True),
        T.StructField("type_code", T.IntegerType(), False),
    ]
)

"""Decoded personal mailboxes as relational tables: folder walks, item
normalisation and recipient lists.

A mailbox is three tables: folders (a tree through parent_id), items (each
in one folder) and recipient rows (each for one item). The walk from each
mailbox's root joins folders only, which are few next to items, and items then
join the reachable folders once. Item order inside a mailbox is a distributed rank (range-partitioned
sort plus per-partition offsets), so a mailbox holding a large share of all
items is never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailframe.functions import blank_to_null, recipient_type_label, trim_control
from mailframe.schema import EMAIL_COLUMNS
from mailframe.session import cut_lineage

# First sort component of an item step: larger than any folder position, so
# a folder's subfolders are walked before its own items.
_AFTER_SUBFOLDERS = 1 << 40


def _step(k1, k2, k3):
    return F.struct(k1.cast("long").alias("k1"), k2.cast("long").alias("k2"), k3.cast("long").alias("k3"))


def reachable_folders(folders: DataFrame) -> DataFrame:
    """Folders reachable from their mailbox root (the folder with null parent).

    Columns: mailbox, folder_id, path (display names below the root joined
    by '/', '' for the root), depth (0 for the root), ancestors (folder ids
    from the root down to the folder) and walk_key (sibling order along the
    path; arrays compare element by element).

    Every folder knows the way down from some ancestor, and each round puts that
    ancestor's own way before it, so the rounds grow with the logarithm of the
    depth. Ways that lead nowhere or in a circle are given up. Of rows that share
    mailbox and folder_id one counts: the root, else the one with the smallest
    parent_id, position and name.
    """
    row = F.struct("parent_id", "position", F.coalesce("display_name", F.lit("")).alias("name"))
    one = folders.groupBy("mailbox", "folder_id").agg(F.min(row).alias("row"))
    below = F.col("row.parent_id").isNotNull()
    step = F.struct(
        F.col("row.name").alias("name"), _step(F.col("row.position"), F.col("folder_id"), F.lit(0)).alias("order")
    )
    state = cut_lineage(
        one.select(
            "mailbox",
            "folder_id",
            F.col("row.parent_id").alias("up"),
            F.array("folder_id").alias("ancestors"),
            F.filter(F.array(step), lambda _: below).alias("steps"),
        )
    )
    partitions = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not (waiting := state.where("up IS NOT NULL")).isEmpty():
        at = state.select(*(F.col(c).alias(f"_{c}") for c in state.columns))
        moved = (
            waiting.where(~F.array_contains("ancestors", F.col("up")))
            .join(at, (F.col("mailbox") == F.col("_mailbox")) & (F.col("up") == F.col("_folder_id")))
            .select(
                "mailbox",
                "folder_id",
                F.col("_up").alias("up"),
                F.concat("_ancestors", "ancestors").alias("ancestors"),
                F.concat("_steps", "steps").alias("steps"),
            )
        )
        # A union has the partitions of both sides, so they would add up.
        state = cut_lineage(state.where("up IS NULL").unionByName(moved).coalesce(partitions))
    return state.select(
        "mailbox",
        "folder_id",
        F.array_join("steps.name", "/").alias("path"),
        (F.size("ancestors") - 1).alias("depth"),
        "ancestors",
        F.col("steps.order").alias("walk_key"),
    )


def folder_paths(folders: DataFrame) -> DataFrame:
    """Path and depth of every reachable folder."""
    return reachable_folders(folders).select(
        "mailbox", "folder_id", "path", F.col("depth").cast("int").alias("depth")
    )


def reachable_items(folders: DataFrame, items: DataFrame, reachable: DataFrame | None = None) -> DataFrame:
    """Items whose folder is reachable, with the folder's path and walk key."""
    r = reachable if reachable is not None else reachable_folders(folders)
    return items.join(r.select("mailbox", "folder_id", "path", "walk_key"), ["mailbox", "folder_id"], "inner")


def orphan_items(folders: DataFrame, items: DataFrame) -> DataFrame:
    """Items a walk cannot reach: reason 'missing_folder' when the mailbox has
    no such folder, else 'unreachable_folder'."""
    reach = reachable_folders(folders).select("mailbox", "folder_id")
    known = folders.select("mailbox", "folder_id").distinct().withColumn("_known", F.lit(True))
    return (
        items.select("mailbox", "item_id", "folder_id")
        .join(reach, ["mailbox", "folder_id"], "left_anti")
        .join(known, ["mailbox", "folder_id"], "left")
        .select(
            "mailbox",
            "item_id",
            "folder_id",
            F.when(F.col("_known"), F.lit("unreachable_folder")).otherwise(F.lit("missing_folder")).alias("reason"),
        )
    )


def folder_item_counts(folders: DataFrame, items: DataFrame) -> DataFrame:
    """Per reachable folder: its own items and the items of its whole subtree.

    Item counts are aggregated per folder first; only those small per-folder
    counts are spread over each folder's ancestors.
    """
    r = reachable_folders(folders)
    direct = items.groupBy("mailbox", "folder_id").agg(F.count(F.lit(1)).alias("items"))
    with_direct = r.join(direct, ["mailbox", "folder_id"], "left").withColumn(
        "items", F.coalesce(F.col("items"), F.lit(0)).cast("long")
    )
    subtree = (
        with_direct.select("mailbox", F.explode("ancestors").alias("folder_id"), "items")
        .groupBy("mailbox", "folder_id")
        .agg(F.sum("items").cast("long").alias("subtree_items"))
    )
    return with_direct.join(subtree, ["mailbox", "folder_id"], "left").select(
        "mailbox", "folder_id", "path", "items", F.coalesce(F.col("subtree_items"), F.lit(0)).cast("long").alias("subtree_items")
    )


def sequence_rank(df: DataFrame, group: str, order: str, name: str = "rank") -> DataFrame:
    """1-based row number of each row within `group` by the unique key `order`,
    without placing a whole group in one task.

    Rows are range-partitioned and sorted by (group, order); within a task
    monotonically_increasing_id numbers rows consecutively. A small table of
    per-(group, task) row counts gives each task's offset inside its group.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Materialised once so row ids and task numbers are the same for the
    # offset table and the rows it is joined back to.
    ordered = cut_lineage(
        df.repartitionByRange(parts, F.col(group), F.col(order))
        .sortWithinPartitions(group, order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_task", F.spark_partition_id())
    )
    spans = ordered.groupBy(group, "_task").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        group, "_task", "_first", "_offset"
    )
    return (
        ordered.join(offsets, [group, "_task"])
        .withColumn(name, (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("long"))
        .drop("_id", "_task", "_first", "_offset")
    )


def item_walk_order(folders: DataFrame, items: DataFrame) -> DataFrame:
    """Order in which a mailbox walk visits its items: in each folder, the
    subfolders (by position, then folder id) before the folder's own items (by
    position, then item id). Columns: mailbox, item_id, folder_path, walk_rank."""
    visited = reachable_items(folders, items).select(
        "mailbox",
        "item_id",
        F.col("path").alias("folder_path"),
        F.concat(
            F.col("walk_key"), F.array(_step(F.lit(_AFTER_SUBFOLDERS), F.col("position"), F.col("item_id")))
        ).alias("_key"),
    )
    return sequence_rank(visited, "mailbox", "_key", "walk_rank").select("mailbox", "item_id", "folder_path", "walk_rank")


def normalize_items(items: DataFrame) -> DataFrame:
    """Email fields of mailbox items by the mailbox rules: the stored id unless
    blank, the stored subject ('' kept), the body with U+0000..U+0020 removed
    from both ends (null stays null) and the stored sender."""
    return items.select(
        "mailbox",
        "item_id",
        blank_to_null("internet_message_id").alias("messageId"),
        F.col("subject").alias("subject"),
        trim_control("body").alias("body"),
        F.col("sender").alias("from"),
    )


def recipient_lists(items: DataFrame, recipients: DataFrame) -> DataFrame:
    """Each item's recipients in stored position order: emailAddress = address,
    recipientType 'To' (1), 'Cc' (2) or '' (else). Empty array when none;
    recipient rows without their item are ignored.

    The list is gathered per item, so a group is never larger than the one
    output row it becomes; a mailbox or address holding many rows is spread
    over its many items.
    """
    lists = recipients.groupBy("mailbox", "item_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("position").alias("p"),
                    F.col("address").alias("emailAddress"),
                    recipient_type_label("type_code").alias("recipientType"),
                )
            )
        ).alias("_r")
    )
    empty = F.array().cast("array<struct<emailAddress:string,recipientType:string>>")
    return items.select("mailbox", "item_id").join(lists, ["mailbox", "item_id"], "left").select(
        "mailbox",
        "item_id",
        F.coalesce(
            F.transform("_r", lambda x: F.struct(x.emailAddress.alias("emailAddress"), x.recipientType.alias("recipientType"))),
            empty,
        ).alias("recipients"),
    )


def flatten_mailboxes(folders: DataFrame, items: DataFrame, recipients: DataFrame, *keep: str) -> DataFrame:
    """Mailbox mail in the email-table columns: reachable items only, every
    message class kept, mailbox field rules, stored recipient order. `keep` may name
    mailbox and item_id, to come first."""
    reach = reachable_folders(folders).select("mailbox", "folder_id")
    kept = items.join(reach, ["mailbox", "folder_id"], "left_semi")
    fields = normalize_items(kept)
    lists = recipient_lists(kept, recipients)
    return fields.join(lists, ["mailbox", "item_id"], "inner").select(*keep, *EMAIL_COLUMNS)


def item_class_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("mailbox", "message_class").agg(F.count(F.lit(1)).alias("items"))


def duplicate_messages(items: DataFrame) -> DataFrame:
    """Stored message ids (trimmed, blank left out) held by two or more items."""
    mid = F.regexp_replace(F.col("internet_message_id"), r"\A\p{javaWhitespace}+|\p{javaWhitespace}+\z", "")
    return (
        items.select(mid.alias("internet_message_id"), "mailbox")
        .where(F.col("internet_message_id").isNotNull() & (F.col("internet_message_id") != ""))
        .groupBy("internet_message_id")
        .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("mailbox").alias("mailboxes"))
        .where(F.col("items") >= 2)
    )


def monthly_volume(items: DataFrame) -> DataFrame:
    """Items per mailbox and UTC calendar month of submit time."""
    # Computed from epoch seconds so the month is UTC whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("submit_time") / 86400).cast("int"))
    month = F.timestamp_seconds(F.unix_date(F.trunc(utc_day, "month")).cast("long") * 86400)
    return (
        items.where(F.col("submit_time").isNotNull())
        .groupBy("mailbox", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("message_class") == "IPM.Note").cast("long").alias("notes"))
    )


# DuckDB statements over views named mailbox_folders, mailbox_items and
# mailbox_recipients that state what the operators above return.
_WALK = """WITH RECURSIVE walk(mailbox, folder_id, path, depth) AS (
  SELECT mailbox, folder_id, '', 0 FROM mailbox_folders WHERE parent_id IS NULL
  UNION ALL
  SELECT f.mailbox, f.folder_id,
    CASE WHEN w.depth = 0 THEN coalesce(f.display_name, '') ELSE w.path || '/' || coalesce(f.display_name, '') END,
    w.depth + 1
  FROM walk w JOIN mailbox_folders f ON f.mailbox = w.mailbox AND f.parent_id = w.folder_id)"""

MAILBOX_FOLDER_PATHS_SQL = f"{_WALK} SELECT mailbox, folder_id, path, CAST(depth AS INTEGER) AS depth FROM walk"

ORPHAN_MAILBOX_ITEMS_SQL = f"""{_WALK}
SELECT i.mailbox, i.item_id, i.folder_id,
  CASE WHEN EXISTS (SELECT 1 FROM mailbox_folders f WHERE f.mailbox = i.mailbox AND f.folder_id = i.folder_id)
    THEN 'unreachable_folder' ELSE 'missing_folder' END AS reason
FROM mailbox_items i
WHERE NOT EXISTS (SELECT 1 FROM walk w WHERE w.mailbox = i.mailbox AND w.folder_id = i.folder_id)
"""

MAILBOX_ITEM_CLASS_COUNTS_SQL = """
SELECT mailbox, message_class, CAST(count(*) AS BIGINT) AS items FROM mailbox_items GROUP BY 1, 2
"""

MAILBOX_MONTHLY_VOLUME_SQL = """
SELECT mailbox, date_trunc('month', submit_time AT TIME ZONE 'UTC') AS month,
  CAST(count(*) AS BIGINT) AS items, CAST(count(*) FILTER (WHERE message_class = 'IPM.Note') AS BIGINT) AS notes
FROM mailbox_items WHERE submit_time IS NOT NULL GROUP BY 1, 2
"""

NORMALIZE_MAILBOX_ITEMS_SQL = """
SELECT mailbox, item_id,
  CASE WHEN regexp_matches(internet_message_id, '[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\p{Zs}]|[\\xA0\\x{2007}\\x{202F}]')
    THEN internet_message_id END AS messageId,
  subject, regexp_replace(body, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body, sender AS "from"
FROM mailbox_items
"""

MAILBOX_DUPLICATE_MESSAGES_SQL = """
SELECT id AS internet_message_id, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT mailbox) AS BIGINT) AS mailboxes
FROM (SELECT trim(internet_message_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS id, mailbox
      FROM mailbox_items)
WHERE id IS NOT NULL AND id <> '' GROUP BY 1 HAVING count(*) >= 2
"""

MAILBOX_FOLDER_COUNTS_SQL = f"""WITH RECURSIVE walk(mailbox, folder_id, path, depth, anc) AS (
  SELECT mailbox, folder_id, '', 0, [folder_id] FROM mailbox_folders WHERE parent_id IS NULL
  UNION ALL
  SELECT f.mailbox, f.folder_id,
    CASE WHEN w.depth = 0 THEN coalesce(f.display_name, '') ELSE w.path || '/' || coalesce(f.display_name, '') END,
    w.depth + 1, list_append(w.anc, f.folder_id)
  FROM walk w JOIN mailbox_folders f ON f.mailbox = w.mailbox AND f.parent_id = w.folder_id),
direct AS (SELECT w.mailbox, w.folder_id, w.path, w.anc,
  (SELECT count(*) FROM mailbox_items i WHERE i.mailbox = w.mailbox AND i.folder_id = w.folder_id) AS n FROM walk w)
SELECT d.mailbox, d.folder_id, d.path, CAST(d.n AS BIGINT) AS items,
  CAST((SELECT sum(x.n) FROM direct x WHERE x.mailbox = d.mailbox AND list_contains(x.anc, d.folder_id)) AS BIGINT) AS subtree_items
FROM direct d
"""

_TYPE_LABEL = "CASE r.type_code WHEN 1 THEN 'To' WHEN 2 THEN 'Cc' ELSE '' END"

MAILBOX_RECIPIENT_LISTS_SQL = f"""
SELECT i.mailbox, i.item_id,
  coalesce((SELECT list({{'emailAddress': r.address, 'recipientType': {_TYPE_LABEL}}} ORDER BY r.position)
            FROM mailbox_recipients r WHERE r.mailbox = i.mailbox AND r.item_id = i.item_id),
           []::STRUCT(emailAddress VARCHAR, recipientType VARCHAR)[]) AS recipients
FROM mailbox_items i
"""

INGEST_MAILBOXES_SQL = f"""{_WALK}
SELECT CASE WHEN regexp_matches(i.internet_message_id, '[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\p{{Zs}}]|[\\xA0\\x{{2007}}\\x{{202F}}]')
    THEN i.internet_message_id END AS messageId,
  i.subject, regexp_replace(i.body, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body, i.sender AS "from",
  coalesce((SELECT list({{'emailAddress': r.address, 'recipientType': {_TYPE_LABEL}}} ORDER BY r.position)
            FROM mailbox_recipients r WHERE r.mailbox = i.mailbox AND r.item_id = i.item_id),
           []::STRUCT(emailAddress VARCHAR, recipientType VARCHAR)[]) AS recipients
FROM mailbox_items i WHERE EXISTS (SELECT 1 FROM walk w WHERE w.mailbox = i.mailbox AND w.folder_id = i.folder_id)
"""

MAILBOX_ITEM_ORDER_SQL = """WITH RECURSIVE walk(mailbox, folder_id, path, depth, key) AS (
  SELECT mailbox, folder_id, '', 0, []::STRUCT(k1 BIGINT, k2 BIGINT, k3 BIGINT)[] FROM mailbox_folders WHERE parent_id IS NULL
  UNION ALL
  SELECT f.mailbox, f.folder_id,
    CASE WHEN w.depth = 0 THEN coalesce(f.display_name, '') ELSE w.path || '/' || coalesce(f.display_name, '') END,
    w.depth + 1, list_append(w.key, {'k1': f.position::BIGINT, 'k2': f.folder_id, 'k3': 0::BIGINT})
  FROM walk w JOIN mailbox_folders f ON f.mailbox = w.mailbox AND f.parent_id = w.folder_id)
SELECT i.mailbox, i.item_id, w.path AS folder_path,
  CAST(row_number() OVER (PARTITION BY i.mailbox ORDER BY
    list_append(w.key, {'k1': 1099511627776::BIGINT, 'k2': i.position::BIGINT, 'k3': i.item_id})) AS BIGINT) AS walk_rank
FROM mailbox_items i JOIN walk w ON w.mailbox = i.mailbox AND w.folder_id = i.folder_id
"""

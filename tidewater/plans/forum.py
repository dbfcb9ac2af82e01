"""Forum intelligence jobs: lookups, views, incremental extracts and index publishing.

Posts arrive as one row per version; the current post is the version with the
greatest ``updated_at`` per ``forumpostormessageid``.  Publishing follows the
batch bracket: PRE on the ledger, refresh the view, export JSON lines into a
folder named after the high-water mark, upsert the export into the index, POST
on the ledger once the index version is written.  Ledgers and indexes are
versioned tables under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.marks import mark_label, mark_millis, minus_seconds, utc_date, utc_hour
from tidewater.operators import ledger as ledger_ops
from tidewater.operators.relational import empty_if_null, latest_by_key, lookup_rows, rows_to_json
from tidewater.operators.upsert import KeyedTable, VersionedTable, list_data_files, move_files
from tidewater.session import scratch_path
from tidewater.sources import files
from tidewater.sources.tables import read_table

DEFAULT_NOW = "2024-04-01T00:00:00Z"
GAP_SECONDS = 600

MESSAGE_COLUMNS = ["id", "forumid", "topic_id", "handle", "threat_actor_id", "forumpostormessagecontent", "posted_at", "updated_at"]
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("forumid", T.LongType()),
        T.StructField("topic_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("threat_actor_id", T.LongType()),
        T.StructField("forumpostormessagecontent", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def posts(spark: SparkSession, root: str) -> DataFrame:
    """Forum posts, one row per version."""
    return read_table(spark, root, "forum_posts")


def forums(spark: SparkSession, root: str) -> DataFrame:
    """Forum (channel) reference rows."""
    return read_table(spark, root, "forums")


def current_posts(all_posts: DataFrame, *columns: str) -> DataFrame:
    """The latest version (greatest updated_at) of each post, with its id, that time and ``columns`` only (all, if none are named)."""
    chosen = all_posts.select("forumpostormessageid", "updated_at", *columns) if columns else all_posts
    return latest_by_key(chosen, ["forumpostormessageid"], ["updated_at"])


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


# ---------------------------------------------------------------- views


def message_view(all_posts: DataFrame) -> DataFrame:
    """The current version of every post, keyed by id."""
    cur = current_posts(all_posts)
    return cur.select(F.col("forumpostormessageid").alias("id"), *MESSAGE_COLUMNS[1:])


def topic_view(all_posts: DataFrame) -> DataFrame:
    """One document per topic: title, posts, distinct handles, first post and last update."""
    cur = current_posts(all_posts, "topic_id", "topic_title", "handle", "posted_at")
    return cur.groupBy(F.col("topic_id").alias("id")).agg(
        F.min(F.trim("topic_title")).alias("title"),
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct(_norm("handle")).alias("n_handles"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("updated_at").alias("last_updated_at"),
    )


def channel_view(all_posts: DataFrame, forum_table: DataFrame) -> DataFrame:
    """One document per forum with post and topic totals and its name and type."""
    cur = current_posts(all_posts, "forumid", "topic_id", "posted_at").where(F.col("forumid").isNotNull())
    totals = cur.groupBy(F.col("forumid").alias("id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("topic_id").alias("n_topics"),
        F.max("posted_at").alias("last_posted_at"),
    )
    names = forum_table.select(F.col("forumid").alias("id"), "forum_name", "channel_type")
    return totals.join(names, "id", "left").select("id", "forum_name", "channel_type", "n_posts", "n_topics", "last_posted_at")


ACTOR_KEY = ["channel_name", "date", "hour", "handle", "threat_actor_id"]
UNDERGROUND_KEY = ["channel_name", "is_author", "topic_title", "handle", "threat_actor_id", "topic_id", "channel_type", "channel_id"]


def actor_activity_view(all_posts: DataFrame) -> DataFrame:
    """Posts per channel, UTC date and hour, handle and threat actor."""
    cur = current_posts(all_posts, "channel_name", "posted_at", "handle", "threat_actor_id")
    return cur.groupBy(
        _norm("channel_name").alias("channel_name"),
        utc_date("posted_at").alias("date"),
        utc_hour("posted_at").alias("hour"),
        _norm("handle").alias("handle"),
        F.col("threat_actor_id"),
    ).agg(F.count(F.lit(1)).alias("n_posts"))


def underground_activity_view(all_posts: DataFrame) -> DataFrame:
    """Posts per channel, authorship, topic, handle, actor, topic id, channel type and forum."""
    cur = current_posts(all_posts, "channel_name", "is_author", "topic_title", "handle", "threat_actor_id", "topic_id", "channel_type", "forumid", "posted_at")
    return cur.groupBy(
        _norm("channel_name").alias("channel_name"),
        F.col("is_author"),
        F.trim("topic_title").alias("topic_title"),
        _norm("handle").alias("handle"),
        F.col("threat_actor_id"),
        F.col("topic_id"),
        F.col("channel_type"),
        F.col("forumid").alias("channel_id"),
    ).agg(F.count(F.lit(1)).alias("n_posts"), F.max("posted_at").alias("last_posted_at"))


def contact_info_view(all_posts: DataFrame) -> DataFrame:
    """One document per attributed actor: the handles and channels it is known under, with activity span."""
    cur = current_posts(all_posts, "threat_actor_id", "handle", "channel_name", "posted_at").where(F.col("threat_actor_id").isNotNull())
    return cur.groupBy(F.col("threat_actor_id").alias("id")).agg(
        F.array_sort(F.collect_set(_norm("handle"))).alias("handles"),
        F.array_sort(F.collect_set(_norm("channel_name"))).alias("channels"),
        F.count(F.lit(1)).alias("n_posts"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    )


# ---------------------------------------------------------------- lookups and extracts


def forum_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Whole forum rows for the requested forum ids: here every forum id that has posts."""
    return lookup_rows(forums(spark, root), "forumid", posts(spark, root), "forumid")


def post_content_lookup(spark: SparkSession, root: str, requested: DataFrame | None = None) -> DataFrame:
    """Content of the posts with the requested ids (every version), null content as ''.

    ``requested`` is a one-column table of ids; by default every message id that has posts.
    """
    p = posts(spark, root)
    keys = requested if requested is not None else p.select("forumpostormessageid")
    hits = lookup_rows(p, "forumpostormessageid", keys, keys.columns[0])
    return hits.select("forumpostormessageid", empty_if_null("forumpostormessagecontent").alias("forumpostormessagecontent"))


def forum_rows_json(spark: SparkSession, root: str) -> DataFrame:
    """Each forum row as one JSON object keyed by column name, nulls written as null."""
    return rows_to_json(forums(spark, root), keep=["forumid"])


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def changed_since(df: DataFrame, column: str, mark: dt.datetime, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Rows with ``column`` at or after ``mark`` minus the safety gap; the bound is a literal, so it reaches the scan."""
    bound = mark - dt.timedelta(seconds=gap_seconds)
    return df.where(F.col(column) >= F.lit(bound))


def post_incremental_extract(spark: SparkSession, root: str, mark: str = "2024-03-15T00:00:00Z") -> DataFrame:
    """Every post row changed since the mark less 600 seconds, all versions and copies included."""
    return changed_since(posts(spark, root), "updated_at", _instant(mark))


def ledger_mark_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's high-water mark as folder label, epoch milliseconds and gapped lower bound."""
    return read_table(spark, root, "batch_ledger").select(
        "batch_name",
        mark_label("last_extract_date").alias("mark_label"),
        mark_millis("last_extract_date").alias("mark_ms"),
        minus_seconds("last_extract_date", GAP_SECONDS).alias("lower_bound"),
        mark_label("batch_start_date").alias("start_label"),
    )


def batch_ledger_update(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Apply every scheduler request to the ledger; final state and rejected count per batch name.

    The result is written as a new ledger version and read back from it.
    """
    result = ledger_ops.apply_requests(read_table(spark, root, "batch_ledger"), read_table(spark, root, "batch_requests"))
    store = VersionedTable(spark, scratch_path(spark, "ledger"))
    n = store.write(result)
    out = spark.read.parquet(store.version_path(n))
    return ledger_ops.assert_no_rejections(out) if strict else out


# ---------------------------------------------------------------- publishing


@dataclass
class PublishRun:
    """Where one publishing run keeps its state: ledger versions, exports and the index."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def view(self) -> str:
        return f"{self.root}/view"

    @property
    def in_progress(self) -> str:
        return f"{self.root}/exports/in_progress"

    @property
    def completed(self) -> str:
        return f"{self.root}/exports/completed"

    @property
    def index(self) -> str:
        return f"{self.root}/index"


def _ledger_step(spark: SparkSession, store: VersionedTable, batch_name: str, flag: str, now: str, ledger: DataFrame | None = None) -> dict:
    """Apply one request to the current ledger version (or to ``ledger``), write the result as the
    next version, and return the batch's mark and its label."""
    current = ledger if ledger is not None else store.current()
    current = current.select(*[F.col(f.name).cast(f.dataType) for f in ledger_ops.LEDGER_SCHEMA.fields])
    result = ledger_ops.apply_requests(current, ledger_ops.single_request(spark, batch_name, flag, now))
    ledger_ops.assert_no_rejections(result.where(F.col("batch_name") == batch_name))
    n = store.write(result.drop("rejected_requests"))
    written = spark.read.parquet(store.version_path(n))
    row = written.where(F.col("batch_name") == batch_name).select("last_extract_date", mark_label("last_extract_date").alias("label")).first()
    return {"mark": row["last_extract_date"], "label": row["label"]}


def refresh_view(view: DataFrame, table: VersionedTable) -> DataFrame:
    """Recompute a view and store it as the table's next version; later steps read that snapshot,
    so they neither recompute the view nor depend on its lineage."""
    n = table.write(view)
    return view.sparkSession.read.parquet(table.version_path(n))


def publish(
    spark: SparkSession,
    ledger: DataFrame,
    batch_name: str,
    view: DataFrame,
    keys: list[str],
    now: str = DEFAULT_NOW,
    incremental_column: str | None = None,
    run_root: str | None = None,
) -> DataFrame:
    """Run one feed: PRE, refresh the view, export to ``<mark label>/``, upsert into the index, retire exports, POST.

    With ``incremental_column`` only view rows changed since the mark (less the
    safety gap) are exported; otherwise the whole view is.  Returns the index.
    """
    run = PublishRun(run_root or scratch_path(spark, f"publish-{batch_name}"))
    store = VersionedTable(spark, run.ledger)
    opened = _ledger_step(spark, store, batch_name, "PRE", now, ledger)

    snapshot = refresh_view(view, VersionedTable(spark, run.view, view.schema))
    extract = changed_since(snapshot, incremental_column, opened["mark"], GAP_SECONDS) if incremental_column else snapshot
    export_dir = f"{run.in_progress}/{opened['label']}"
    files.write_json_lines(extract, export_dir)

    index = KeyedTable(spark, run.index, keys)
    exported = files.read_json_lines(spark, export_dir, extract.schema)
    index.upsert(exported)
    move_files(spark, list_data_files(spark, export_dir), f"{run.completed}/{opened['label']}")

    _ledger_step(spark, store, batch_name, "POST", now)
    return index.current()


def _ledger(spark, root):
    return read_table(spark, root, "batch_ledger")


def message_feed_publish(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Changed messages since the ledger mark, upserted by id into the message index."""
    view = message_view(posts(spark, root))
    return publish(spark, _ledger(spark, root), "message", view, ["id"], now, incremental_column="updated_at")


def topic_feed_publish(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Publish the topic view into the topic index by topic id, inside the ledger bracket."""
    return publish(spark, _ledger(spark, root), "topic", topic_view(posts(spark, root)), ["id"], now)


def channel_feed_publish(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Publish the channel view into the channel index by forum id, inside the ledger bracket."""
    view = channel_view(posts(spark, root), forums(spark, root))
    return publish(spark, _ledger(spark, root), "channel", view, ["id"], now)


def actor_activity_publish(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Publish hourly actor activity into its index by the five-column key, nulls matching nulls."""
    view = actor_activity_view(posts(spark, root))
    return publish(spark, _ledger(spark, root), "actor_activity", view, ACTOR_KEY, now)


def underground_activity_publish(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Publish channel, topic and handle activity into its index by the eight-column key."""
    view = underground_activity_view(posts(spark, root))
    return publish(spark, _ledger(spark, root), "underground_activity", view, UNDERGROUND_KEY, now)


def contact_info_publish(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Publish one contact document per attributed actor into the contact index by actor id."""
    view = contact_info_view(posts(spark, root))
    return publish(spark, _ledger(spark, root), "contact_info", view, ["id"], now)


def view_json_export(spark: SparkSession, root: str, single_file: bool = False) -> DataFrame:
    """Snapshot of the whole message view as JSON lines in a folder named after the message mark, read back."""
    label = _ledger(spark, root).where(F.col("batch_name") == "message").select(mark_label("last_extract_date")).first()[0]
    folder = f"{scratch_path(spark, 'message-export')}/{label}"
    view = message_view(posts(spark, root)).withColumnRenamed("id", "forumpostormessageid")
    files.write_json_lines(view, folder, single_file=single_file)
    return files.read_json_lines(spark, folder, view.schema)


def staging_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Forum posts written as headered UTF-8 CSV, then loaded into a fresh staging table and read back."""
    p = posts(spark, root)
    work = scratch_path(spark, "staging")
    files.write_csv(p, f"{work}/landing")
    staged = files.read_csv(spark, f"{work}/landing", p.schema)
    return load_staging(staged, f"{work}/staging")


def load_staging(df: DataFrame, path: str) -> DataFrame:
    """Create or truncate a staging table at ``path`` and load ``df`` into it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- SQL statements of the same results

_LATEST_POSTS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY forumpostormessageid ORDER BY updated_at DESC) AS rn
               FROM forum_posts) WHERE rn = 1
"""

FORUM_LOOKUP_SQL = "SELECT * FROM forums WHERE forumid IN (SELECT forumid FROM forum_posts WHERE forumid IS NOT NULL)"

POST_CONTENT_LOOKUP_SQL = "SELECT forumpostormessageid, coalesce(forumpostormessagecontent, '') AS forumpostormessagecontent FROM forum_posts"

POST_INCREMENTAL_EXTRACT_SQL = (
    "SELECT * FROM forum_posts WHERE updated_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00' - INTERVAL 600 SECOND"
)

MESSAGE_VIEW_SQL = f"""
SELECT forumpostormessageid AS id, forumid, topic_id, handle, threat_actor_id, forumpostormessagecontent, posted_at, updated_at
FROM ({_LATEST_POSTS})
"""

VIEW_JSON_EXPORT_SQL = f"""
SELECT forumpostormessageid, forumid, topic_id, handle, threat_actor_id, forumpostormessagecontent, posted_at, updated_at
FROM ({_LATEST_POSTS})
"""

MESSAGE_FEED_PUBLISH_SQL = f"""
SELECT v.* FROM ({MESSAGE_VIEW_SQL}) v, batch_ledger l
WHERE l.batch_name = 'message' AND v.updated_at >= l.batch_start_date - INTERVAL 600 SECOND
"""

TOPIC_FEED_PUBLISH_SQL = f"""
SELECT topic_id AS id, min(trim(topic_title)) AS title, count(DISTINCT forumpostormessageid) AS n_posts,
       count(DISTINCT lower(trim(handle))) AS n_handles, min(posted_at) AS first_posted_at, max(updated_at) AS last_updated_at
FROM ({_LATEST_POSTS}) GROUP BY topic_id
"""

CHANNEL_FEED_PUBLISH_SQL = f"""
SELECT p.forumid AS id, f.forum_name, f.channel_type, count(DISTINCT p.forumpostormessageid) AS n_posts,
       count(DISTINCT p.topic_id) AS n_topics, max(p.posted_at) AS last_posted_at
FROM ({_LATEST_POSTS}) p LEFT JOIN forums f ON f.forumid = p.forumid
WHERE p.forumid IS NOT NULL GROUP BY p.forumid, f.forum_name, f.channel_type
"""

ACTOR_ACTIVITY_PUBLISH_SQL = f"""
SELECT lower(trim(channel_name)) AS channel_name, CAST(timezone('UTC', posted_at) AS DATE) AS date,
       hour(timezone('UTC', posted_at))::INTEGER AS hour, lower(trim(handle)) AS handle, threat_actor_id,
       count(DISTINCT forumpostormessageid) AS n_posts
FROM ({_LATEST_POSTS}) GROUP BY ALL
"""

UNDERGROUND_ACTIVITY_PUBLISH_SQL = f"""
SELECT lower(trim(channel_name)) AS channel_name, is_author, trim(topic_title) AS topic_title, lower(trim(handle)) AS handle,
       threat_actor_id, topic_id, channel_type, forumid AS channel_id,
       count(DISTINCT forumpostormessageid) AS n_posts, max(posted_at) AS last_posted_at
FROM ({_LATEST_POSTS}) GROUP BY ALL
"""

LEDGER_MARK_LABELS_SQL = """
SELECT batch_name, strftime(timezone('UTC', last_extract_date), '%Y-%m-%dT%H:%M:%S') AS mark_label,
       (epoch_us(last_extract_date) // 1000000 * 1000)::BIGINT AS mark_ms,
       last_extract_date - INTERVAL 600 SECOND AS lower_bound,
       strftime(timezone('UTC', batch_start_date), '%Y-%m-%dT%H:%M:%S') AS start_label
FROM batch_ledger
"""

STAGING_CSV_ROUNDTRIP_SQL = "SELECT * FROM forum_posts"

"""Contact details of threat actors: the contact view, and actors who are probably one party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.plans.forum import current_posts, posts
from tidewater.session import materialize
from tidewater.sources.tables import read_table


def clean_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of a usable contact, once each, with type and value stripped and lower-cased."""
    sightings = read_table(spark, root, "contact_sightings")
    cleaned = [F.lower(F.trim(c)).alias(c) for c in ("contact_type", "contact_value")]
    return sightings.select("sighting_id", "threat_actor_id", *cleaned, "seen_at").where("threat_actor_id is not null and contact_value <> ''").distinct()


def contact_info_view(spark: SparkSession, root: str) -> DataFrame:
    """One document per actor with contact details: contacts, sightings and forum handles.

    The view is stored as a table, written whole at every refresh.
    """
    actors = clean_sightings(spark, root).groupBy(F.col("threat_actor_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.struct("contact_type", "contact_value"))).alias("contacts"),
        F.count(F.lit(1)).alias("n_sightings"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
    )
    current = current_posts(posts(spark, root), "threat_actor_id", "handle").where("threat_actor_id is not null")
    handles = current.groupBy(F.col("threat_actor_id").alias("id")).agg(F.array_sort(F.collect_set(F.lower(F.trim("handle")))).alias("handles"))
    view = actors.join(handles, "id", "left").withColumn("handles", F.coalesce("handles", F.array().cast("array<string>")))
    return materialize(view, "contact-view")


def actor_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every actor with a contact: all who are linked by shared contacts, directly or through others."""
    contact = ["contact_type", "contact_value"]
    uses = materialize(clean_sightings(spark, root).select("threat_actor_id", *contact).distinct(), "contact-uses")
    # Each contact links its actors to the smallest of them, which joins them all with one link per actor.
    owners = uses.groupBy(*contact).agg(F.min("threat_actor_id").alias("owner"))
    groups = connected_components(uses.join(owners, contact), "threat_actor_id", "owner")
    actors = uses.select("threat_actor_id").distinct().join(groups.withColumnRenamed("node", "threat_actor_id"), "threat_actor_id", "left")
    actors = actors.select("threat_actor_id", F.coalesce("component", "threat_actor_id").alias("group_id"))
    contacts = owners.join(actors, F.col("owner") == F.col("threat_actor_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("n_contacts"))
    sizes = actors.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return actors.join(sizes.join(contacts, "group_id"), "group_id").select("threat_actor_id", "group_id", "group_size", "n_contacts")


def party_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """What each party has posted under all its actor names: posts, handles, channels, topics, and since when.

    An actor without usable contacts is a party of its own.
    """
    groups = actor_identity_groups(spark, root).select("threat_actor_id", "group_id", "group_size")
    names = [F.lower(F.trim(c)).alias(c) for c in ("handle", "channel_name")]
    current = current_posts(posts(spark, root), "threat_actor_id", "handle", "channel_name", "topic_id", "posted_at").where("threat_actor_id is not null")
    attributed = current.select("threat_actor_id", *names, "topic_id", "posted_at").join(groups, "threat_actor_id", "left")
    return attributed.groupBy(F.coalesce("group_id", "threat_actor_id").alias("party_id")).agg(
        F.coalesce(F.max("group_size"), F.lit(1).cast("long")).alias("n_actors"),
        F.countDistinct("threat_actor_id").alias("n_posting_actors"),
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("handle").alias("n_handles"),
        F.countDistinct("channel_name").alias("n_channels"),
        F.countDistinct("topic_id").alias("n_topics"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    )


CONTACT_INFO_VIEW_SQL = """
WITH s AS (
    SELECT DISTINCT sighting_id, threat_actor_id, lower(trim(contact_type)) AS contact_type, lower(trim(contact_value)) AS contact_value, seen_at
    FROM contact_sightings WHERE threat_actor_id IS NOT NULL AND trim(contact_value) <> ''
),
p AS (
    SELECT threat_actor_id, lower(trim(handle)) AS handle FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY forumpostormessageid ORDER BY updated_at DESC) = 1
),
h AS (SELECT threat_actor_id, list_sort(list(DISTINCT handle)) AS handles FROM p WHERE threat_actor_id IS NOT NULL GROUP BY 1)
SELECT s.threat_actor_id AS id, list_sort(list(DISTINCT {'contact_type': contact_type, 'contact_value': contact_value})) AS contacts,
       count(*) AS n_sightings, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, coalesce(any_value(h.handles), []) AS handles
FROM s LEFT JOIN h ON h.threat_actor_id = s.threat_actor_id GROUP BY s.threat_actor_id
"""

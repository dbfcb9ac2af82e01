import json

import pytest

from tests.conftest import table_dir
from tests.oracle import assert_same, duck
from tidewater.plans import forum

CASES = [
    (forum.forum_lookup, forum.FORUM_LOOKUP_SQL),
    (forum.post_content_lookup, forum.POST_CONTENT_LOOKUP_SQL),
    (forum.post_incremental_extract, forum.POST_INCREMENTAL_EXTRACT_SQL),
    (forum.view_json_export, forum.VIEW_JSON_EXPORT_SQL),
    (forum.message_feed_publish, forum.MESSAGE_FEED_PUBLISH_SQL),
    (forum.topic_feed_publish, forum.TOPIC_FEED_PUBLISH_SQL),
    (forum.channel_feed_publish, forum.CHANNEL_FEED_PUBLISH_SQL),
    (forum.actor_activity_publish, forum.ACTOR_ACTIVITY_PUBLISH_SQL),
    (forum.underground_activity_publish, forum.UNDERGROUND_ACTIVITY_PUBLISH_SQL),
    (forum.ledger_mark_labels, forum.LEDGER_MARK_LABELS_SQL),
    (forum.staging_csv_roundtrip, forum.STAGING_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forum_jobs_match_sql(spark, job, sql, scale):
    root = table_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_forum_rows_json_parses_back(spark, odd):
    out = {r.forumid: json.loads(r.json) for r in forum.forum_rows_json(spark, odd).collect()}
    rows = duck(odd, "SELECT forumid, forum_name, channel_type, language, epoch_us(first_seen), is_active FROM forums")
    assert len(out) == len(rows)
    for fid, name, ctype, lang, first_us, active in rows:
        doc = out[fid]
        assert set(doc) == {"forumid", "forum_name", "channel_type", "language", "first_seen", "is_active"}
        assert (doc["forumid"], doc["forum_name"], doc["channel_type"], doc["language"], doc["is_active"]) == (fid, name, ctype, lang, active)
        import datetime as dt

        assert doc["first_seen"].endswith("Z")
        assert int(dt.datetime.fromisoformat(doc["first_seen"]).timestamp() * 1_000_000) == first_us


def test_contact_info_one_row_per_actor(spark, sf001):
    out = forum.contact_info_publish(spark, sf001)
    n_actors = duck(sf001, "SELECT count(DISTINCT threat_actor_id) FROM forum_posts")[0][0]
    assert out.count() == n_actors == out.select("id").distinct().count()

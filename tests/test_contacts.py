import pytest

from tests.conftest import table_dir
from tests.oracle import assert_same, duck
from tidewater.plans import contacts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_view_matches_sql(spark, scale):
    root = table_dir(scale)
    assert_same(contacts.contact_info_view(spark, root), root, contacts.CONTACT_INFO_VIEW_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_match_a_walk_over_contacts(spark, scale):
    root = table_dir(scale)
    own = {r[0]: {tuple(c.values()) for c in r[1]} for r in duck(root, contacts.CONTACT_INFO_VIEW_SQL)}
    users = {}
    for actor, pairs in own.items():
        for pair in pairs:
            users.setdefault(pair, set()).add(actor)
    want, left = {}, set(own)
    while left:
        group, todo = set(), [min(left)]
        while todo:
            actor = todo.pop()
            if actor not in group:
                group.add(actor)
                todo += [b for pair in own[actor] for b in users[pair]]
        left -= group
        want |= {a: (min(group), len(group), len(set().union(*(own[b] for b in group)))) for a in group}
    got = {r[0]: tuple(r)[1:] for r in contacts.actor_identity_groups(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_party_profile_adds_up_from_its_posts(spark, scale):
    root = table_dir(scale)
    groups = {r[0]: (r[1], r[2]) for r in contacts.actor_identity_groups(spark, root).collect()}
    current = """SELECT threat_actor_id, lower(trim(handle)), lower(trim(channel_name)), topic_id, posted_at FROM forum_posts
                 QUALIFY row_number() OVER (PARTITION BY forumpostormessageid ORDER BY updated_at DESC) = 1"""
    parties = {}
    for row in duck(root, current):
        if row[0] is not None:
            parties.setdefault(groups.get(row[0], (row[0], 1)), []).append(row)
    want = {}
    for (party, size), rows in parties.items():
        actors, handles, channels, topics, times = (set(c) for c in zip(*rows, strict=True))
        want[party] = (size, len(actors), len(rows), len(handles), len(channels), len(topics), min(times).timestamp(), max(times).timestamp())
    got = {r[0]: (*tuple(r)[1:7], r[7].timestamp(), r[8].timestamp()) for r in contacts.party_activity_profile(spark, root).collect()}
    assert got == want

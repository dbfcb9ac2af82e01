"""Secret scan against the plain patterns, and what the random field adds."""

import random
import re

import numpy as np

from tidewater.llm import secrets


def _plain(text):
    found = []
    for kind, pattern, group, least, flags in (
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
        ("access", r"AKIA[A-Z0-9]+", 0, 20, 0),
        ("hex", r"[0-9a-f]+", 0, 24, 0),
    ):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def _made_up(rng, alphabet, n):
    return "".join(rng.choices(alphabet, k=n))


def test_rules_stay_and_field_adds(spark):
    # All credentials below are random strings made up for the test.
    rng = random.Random(9)
    hexes, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    plain = ["the", "naïve", "Token", "secret:", "a1b2", "+1 (736) 555-2678", "2024-01-02", "token", "=", '"', "1234567", "AKIA", "passwd:x", "api-key"]
    texts = [None, "", "secret: token: abcdefgh", "token =  " * 3, "AKIAAKIA" + "B" * 12, "password=" + "x" * 100_000]
    for i in range(400):
        secret = rng.choice([f"password={_made_up(rng, hexes, 18)}", f'token = "{_made_up(rng, hexes, 40)}"', f"AKIA{_made_up(rng, upper, 16)}", f"API_KEY: {_made_up(rng, upper, 9)}", ""])
        words = rng.choices(plain, k=rng.randrange(30))
        texts.append(" ".join([*words, secret, *rng.choices(plain, k=rng.randrange(9))]))
    alone = f"so {_made_up(rng, hexes, 20)} is what the lock takes"
    texts += ["call +1 (736) 555-2678 on 2024-01-02 about report 1234567", alone]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, spans string, n_chars int")
    field = secrets.fit(docs)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.scan_secrets(docs, field).collect()}
    for i, text in enumerate(texts):
        assert [s[:3] for s in got[i] if s[0] != "model"] == _plain(text), text
    assert [s[0] for s in got[len(texts) - 1]] == ["model"]
    assert got[len(texts) - 2] == []
    masked = secrets.mask_secrets(docs, field)
    assert masked.columns == docs.columns
    for r in masked.collect():
        text = texts[r["doc_id"]]
        if not got[r["doc_id"]]:
            assert r["text"] == text and r["n_chars"] == 0
        else:
            want, at = "", 0
            for lo, hi in sorted((s[3], s[2]) for s in got[r["doc_id"]]):
                if hi > at:
                    want += text[at : max(lo, at)] + ("[secret]" if lo >= at else "")
                    at = hi
            assert r["text"] == want + text[at:] and r["n_chars"] == len(r["text"])


def test_secret_of_letters_only(spark):
    # All credentials below are random strings made up for the test.
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = "the report of Monday is for all who read it and Then some more words about Harbour traffic".split()
    texts = [" ".join([*rng.choices(plain, k=12), f"token={_made_up(rng, letters, 24)}" * (i % 2), *rng.choices(plain, k=12)]) for i in range(300)]
    key = _made_up(rng, letters, 24)
    texts += [f"send it with Bearer {key} and read the report", "send it with Bearer and read the report"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = secrets.fit(docs)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.scan_secrets(docs, field).collect()}
    at = texts[300].index(key)
    assert got[300] == [("model", at, at + 24, at)] and got[301] == []
    assert all(s[0] != "model" for i in range(300) for s in got[i])
    assert key not in secrets.mask_secrets(docs, field).where("doc_id = 300").first()["text"]


def test_settled_tokens_do_not_change_the_best_path():
    rng = np.random.default_rng(3)
    for _ in range(300):
        field = secrets.TokenField()
        field.step = rng.normal(size=(3, 3))
        scores = rng.normal(size=(30, 3)) * 2 + [4, 0, 0]
        field.token_scores = lambda text, s=scores: (s, np.arange(30) * 2, np.arange(30) * 2 + 1)
        tags, want = field.tag(scores), []
        for i, tag in enumerate(tags):
            if tag == secrets.BEGIN:
                want.append((2 * i, 2 * i + 1))
            elif tag == secrets.INSIDE:
                want[-1] = (want[-1][0], 2 * i + 1)
        assert list(field.spans("")) == want


def test_masking_keeps_repeated_rows(spark):
    # The password is made up for the test.
    rows = [(1, "password=abc123def", "x", 3)] * 2 + [(1, "no secret", "y", None), (None, None, None, 0), (None, "token: abcdef99", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans string, n_chars int")
    got = sorted(secrets.mask_secrets(docs, secrets.fit(docs)).collect(), key=str)
    want = [(1, "password=[secret]", "x", 17)] * 2 + [(1, "no secret", "y", None), (None, None, None, 0), (None, "token: [secret]", "z", 15)]
    assert list(map(tuple, got)) == sorted(want, key=lambda r: str(spark.createDataFrame([r], docs.schema).first()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.scan_secrets(docs, secrets.fit(docs)).collect() == []

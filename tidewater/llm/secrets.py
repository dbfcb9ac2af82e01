"""Scan texts for secrets with rules and a linear-chain conditional random field.

The rules find keyword assignments, access keys and long hex strings.  The
random field learns from what the rules find in a bounded sample what secrets
look like: their shape, the words beside them and what their file is like.  It
then tags tokens as begin, inside or outside of a secret and so finds secrets
without a keyword or a fixed form.  Rule hits always stay; the field adds spans
that no rule hit touches.

Every token of every text is tagged, whatever it is made of.  Most score so far
outside that no path through them can be the best one.  They are settled at
once, and only the stretches between them are decoded.

Offsets are code points, ends exclusive.  A null text is empty.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import read_table

KINDS = ("assign", "access", "hex", "model")
MASK = "[secret]"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Fast tests of a whole text, one for each of the patterns above.
_MAYBE = (r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", r"AKIA[A-Z0-9]{16}", r"[0-9a-f]{24}")
_TOKEN = re.compile(r"([\w+/-]+)")
_HEX_ONLY = re.compile(r"[0-9a-f]+")
_WORD = re.compile(r"\w+")
#: Documents that the field learns from, about, and chains of tokens at most.
SAMPLE_DOCS = 20_000
SAMPLE_CHAINS = 4_000
#: Tokens of a chain that the field learns from.
CHAIN = 4
#: Distinct tokens whose scores are remembered, and their characters together.
REMEMBERED, REMEMBERED_CHARS = 200_000, 20_000_000
EPOCHS = 12
OUTSIDE, BEGIN, INSIDE = range(3)
SPANS = "array<struct<kind string, start bigint, end bigint, secret_start bigint>>"


def rule_spans(text: str, maybe: tuple[bool, ...] = (True,) * 3) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) of all rule hits, by start, then kind."""
    found = []
    if maybe[0]:
        found += [("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern, wanted in (("access", _ACCESS, maybe[1]), ("hex", _HEX, maybe[2])):
        if wanted:
            found += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def file_feature(text: str) -> str:
    """What the field sees of a token's file: its length and whether it looks like code."""
    return f"file={min(int(math.log10(len(text) + 1)), 6)}{'code' if '{' in text and ';' in text else ''}"


class _Kinds(dict):
    """Kind of each character, for ``str.translate``: digit, upper case, lower case or other."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        kind = self[code] = "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-"
        return kind


_KINDS = _Kinds()


def own_features(token: str) -> tuple[str, ...]:
    """What the field sees of a token itself: length, make-up, shape."""
    kinds = token.translate(_KINDS)
    return _kind_features(kinds, "9" in kinds and "A" not in kinds and _HEX_ONLY.fullmatch(token) is not None)


@lru_cache(65536)
def _kind_features(kinds: str, is_hex: bool) -> tuple[str, ...]:
    shape = re.sub(r"(.)\1+", r"\1", kinds)
    charset = "digits" if set(kinds) <= {"9", "-"} else "hex" if is_hex else "".join(sorted(set(kinds)))
    size = "short" if len(kinds) < 6 else min(len(kinds) // 4, 10)
    return ("bias", f"length={size}", f"changes={min(len(shape) // 3, 6)}", f"set={charset}", f"start={shape[:3]}", f"digit={'9' in kinds}")


def before_feature(token: str) -> str:
    """What the field sees of the token before."""
    return f"before={token.lower() if token.isalnum() else (_WORD.findall(token) or [''])[-1].lower()}"


def after_feature(token: str) -> str:
    """What the field sees of the token after."""
    return f"after={'digit' if token[:1].isdigit() else 'word' if token else 'none'}"


def mark_feature(gap: str) -> str:
    """What the field sees of the characters between a token and the one before."""
    return f"mark={gap.rstrip(' ')[-1:]}"


class _Scores(dict):
    """Row of each text in ``table``, which ``score`` fills when a text is first asked for."""

    def __init__(self, score: Callable[[str], tuple[float, ...]]):
        self.score, self.table, self.chars = score, np.zeros((1024, len(score("")))), 0

    def __missing__(self, text: str) -> int:
        row = self[text] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.score(text)
        self.chars += len(text)
        return row

    def rows(self, texts: list[str]) -> np.ndarray:
        if len(self) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.clear()
            self.chars = 0
        at = np.fromiter(map(self.__getitem__, texts), dtype=np.int64, count=len(texts))
        return self.table[at]


class TokenField:
    """Linear-chain conditional random field over (outside, begin, inside)."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.step = np.zeros((3, 3))
        self.barred = np.zeros((3, 3))
        self.barred[OUTSIDE, INSIDE] = -1e9  # inside needs a begin or an inside before it

        self._tokens = self._gaps = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tokens": None, "_gaps": None}

    def _weight(self, *features: str) -> tuple[float, ...]:
        known = [self.weights[f].tolist() for f in features if f in self.weights]
        return tuple(map(sum, zip(*known, strict=True))) if known else (0.0, 0.0, 0.0)

    def fit(self, data: list[tuple[list[list[str]], list[int]]], epochs: int = EPOCHS) -> TokenField:
        """Maximise the penalised likelihood of the tags with adaptive gradient steps; equal chains count together."""
        counted = Counter((json.dumps(x), tuple(y)) for x, y in data)
        rows = [(json.loads(x), y, n) for (x, y), n in sorted(counted.items())]
        seen = Counter(f for x, _, n in rows for token in x for f in set(token) for _ in range(min(n, 3)))
        place = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= 3)}
        rows = [([np.array([place[f] for f in token if f in place], dtype=np.int64) for token in x], y, min(n, 50)) for x, y, n in rows]
        weights, squares, step_squares = np.zeros((len(place), 3)), np.full((len(place), 3), 1e-6), np.full((3, 3), 1e-6)
        for _ in range(epochs):
            for x, y, n in rows:
                scores, step = np.array([weights[token].sum(axis=0) for token in x]), self.step + self.barred
                scores[0, INSIDE] = -1e9
                forward, backward = [scores[0]], [np.zeros(3)]
                for s in scores[1:]:
                    forward.append(s + np.logaddexp.reduce(forward[-1][:, None] + step, axis=0))
                for s in scores[:0:-1]:
                    backward.insert(0, np.logaddexp.reduce(step + s + backward[0], axis=1))
                total = np.logaddexp.reduce(forward[-1])
                for i, token in enumerate(x):
                    slope = -np.exp(forward[i] + backward[i] - total)
                    slope[y[i]] += 1
                    old = weights[token]
                    slopes = n * slope - 1e-2 * old
                    squares[token] += slopes * slopes
                    weights[token] = old + 0.3 * slopes / np.sqrt(squares[token])
                    if i:
                        pair = -np.exp(forward[i - 1][:, None] + step + scores[i] + backward[i] - total)
                        pair[y[i - 1], y[i]] += 1
                        slopes = n * pair - 1e-2 * self.step
                        step_squares += slopes * slopes
                        self.step = self.step + 0.3 * slopes / np.sqrt(step_squares)
        self.weights = dict(zip(place, weights, strict=True))
        return self

    def tag(self, scores: np.ndarray, first: bool = True, last: bool = True) -> list[int]:
        """Most likely tags for tokens with these scores, by Viterbi.

        Unless they are the ``first`` or ``last`` of their text, the token before
        or after is outside.
        """
        step, back = self.step + self.barred, []
        best = scores[0] + (self.barred[OUTSIDE] if first else step[OUTSIDE])
        for s in scores[1:]:
            options = best[:, None] + step
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + s
        tags = [int((best if last else best + step[:, OUTSIDE]).argmax())]
        for choice in reversed(back):
            tags.append(int(choice[tags[-1]]))
        return tags[::-1]

    def undecided(self, scores: np.ndarray) -> np.ndarray:
        """Which tokens may be part of a secret on the best path.

        A secret is on the best path only if setting all its tokens outside does
        not improve it.  So a token is outside for certain if every run of tokens
        around it loses more than the steps into, within and out of it can add.
        """
        step = self.step
        within = max(step[BEGIN, INSIDE], step[INSIDE, INSIDE]) - step[OUTSIDE, OUTSIDE]
        into = max(0, *(step[:, BEGIN] - step[:, OUTSIDE]))
        out = max(0, *(step[tag, n] - step[OUTSIDE, n] for tag in (BEGIN, INSIDE) for n in (OUTSIDE, BEGIN)))
        total = np.concatenate([[0], np.cumsum(scores[:, BEGIN:].max(axis=1) - scores[:, OUTSIDE] + max(0, within))])
        best = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        return best + into + out >= -1e-6

    def token_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, starts and ends of all tokens."""
        if self._tokens is None:
            weight = lru_cache(65536)(self._weight)
            self._tokens = _Scores(lambda t: weight(*own_features(t)) + weight(before_feature(t)) + weight(after_feature(t)))
            self._gaps = _Scores(lambda g: weight(mark_feature(g)))
        parts = _TOKEN.split(text)
        ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))
        around = self._tokens.rows(["", *parts[1::2], ""])
        scores = around[1:-1, :3] + around[:-2, 3:6] + around[2:, 6:] + self._gaps.rows(parts[:-1:2]) + self._weight(file_feature(text))
        return scores, ends[:-1:2], ends[1::2]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Secrets that the field tags in ``text``."""
        scores, starts, ends = self.token_scores(text)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], self.undecided(scores), [0]])))
        for lo, hi in edges.reshape(-1, 2).tolist():
            start = None
            for i, tag in enumerate(self.tag(scores[lo:hi], lo == 0, hi == len(scores)), lo):
                if tag != INSIDE and start is not None:
                    yield start, int(ends[i - 1])
                    start = None
                if tag == BEGIN:
                    start = int(starts[i])
            if start is not None:
                yield start, int(ends[hi - 1])


def labelled_chains(text: str, one_in: int = 1) -> Iterator[tuple[bool, list[list[str]], list[int]]]:
    """(has a secret, features, tags that the rules give) of chains of tokens: all with a secret, one in so many of the others."""
    secrets, file, parts = [(s, end) for _, _, end, s in rule_spans(text)], file_feature(text), _TOKEN.split(text)
    ends, tokens = np.cumsum([len(p) for p in parts]).tolist(), ["", *parts[1::2], ""]
    for first in range(1, len(parts), 2 * CHAIN):
        chain = range(first, min(first + 2 * CHAIN, len(parts)), 2)
        near = [s for s in secrets if s[0] < ends[chain[-1]] and ends[first - 1] < s[1]]
        if not near and zlib.crc32("".join(parts[first : chain[-1] + 1]).encode("utf-8", "replace")) % one_in:
            continue
        tags, last = [], None
        for i in chain:
            own = next((s for s in near if s[0] < ends[i] and ends[i - 1] < s[1]), None)
            tags.append(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
            last = own
        at = [i // 2 + 1 for i in chain]
        yield any(tags), [[*own_features(tokens[k]), before_feature(tokens[k - 1]), after_feature(tokens[k + 1]), mark_feature(parts[2 * k - 2]), file] for k in at], tags


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chains: int = SAMPLE_CHAINS) -> TokenField:
    """Learn from about ``sample_docs`` documents, chosen by a hash of ``doc_id``, and ``sample_chains`` chains at most.

    Up to half of the chains have a secret.  The others are thinned more, and count for those left out.
    """
    share, n = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5, docs.count()
    sample = docs.where(share * n < sample_docs).select(F.col("text").cast("string"))
    one_in = max(1, min(n, sample_docs) // 250)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for t in batch.column(0).drop_null() for c in labelled_chains(t.as_py(), one_in)]
            yield pa.RecordBatch.from_arrays([pa.array([c[0] for c in found], pa.bool_()), pa.array([json.dumps(c[1:]) for c in found], pa.string())], ["secret", "chain"])

    counted = sample.mapInArrow(run, "secret boolean, chain string").groupBy("secret", "chain").count()
    counted = materialize(counted, "secret-chains")
    total, data = counted.where("not secret").agg(F.sum("count")).first()[0], []
    for secret in (True, False):
        rows = counted.where(F.col("secret") == secret).orderBy(F.xxhash64("chain"), "chain").limit(sample_chains // 2).collect()
        left_out = 1 if secret or not rows else one_in * total / sum(r["count"] for r in rows)
        chains = [(json.loads(r["chain"]), round(min(r["count"] * left_out, 50))) for r in rows]
        data += [chain for chain, n in chains for _ in range(n)]
        if secret:  # once more without the keywords that the rules go by, so that the field learns what secrets look like themselves
            data += [([[f for f in token if not f.startswith(("before=", "mark="))] for token in x], y) for (x, y), n in chains for _ in range(n)]
    return TokenField().fit(data)


def spans_of(texts: pa.Array, field: TokenField) -> list[list[tuple[str, int, int, int]]]:
    """Rule hits and the field's own spans in every text, by start, then kind."""
    maybe = np.array([pc.fill_null(pc.match_substring_regex(texts, p), False).to_numpy(zero_copy_only=False) for p in _MAYBE])
    found = []
    for i, value in enumerate(texts):
        text = value.as_py() or ""
        spans = rule_spans(text, tuple(maybe[:, i]))
        spans += _untouched([("model", lo, hi, lo) for lo, hi in field.spans(text)], spans)
        found.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))
    return found


def scan_secrets(docs: DataFrame, field: TokenField) -> DataFrame:
    """(doc_id, spans) per document; see SPANS and ``spans_of``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "secret_start")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret_start", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(names, s, strict=True)) for s in spans] for spans in spans_of(batch.column(1), field)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {doc_id}, spans {SPANS}")


def _untouched(new: list[tuple], old: list[tuple]) -> list[tuple]:
    """Those of ``new`` that overlap none of ``old``; both are in order of their starts."""
    kept, i = [], 0
    reach = list(np.maximum.accumulate([s[2] for s in old])) if old else []
    for span in new:
        while i < len(old) and old[i][1] < span[2]:
            i += 1
        if not i or reach[i - 1] <= span[1]:
            kept.append(span)
    return kept


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts and digest of the rule hits, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = scan_secrets(docs, fit(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def masked(text: str, spans: list[tuple[str, int, int, int]]) -> str:
    """``text`` with the secrets of ``spans`` replaced by MASK; overlapping ones become a single mask."""
    parts, at = [], 0
    for start, end in sorted((s[3], s[2]) for s in spans):
        if end > at:
            parts += [text[at:start], MASK] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, field: TokenField) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask and ``n_chars`` corrected; rows and columns unchanged.

    Keywords stay.  Null texts stay null.
    """
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, texts = list(batch.columns), batch.column(columns.index("text"))
            found = spans_of(texts, field)
            hit = pa.array([bool(spans) for spans in found], pa.bool_())
            new = [masked(texts[i].as_py(), spans) for i, spans in enumerate(found) if spans]
            own[columns.index("text")] = pc.replace_with_mask(texts, hit, pa.array(new, texts.type))
            if "n_chars" in columns:
                n_chars = batch.column(columns.index("n_chars"))
                own[columns.index("n_chars")] = pc.replace_with_mask(n_chars, hit, pa.array([len(t) for t in new], n_chars.type))
            yield pa.RecordBatch.from_arrays(own, columns)

    return docs.mapInArrow(run, docs.schema)

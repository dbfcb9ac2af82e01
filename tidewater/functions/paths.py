"""Path and object-key expressions used when landing and retiring files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path) -> Column:
    """The last component of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def template(pattern: str, **values) -> Column:
    """Fill ``{name}`` placeholders of ``pattern`` with columns (or literals), e.g. ``/audits/{id}/areas``."""
    parts: list[Column] = []
    rest = pattern
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        v = values[name]
        parts.append((v if isinstance(v, Column) else F.lit(v)).cast("string"))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def replace_prefix(path, old: str, new: str) -> Column:
    """Swap a leading ``old`` for ``new`` once (paths without the prefix stay unchanged)."""
    p = _col(path)
    return F.when(p.startswith(old), F.concat(F.lit(new), F.substring(p, len(old) + 1, 1 << 30))).otherwise(p)

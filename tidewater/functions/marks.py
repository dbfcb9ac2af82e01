"""Time labels and bounds used to name and filter incremental exports.

All results are in UTC whatever the session time zone: wall-clock values are
taken after converting from the session zone (``current_timezone()``) to UTC,
and calendar parts are computed from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DEFAULT_GAP_SECONDS = 600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-less timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def mark_label(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC; the fraction is dropped, not rounded."""
    return F.date_format(utc_wall_clock(ts), LABEL_FORMAT)


def mark_millis(ts) -> Column:
    """Epoch milliseconds of the instant truncated to whole seconds."""
    return F.unix_seconds(_col(ts)) * F.lit(1000)


def minus_seconds(ts, seconds: int = DEFAULT_GAP_SECONDS) -> Column:
    """The instant ``seconds`` earlier (a safety gap below a high-water mark)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(seconds * 1_000_000))


def utc_date(ts) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of the instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def parse_timestamp_text(text, formats=("yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")) -> Column:
    """Parse timestamp text in any of ``formats`` (first match wins); null when none matches."""
    return F.coalesce(*[F.try_to_timestamp(_col(text), F.lit(f)) for f in formats])

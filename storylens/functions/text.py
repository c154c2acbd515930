"""Text, date and URL column expressions shared by the jobs."""

from __future__ import annotations

import datetime as _dt
import re as _re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text is blank when every character is in U+0000..U+0020 (control
# characters and the ASCII space); the model is never asked about it.
_BLANK = r"^[\x00-\x20]*+\z"

# Unicode white space as Python's str.strip() sees it: the White_Space
# property plus the four information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"


def is_blank(text: Column) -> Column:
    """True for null or all-blank text (characters U+0000 to U+0020 only)."""
    return text.isNull() | text.rlike(_BLANK)


def has_visible_char(text: Column) -> Column:
    """True when the text holds a character above U+0020."""
    return text.isNotNull() & ~text.rlike(_BLANK)


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, rf"(?U)^{_WS}++|(?<!{_WS}){_WS}++\z", "")


def distinct_words(text: Column) -> Column:
    """The different words of a text: runs of letters, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))


def strict_day(text: Column) -> Column:
    """Date of ``YYYY-MM-DD`` text naming a real date, else null (no trimming)."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


_DAY_TEXT = _re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def validate_day(day) -> _dt.date:
    """Check a lookup parameter before any data is read.

    Accepts a ``date`` or text of the strict form ``YYYY-MM-DD`` naming a
    real calendar date; anything else raises ``ValueError``.
    """
    if isinstance(day, _dt.datetime):
        raise ValueError(f"day must be a date, not a timestamp: {day!r}")
    if isinstance(day, _dt.date):
        return day
    if not isinstance(day, str) or not _DAY_TEXT.fullmatch(day):
        raise ValueError(f"day must be text of the form YYYY-MM-DD: {day!r}")
    try:
        return _dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"day is not a real date: {day!r}") from exc


def url_host(url: Column) -> Column:
    """Lower-cased host: the text after '://' up to '/', '?', '#' or ':'.

    Null when the url has no '://' or the host is empty.
    """
    host = F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1))
    return F.when(url.contains("://") & (host != ""), host)


def canonical_url(url: Column) -> Column:
    """Canonical form of a story link.

    Scheme and host are lower-cased, 'http' becomes 'https', everything
    from the first '?' or '#' is removed, then one trailing '/'.
    """
    no_query = F.regexp_replace(url, r"(?s)[?#].*\z", "")
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/]*)(.*)\z"
    scheme = F.lower(F.regexp_extract(no_query, parts, 1))
    scheme = F.when(scheme == "http", F.lit("https")).otherwise(scheme)
    host = F.lower(F.regexp_extract(no_query, parts, 2))
    rest = F.regexp_extract(no_query, parts, 3)
    rebuilt = F.when(no_query.rlike(parts), F.concat(scheme, F.lit("://"), host, rest)).otherwise(no_query)
    return F.regexp_replace(rebuilt, r"/\z", "")


def epoch_timestamp(seconds: Column) -> Column:
    """Timestamp of epoch seconds; null outside the years 1 to 9999."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(seconds))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_iso_text(when: _dt.datetime) -> str:
    """Zone-less ISO text of an instant in UTC: ``YYYY-MM-DDTHH:MM:SS``
    plus ``.ffffff`` when the fraction is non-zero. A naive value is taken
    as UTC."""
    if when.tzinfo is not None:
        when = when.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    text = when.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (f".{when.microsecond:06d}" if when.microsecond else "")

"""Strict parsing of device clock texts and validation of zone ids, as built-in expressions.

Device texts are accepted only in exact layouts, but with a lenient calendar: a
day of month beyond the month's end (up to 31) becomes the month's last day, and
24:00:00 with a zero fraction becomes midnight of the next day. Other out-of-range
fields are rejected (null), never adjusted.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with no fraction or exactly 3 or 6 fraction digits.
LOCAL_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{3}|[0-9]{6}))?\z"
# 'yyyy-MM-dd HH:mm:ss.S' with exactly one fraction digit.
UTC_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]))\z"
# Fixed-offset zone ids: optional UTC/GMT/UT prefix, a sign, then h, hh, hh:mm,
# hhmm, hh:mm:ss or hhmmss.
OFFSET_ZONE_PATTERN = r"^(UTC|GMT|UT)?[+-]([0-9]{1,2}|[0-9]{2}:?[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{6})\z"
# Zone ids that name UTC itself.
UTC_ZONE_IDS = ("Z", "UTC", "GMT", "UT")
# Names in the time-zone database that Java, and so Spark, cannot convert to.
NOT_REGIONS = {"Factory", "ROC", "localtime", "posixrules"}


def _field(text: Column, position: int, length: int) -> Column:
    return F.substring(text, position, length).try_cast("int")


def lenient_timestamp(text: Column, pattern: str) -> Column:
    """TIMESTAMP_NTZ of a text in ``pattern``, else null.

    Both accepted layouts are 'yyyy-MM-dd HH:mm:ss' plus an optional '.' and
    fraction digits, so once the anchored pattern matches, every field sits at a
    fixed position and is read with a substring instead of another regex match.
    """
    year, month, day = _field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2)
    hour, minute, second = _field(text, 12, 2), _field(text, 15, 2), _field(text, 18, 2)
    fraction = F.when(F.length(text) > 20, F.substring(text, 21, 6)).otherwise(F.lit(""))
    micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(fraction, 6, "0").try_cast("int"))
    in_range = (text.rlike(pattern) & (year >= 1) & month.between(1, 12) & day.between(1, 31)
                & minute.between(0, 59) & second.between(0, 59)
                & (hour.between(0, 23) | ((hour == 24) & (minute == 0) & (second == 0) & (micros == 0))))
    first_of_month = F.make_date(year, month, F.lit(1))
    clamped_day = F.least(day, F.dayofmonth(F.last_day(first_of_month)))
    date = F.date_add(first_of_month, clamped_day - 1 + F.when(hour == 24, 1).otherwise(0))
    seconds = (second + micros / F.lit(1_000_000)).cast("decimal(8,6)")
    stamp = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), F.pmod(hour, F.lit(24)),
                                 minute, seconds)
    return F.when(in_range, stamp)


# An ISO-8601 date, with a time and an offset if there are any.
ISO_TIME_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:T([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?"
                    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z")
# Epoch milliseconds of the years 1 to 9999, which ISO-8601 texts can name.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def message_timestamp(text: Column) -> Column:
    """TIMESTAMP of epoch milliseconds or an ISO-8601 date or date-time, cut to milliseconds, else null.

    Texts without an offset are in UTC.
    """
    def part(group: int, missing: str) -> Column:
        found = F.regexp_extract(text, ISO_TIME_PATTERN, group)
        return F.when(found == "", F.lit(missing)).otherwise(found)

    ms = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))
    iso = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), F.lit(":"), part(3, "00"), F.lit("."),
                   F.substring(part(4, "0"), 1, 3), part(5, "Z"))
    return (F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(ms))
            .when(text.rlike(ISO_TIME_PATTERN), iso.try_cast("timestamp")))


def instant_in_zone(epoch_ms: Column, zone: Column) -> Column:
    """TIMESTAMP_NTZ of an instant on the clocks of ``zone``, to the second; null for a null zone."""
    seconds = F.floor(epoch_ms / 1000).cast("decimal(18,6)")
    none = F.lit(0)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(none, none, none, seconds)
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def clock_text(stamp: Column, fraction_digits: int = 0) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a TIMESTAMP_NTZ, with up to 6 fraction digits.

    ``date_format`` would read the stamp as a time in the session's zone, where it may not exist.
    """
    text = stamp.cast("string")
    whole = F.substring(text, 1, 19)
    if not fraction_digits:
        return whole
    return F.concat(whole, F.lit("."), F.rpad(F.substring(text, 21, fraction_digits), fraction_digits, "0"))


def local_time_accepted(text: Column) -> Column:
    """True when a local terminal time parses (see :data:`LOCAL_TIME_PATTERN`)."""
    return F.coalesce(lenient_timestamp(text, LOCAL_TIME_PATTERN).isNotNull(), F.lit(False))


def region_zone_ids() -> list[str]:
    """Region ids of the standard time-zone database available to this process."""
    return sorted(zoneinfo.available_timezones() - NOT_REGIONS)


def zone_is_valid(zone: Column, region_ids: list[str] | None = None) -> Column:
    """True for a tz-database region id, Z/UTC/GMT/UT, or a fixed offset up to 18:00.

    Case-sensitive and without blanks; short names such as IST and offsets with a
    one-digit hour before minutes (+5:30) are invalid.
    """
    ids = region_ids if region_ids is not None else region_zone_ids()
    digits = F.regexp_replace(F.regexp_extract(zone, OFFSET_ZONE_PATTERN, 2), ":", "")
    hh = F.when(F.length(digits) <= 2, digits).otherwise(F.substring(digits, 1, 2)).try_cast("int")
    mm = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2)).otherwise(F.lit("0")).try_cast("int")
    ss = F.when(F.length(digits) == 6, F.substring(digits, 5, 2)).otherwise(F.lit("0")).try_cast("int")
    offset_ok = (zone.rlike(OFFSET_ZONE_PATTERN) & (hh <= 18) & (mm <= 59) & (ss <= 59)
                 & (hh * 3600 + mm * 60 + ss <= 18 * 3600))
    # Most rows name a region: a hash-set lookup settles them before any regex runs.
    return F.when(zone.isin(*UTC_ZONE_IDS) | zone.isin(*ids), F.lit(True)).otherwise(
        F.coalesce(offset_ok, F.lit(False)))

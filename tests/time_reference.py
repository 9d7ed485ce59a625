"""Plain-Python statements of the device time rules, row by row, for checking the jobs."""

from __future__ import annotations

import calendar
import datetime as dt
import re
import zoneinfo

LOCAL = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{3}|[0-9]{6}))?$")
UTC = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9])$")
OFFSET_ZONE = re.compile(r"^(UTC|GMT|UT)?([+-])([0-9]{1,2}|[0-9]{2}:?[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{6})$")
REGIONS = zoneinfo.available_timezones()


def offset_s(text, iso=False):
    if not text:
        return None
    parts = re.split(r"[+\-:]", text)
    if len(parts) < 3 or not re.fullmatch(r"[0-9]+", parts[1]) or not re.fullmatch(r"[0-9]+", parts[2]):
        return None
    total = int(parts[1]) * 3600 + int(parts[2]) * 60
    if total > 64800:
        return None
    if iso:
        sign = 1 if re.search(r"[+-]", text).group(0) == "+" else -1
    else:
        sign = 1 if text.startswith("UTC+") else -1
    return sign * total


def parse(text, pattern, frac_group):
    if text is None:
        return None
    m = pattern.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(frac_group) or ""
    micros = int(frac.ljust(6, "0")) if frac else 0
    if y < 1 or not 1 <= mo <= 12 or not 1 <= d <= 31 or mi > 59 or s > 59:
        return None
    if h > 24 or (h == 24 and (mi or s or micros)):
        return None
    d = min(d, calendar.monthrange(y, mo)[1])
    base = dt.datetime(y, mo, d, h % 24, mi, s, micros)
    return base + dt.timedelta(days=1) if h == 24 else base


def to_utc(local_time, utc_offset):
    ts, off = parse(local_time, LOCAL, 8), offset_s(utc_offset)
    if ts is None or off is None:
        return None
    return ts - dt.timedelta(seconds=off)


def zone_ok(zone):
    if zone is None:
        return False
    if zone in ("Z", "UTC", "GMT", "UT") or zone in REGIONS:
        return True
    m = OFFSET_ZONE.match(zone)
    if not m:
        return False
    digits = m.group(3).replace(":", "")
    hh = int(digits[:2]) if len(digits) > 2 else int(digits)
    mm = int(digits[2:4]) if len(digits) >= 4 else 0
    ss = int(digits[4:6]) if len(digits) == 6 else 0
    return hh <= 18 and mm <= 59 and ss <= 59 and hh * 3600 + mm * 60 + ss <= 64800


def to_local(utc_time, zone):
    ts = parse(utc_time, UTC, 7)
    if ts is None or not zone_ok(zone):
        return None
    if zone in REGIONS:
        tz = zoneinfo.ZoneInfo(zone)
    else:
        m = OFFSET_ZONE.match(zone)
        if m is None:
            tz = dt.timezone.utc
        else:
            digits = m.group(3).replace(":", "")
            hh = int(digits[:2]) if len(digits) > 2 else int(digits)
            mm = int(digits[2:4]) if len(digits) >= 4 else 0
            ss = int(digits[4:6]) if len(digits) == 6 else 0
            sign = 1 if m.group(2) == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=hh, minutes=mm, seconds=ss))
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(tz).strftime("%Y-%m-%d %H:%M:%S")

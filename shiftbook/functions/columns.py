"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.  Predicates follow SQL's three-valued
logic: a NULL input makes them NULL, which ``where`` treats as false.  Use
``truthy`` to turn such a predicate into a strict boolean inside aggregates.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbook.rules import DEFAULT_RULES, Rules

# Characters stripped from the ends of a cell: every character Python's
# str.isspace() accepts (ASCII and Unicode spaces, line and paragraph breaks).
_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def truthy(cond: Column) -> Column:
    """``cond`` with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def eligible(rules: Rules = DEFAULT_RULES) -> Column:
    """Title matches none of the ineligible LIKE patterns (ignoring case) and the
    role is not excluded.  NULL title or role gives NULL."""
    cond = None
    for pattern in rules.ineligible_title_patterns:
        part = ~F.col("event").ilike(pattern)
        cond = part if cond is None else cond & part
    for role in rules.excluded_roles:
        cond = cond & (F.col("role") != F.lit(role))
    return cond


def field_role(rules: Rules = DEFAULT_RULES) -> Column:
    """Role is not an excluded one (NULL role gives NULL)."""
    cond = None
    for role in rules.excluded_roles:
        part = F.col("role") != F.lit(role)
        cond = part if cond is None else cond & part
    return cond


def status_is(value: str) -> Column:
    return F.col("status") == F.lit(value)


def completed(rules: Rules = DEFAULT_RULES) -> Column:
    """Eligible and completed: the base of every completion count."""
    return status_is(rules.completed_status) & eligible(rules)


def flaked(rules: Rules = DEFAULT_RULES) -> Column:
    """A declined shift, or an eligible no-show.  In documented mode the
    exclusions apply to declines as well."""
    declined = status_is(rules.declined_status)
    no_show = status_is(rules.no_show_status)
    if rules.is_documented:
        return (declined | no_show) & eligible(rules)
    return declined | (no_show & eligible(rules))


def live(rules: Rules = DEFAULT_RULES) -> Column:
    """A shift that still stands: neither cancelled nor declined, field role."""
    return ((F.col("status") != F.lit(rules.cancelled_status))
            & (F.col("status") != F.lit(rules.declined_status))
            & field_role(rules))


def recruited(rules: Rules = DEFAULT_RULES) -> Column:
    """Credited to a recruiter, outside the excluded roles."""
    return F.col("recruited_by").isNotNull() & field_role(rules)


def attended(rules: Rules = DEFAULT_RULES) -> Column:
    """Completed at an event whose title lacks the case-sensitive marker."""
    return status_is(rules.completed_status) & ~F.col("event").contains(rules.attended_title_exclusion)


def standing(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("status").isin(*rules.standing_statuses)


def as_timestamp(as_of: datetime | str) -> Column:
    """The run's clock as a timestamp without zone (independent of the session
    time zone: the literal is built from text)."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(value: date | datetime | str) -> Column:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value)


def today(as_of: datetime | str) -> Column:
    return F.to_date(as_timestamp(as_of))


def trailing_window(day: Column, end: Column, days: int) -> Column:
    """``day`` lies in the ``days`` calendar days ending with ``end``, inclusive."""
    return day.between(F.date_sub(end, days - 1), end)


def split_last_name(name: Column | None = None) -> Column:
    """Text before the first comma, or the whole name without a comma."""
    name = F.col("name") if name is None else name
    return F.substring_index(name, ",", 1)


def split_first_name(name: Column | None = None) -> Column:
    """Text after the first comma, untrimmed, or the whole name without one."""
    name = F.col("name") if name is None else name
    return F.substr(name, F.instr(name, ",") + 1)


def contact_token(vanid: Column | None = None) -> Column:
    """Reversed upper-case hex digits of the id plus a check letter 'A' + id mod 17.

    NULL for a NULL or negative id."""
    vanid = F.col("vanid") if vanid is None else vanid
    return F.when(vanid >= 0, F.concat(F.reverse(F.hex(vanid)), F.chr(F.pmod(vanid, F.lit(17)) + 65)))


def contact_link(base_url: str, vanid: Column | None = None) -> Column:
    return F.concat(F.lit(base_url), contact_token(vanid))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.to_date(F.date_trunc("week", day))


def strip_edges(text: Column) -> Column:
    """Remove white space (Unicode aware) at both ends."""
    return F.trim(text, F.lit(_WHITESPACE))


def blank_to_null(text: Column) -> Column:
    stripped = strip_edges(text)
    return F.when(stripped != "", stripped)


def normalize_phone(phone: Column) -> Column:
    """Ten-digit form of a phone number, or NULL.

    Keeps the ASCII digits and drops a leading '1' when eleven remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substr(digits, F.lit(2))).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def parse_sheet_day(text: Column) -> Column:
    """A day written M/D/YYYY or YYYY-MM-DD; NULL when it is not a real day."""
    us = F.try_to_date(text, "M/d/yyyy")
    iso = F.try_to_date(text, "yyyy-MM-dd")
    return (F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), us)
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso))


def parse_sheet_time(text: Column) -> Column:
    """'h:mm AM/PM' (any case) or 24-hour 'H:mm' as 24-hour 'HH:mm'; else NULL."""
    twelve = r"^([0-9]{1,2}):([0-5][0-9]) ([AaPp][Mm])$"
    plain = r"^([0-9]{1,2}):([0-5][0-9])$"
    hour12 = F.regexp_extract(text, twelve, 1).try_cast("int")
    pm = F.upper(F.regexp_extract(text, twelve, 3)) == "PM"
    hour_from12 = F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    hour24 = F.regexp_extract(text, plain, 1).try_cast("int")
    as_twelve = F.when(text.rlike(twelve) & hour12.between(1, 12),
                       F.concat(F.lpad(hour_from12.cast("string"), 2, "0"), F.lit(":"),
                                F.regexp_extract(text, twelve, 2)))
    as_24 = F.when(text.rlike(plain) & hour24.between(0, 23),
                   F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"),
                            F.regexp_extract(text, plain, 2)))
    return F.coalesce(as_twelve, as_24)


def sheet_vanid_ok(text: Column) -> Column:
    """A run of ASCII digits that fits a bigint, optionally followed by '.0'."""
    return truthy(text.rlike(r"^[0-9]+(\.0)?$")) & sheet_vanid(text).isNotNull()


def sheet_vanid(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0$", "").try_cast("bigint")


def latest_key(value: Column) -> Column:
    """Ordering key for "the latest shift": greatest (date, time) with a NULL date
    above every date and, within a day, a NULL time above every time; ties go to
    the greatest ``value``.  Use with ``max``."""
    return F.struct(F.col("date").isNull().alias("d_null"), F.col("date").alias("d"),
                    F.col("time").isNull().alias("t_null"), F.col("time").alias("t"),
                    value.alias("v"))


def tier(c14: Column, c30: Column, rules: Rules = DEFAULT_RULES, compat: bool | None = None) -> Column:
    """Activity tier from the 14- and 30-day completion counts.

    Compat ladder: >= 2 in 14 days super_active; none in 14 days drop_off;
    else >= 2 in 30 days active; else almost_active.  Documented ladder:
    super_active, active, almost_active by 30-day count = 1, else drop_off.
    NULL counts read as 0."""
    if compat is None:
        compat = not rules.is_documented
    c14 = F.coalesce(c14, F.lit(0))
    c30 = F.coalesce(c30, F.lit(0))
    super_active, active, almost_active, drop_off = rules.tiers
    if compat:
        return (F.when(c14 >= rules.super_active_min, super_active)
                .when(c14 == 0, drop_off)
                .when(c30 >= rules.active_min, active)
                .otherwise(almost_active))
    return (F.when(c14 >= rules.super_active_min, super_active)
            .when(c30 >= rules.active_min, active)
            .when(c30 == rules.almost_active_count, almost_active)
            .otherwise(drop_off))


def tier_rank(curr_status: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """0 for the most likely tier to take a shift, 3 for the least."""
    expr = None
    for rank, name in enumerate(rules.tiers):
        expr = F.when(curr_status == name, rank) if expr is None else expr.when(curr_status == name, rank)
    return expr.otherwise(len(rules.tiers))


__all__ = [
    "truthy", "eligible", "field_role", "status_is", "completed", "flaked", "live", "recruited",
    "attended", "standing", "as_timestamp", "as_date", "today", "trailing_window",
    "split_last_name", "split_first_name", "contact_token", "contact_link", "week_start",
    "strip_edges", "blank_to_null", "normalize_phone", "parse_sheet_day", "parse_sheet_time",
    "sheet_vanid_ok", "sheet_vanid", "latest_key", "tier", "tier_rank",
]

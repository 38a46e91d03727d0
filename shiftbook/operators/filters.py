"""Row filters of the sign-up table.

Each keeps whole rows, repeats included, and leaves the columns to the caller.
The predicates live in ``shiftbook.functions.columns``; these wrappers exist
so a job reads like the business rule it applies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.rules import DEFAULT_RULES, Rules


def eligible_shifts(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sign-ups that count toward engagement: not cancelled-marked, not one-to-one
    meetings, not in an excluded role.  A NULL title or role drops the row."""
    return p.where(C.eligible(rules))


def completed_shifts(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible sign-ups with status exactly 'Completed'; any date counts."""
    return p.where(C.completed(rules))


def flaked_shifts(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every declined sign-up plus the eligible no-shows."""
    return p.where(C.flaked(rules))


def live_shifts(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sign-ups that still stand: not cancelled, not declined, field role.
    The title is ignored."""
    return p.where(C.live(rules))


def recruited_shifts(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sign-ups credited to a recruiter, outside the excluded roles."""
    return p.where(C.recruited(rules))


def attended_events(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed sign-ups whose title lacks the case-sensitive cancelled marker;
    role is ignored."""
    return p.where(C.attended(rules))


def recent_completed_shifts(p: DataFrame, as_of: datetime, days: int,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible completions dated in the ``days`` days ending today, inclusive."""
    return p.where(C.completed(rules) & C.trailing_window(F.col("date"), C.today(as_of), days))


def with_name_parts(p: DataFrame) -> DataFrame:
    """Adds ``last_name`` and ``first_name`` split at the first comma, untrimmed."""
    return p.withColumns({"last_name": C.split_last_name(), "first_name": C.split_first_name()})


def project_signups(p: DataFrame, cols: list[str], **computed) -> DataFrame:
    """Selected columns plus named computed columns, e.g.
    ``project_signups(p, ["vanid", "date"], last_name=split_last_name())``."""
    return p.select(*cols).withColumns(computed) if computed else p.select(*cols)


def with_date_anchors(df: DataFrame, as_of: datetime) -> DataFrame:
    """Adds ``today14`` and ``today30``: the run's day minus 14 and 30 days.
    They are shown in the book; the trailing windows themselves start 13 and 29
    days back."""
    t = C.today(as_of)
    return df.withColumns({"today14": F.date_sub(t, 14), "today30": F.date_sub(t, 30)})


def with_timestamp_anchors(df: DataFrame, as_of: datetime) -> DataFrame:
    """Adds ``today`` (the run's clock) and ``today14``/``today30``, exactly 14 and
    30 days earlier, keeping the time of day."""
    now = C.as_timestamp(as_of)
    return df.withColumns({"today": now,
                           "today14": now - F.make_dt_interval(F.lit(14)),
                           "today30": now - F.make_dt_interval(F.lit(30))})

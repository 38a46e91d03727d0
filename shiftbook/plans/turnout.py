"""How many volunteers will show up at each coming event."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.rules import DEFAULT_RULES, Rules

#: A title's own record counts as much as everyone's once it has this many past sign-ups.
TITLE_WEIGHT = 200


def expected_turnout(p: DataFrame, as_of: datetime, days: int = 14, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(event, date, signups, expected) for the standing sign-ups of the coming ``days``.

    ``expected`` is the number of sign-ups times the share of completed ones among past
    sign-ups with that title, drawn towards the share among all while the title has few.
    Past sign-ups count if they were entered before their shift, as the standing ones were;
    walk-ins and late entries would make the forecast too high.  Shares are of groups and
    not of people, so that errors of single people even out and a day's total fits."""
    today = C.today(as_of)
    standing = (p.where(C.standing(rules) & (F.col("date") > today) & (F.col("date") <= F.date_add(today, days)))
                .groupBy("event", "date").agg(F.count(F.lit(1)).alias("signups")))
    past = (p.where((F.col("date") < today) & (F.col("signup_date") < F.col("date")))
            .groupBy("event").agg(F.count(F.lit(1)).alias("n"), F.count_if(C.truthy(C.status_is(rules.completed_status))).alias("done")))
    every = past.agg(F.coalesce(F.sum("done") / F.sum("n"), F.lit(0.0)).alias("share"))  # a single row
    n, done = (F.coalesce(c, F.lit(0)) for c in ("n", "done"))
    share = (done + TITLE_WEIGHT * F.col("share")) / (n + TITLE_WEIGHT)
    # No record of past sign-ups has a NULL title: those take everyone's share.
    return (standing.join(past, "event", "left").join(F.broadcast(every))
            .select("event", "date", "signups", (F.col("signups") * share).alias("expected")))

"""People linked through shared phone numbers: connected components.

Person ids are linked through normalized ten-digit numbers (from ``phone`` and
``cell_phone``), directly or over other people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions import columns as C
from shiftbook.operators.components import connected_components
from shiftbook.operators.skew import skew_safe_join
from shiftbook.rules import DEFAULT_RULES, Rules
from shiftbook.session import ensure_checkpoint_dir


def phone_links(p: DataFrame) -> DataFrame:
    """Distinct (vanid, number) pairs over both phone columns."""
    people = p.where(F.col("vanid").isNotNull())
    numbers = people.select("vanid", F.explode(F.array(C.normalize_phone(F.col("phone")),
                                                       C.normalize_phone(F.col("cell_phone")))).alias("number"))
    return numbers.where(F.col("number").isNotNull()).distinct()


def connected_people(links: DataFrame) -> DataFrame:
    """(vanid, label) where label is the smallest vanid of the component.

    All people of a number are tied to the smallest one, which connects them
    without pairing them up."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    smallest = links.groupBy("number").agg(F.min("vanid").alias("first"))
    ties = skew_safe_join(links, smallest, ["number"], "inner").select("vanid", "first").distinct()
    return connected_components(ties, "vanid", "first").toDF("vanid", "label")


def duplicate_person_clusters(p: DataFrame) -> DataFrame:
    """Ids in components of two or more, with the component's smallest id and size."""
    labels = connected_people(phone_links(p))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    # One component can hold most ids: its label is a hot key.
    return (skew_safe_join(labels, sizes, ["label"], "inner").where(F.col("cluster_size") >= 2)
            .select("vanid", F.col("label").alias("cluster_id"), "cluster_size"))


def household_roster(p: DataFrame, roster: DataFrame, placeholders: tuple[int, ...], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The roster with one line per household: people linked through shared phone numbers.

    ``placeholders`` are ids that stand for many people and so link to no one.  A line
    shows the member most likely to take a shift, by tier, then smallest id and organizer."""
    links = phone_links(p.where(~F.col("vanid").isin(*placeholders)) if placeholders else p)
    shown = ["vanid", "proper_organizer", "curr_status", "name", "phone", "cell_phone", "myc_url"]
    likely = F.min(F.struct(C.tier_rank(F.col("curr_status"), rules).alias("tier"), *shown)).alias("line")
    scheduled = F.max(C.truthy(F.col("sched_bool") == "True").cast("int")).alias("scheduled")
    people = roster.groupBy("vanid").agg(likely, scheduled)
    homes = people.join(connected_people(links), "vanid", "left").groupBy(F.coalesce("label", "vanid").alias("household_id")).agg(
        F.count(F.lit(1)).alias("members"), F.sum("scheduled").alias("scheduled_members"), F.min("line").alias("line"))
    return homes.select("household_id", "members", "scheduled_members", *[f"line.{c}" for c in shown])


def restore_scrubbed_ids(p: DataFrame, placeholders: tuple[int, ...]) -> DataFrame:
    """Every sign-up with ``given_vanid`` and, in ``vanid``, the person it belongs to.

    A row whose id is NULL or a placeholder gets the id of the only person who has a row
    with the same name (blanks at the ends and case aside) and one of its phone numbers.
    If nobody or several people fit, and for all other rows, the id stays."""
    kept = [c for c in p.columns if c != "vanid"]
    name = F.lower(C.blank_to_null(F.col("name")))
    numbers = [C.normalize_phone(F.col(c)) for c in ("phone", "cell_phone")]
    lost = F.col("vanid").isNull() | C.truthy(F.col("vanid").isin(*placeholders))
    owners = (p.where(~lost).select(name.alias("_name"), F.explode(F.array(*numbers)).alias("_number"), "vanid")
              .where("_name is not null and _number is not null").groupBy("_name", "_number")
              .agg(F.min("vanid").alias("least"), F.max("vanid").alias("most")))
    # All rows that look alike get the same answer, so it is found once for them.
    asked = p.where(lost).select("name", "phone", "cell_phone").distinct()
    found = (asked.select("*", name.alias("_name"), F.explode(F.array(*numbers)).alias("_number")).join(owners, ["_name", "_number"])
             .groupBy("name", "phone", "cell_phone").agg(F.min("least").alias("least"), F.max("most").alias("most"))
             .where("least = most").select(F.struct("name", "phone", "cell_phone").alias("_person"), "least"))
    restored = (skew_safe_join(p.where(lost).withColumn("_person", F.struct("name", "phone", "cell_phone")), found, ["_person"], "left")
                .select(F.col("vanid").alias("given_vanid"), F.coalesce("least", "vanid").alias("vanid"), *kept))
    return p.where(~lost).select(F.col("vanid").alias("given_vanid"), "vanid", *kept).unionByName(restored)

"""Data-quality reports on the daily imports.

They expose the problems that distort the book before they do: placeholder
ids and skew, repeated rows, name and organizer spelling variants, people
without or with several organizers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftbook.functions import columns as C
from shiftbook.operators.ranking import top_k
from shiftbook.rules import DEFAULT_RULES, Rules
from shiftbook.schemas import PARTICIPANT_COLUMNS


def column_null_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blank strings and distinct values.

    All columns of all tables are profiled in one pass: cells are unpivoted to
    (table, column, value-as-text) and counted per distinct value with a
    map-side combined aggregate, then rolled up per column."""
    stacked = None
    catalog = []
    for table, df in tables.items():
        cells = []
        for field in df.schema.fields:
            catalog.append((table, field.name))
            cells.append(F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(field.name).cast("string").alias("value"),
                F.lit(isinstance(field.dataType, StringType)).alias("is_text")))
        part = df.select(F.lit(table).alias("table_name"), F.explode(F.array(*cells)).alias("cell"))
        part = part.select("table_name", "cell.*")
        stacked = part if stacked is None else stacked.unionByName(part)
    per_value = stacked.groupBy("table_name", "column_name", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").isNotNull() & (C.strip_edges(F.col("value")) == "")
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"))
    names = spark.createDataFrame(catalog, "table_name string, column_name string")
    return (F.broadcast(names).join(per_column, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("rows", "nulls", "blanks", "distinct_values")]))


def duplicate_signup_rows(p: DataFrame) -> DataFrame:
    """Sign-up rows repeated identically in every column, with their copies."""
    return (p.groupBy(*PARTICIPANT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def name_variants(p: DataFrame, sample_size: int = 5) -> DataFrame:
    """Ids seen under two or more distinct names, with the first names in binary order.

    The sample is a per-id top-k: Spark applies the ``<= k`` limit per group
    before the shuffle, so an id with very many names ships only k per task."""
    names = p.where(F.col("vanid").isNotNull() & F.col("name").isNotNull()).select("vanid", "name").distinct()
    counts = names.groupBy("vanid").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") >= 2)
    first = (names.withColumn("_r", F.row_number().over(Window.partitionBy("vanid").orderBy("name")))
             .where(F.col("_r") <= sample_size)
             .groupBy("vanid").agg(F.array_sort(F.collect_list("name")).alias("sample_names")))
    return counts.join(first, "vanid").select("vanid", "names", "sample_names")


def same_slot_double_bookings(p: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People booked into two different events at the same day and start time."""
    standing = ((F.col("status") != rules.cancelled_status) & (F.col("status") != rules.declined_status))
    rows = p.where(F.col("vanid").isNotNull() & F.col("date").isNotNull() & F.col("time").isNotNull()
                   & F.col("event").isNotNull() & standing)
    return (rows.groupBy("vanid", "date", "time")
            .agg(F.count(F.lit(1)).alias("bookings"), F.array_sort(F.collect_set("event")).alias("events"))
            .where(F.size("events") >= 2))


def organizer_spelling_variants(p: DataFrame, a: DataFrame) -> DataFrame:
    """Recruiter names equal to an assigned organizer only after trimming and
    lower-casing, with the number of sign-ups carrying each."""
    def norm(c):
        return F.lower(C.strip_edges(c))
    canonical = a.where(F.col("organizer").isNotNull()).select(F.col("organizer").alias("canonical")).distinct()
    recruiters = (p.where(F.col("recruited_by").isNotNull())
                  .groupBy(F.col("recruited_by").alias("variant")).agg(F.count(F.lit(1)).alias("rows")))
    variants = recruiters.join(canonical, F.col("variant") == F.col("canonical"), "left_anti")
    return (variants.withColumn("_k", norm(F.col("variant")))
            .join(canonical.withColumn("_k", norm(F.col("canonical"))), "_k")
            .select("variant", "canonical", "rows"))


def late_entered_signups(p: DataFrame) -> DataFrame:
    """Per status, sign-ups and how many were entered after their shift day."""
    return p.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(C.truthy(F.col("signup_date") > F.col("date"))).alias("late"))


def heaviest_person_ids(p: DataFrame, k: int = 10) -> DataFrame:
    """The ids with the most sign-up rows (ties by smaller id) and their distinct names."""
    per_id = (p.where(F.col("vanid").isNotNull()).groupBy("vanid")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("distinct_names")))
    return top_k(per_id, k, [F.col("rows").desc(), F.col("vanid").asc()], "id_rank").select(
        "id_rank", "vanid", "rows", "distinct_names")


def orphan_assignments(p: DataFrame, a: DataFrame) -> DataFrame:
    """Distinct assignment rows of people who never signed up."""
    signed = p.where(F.col("vanid").isNotNull()).select("vanid").distinct()
    return a.distinct().join(signed, "vanid", "left_anti")


def unassigned_volunteers(p: DataFrame, a: DataFrame) -> DataFrame:
    """People who signed up but have no assignment naming an organizer."""
    assigned = a.where(F.col("vanid").isNotNull() & F.col("organizer").isNotNull()).select("vanid").distinct()
    people = (p.where(F.col("vanid").isNotNull()).groupBy("vanid")
              .agg(F.count(F.lit(1)).alias("signups"), F.max("date").alias("last_date")))
    return people.join(assigned, "vanid", "left_anti")


def multi_assigned_volunteers(a: DataFrame) -> DataFrame:
    """People with two or more assignment rows and their distinct organizers, sorted."""
    return (a.where(F.col("vanid").isNotNull()).groupBy("vanid")
            .agg(F.count(F.lit(1)).alias("assignment_rows"),
                 F.array_sort(F.collect_set("organizer")).alias("organizers"))
            .where(F.col("assignment_rows") >= 2))

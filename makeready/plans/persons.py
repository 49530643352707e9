"""Earned hours per resolved person, unlike the reports, which group by exact name spelling.

A person is identified by employee ID, regardless of the names logged with it. Because the log
can contain errors, these rules apply:

- An ID rarely logged with a name is treated as a typo and replaced by the name's most frequent ID.
- IDs that share a name in non-overlapping periods are merged as one person who was given a new ID.
- IDs that share a name in overlapping periods are different people and are not merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lower,
    mode,
    percentile_approx,
    regexp_replace,
    struct,
    translate,
    trim,
)

from makeready.functions.clock import month_start
from makeready.functions.measures import exact_sum3
from makeready.operators.filters import filter_press_stage
from makeready.operators.graphs import connected_components
from makeready.operators.joins import lookup
from makeready.operators.ordered import max_preceding, order_within_groups
from makeready.operators.rollups import sum_hours
from makeready.operators.slices import SLICE_KEYS_WITHIN_JOB, is_employee_work
from makeready.plans.inputs import load_detail, load_entries
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.workspace import materialize, run_concurrently

_SLICE_KEYS = ["order_id", *SLICE_KEYS_WITHIN_JOB]


def identify_persons(entries: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Map each trusted (``name``, ``employee_id``) pair to a ``person_id`` and ``person``.

    ``name`` is normalized for case, accents and whitespace. A pair is trusted if it is the name's
    most frequent pair (``is_usual``), or has at least ``min_share`` of the entry count of both the
    name's and the ID's most frequent pair. ``person_id`` is the person's minimum employee ID, and
    ``person`` is their most frequent spelling.
    """
    pairs = materialize(_find_trusted_pairs(entries, min_share))
    ordered = order_within_groups(
        pairs, ["name"], ["first_day", "employee_id"]
    ).with_earlier(before=max_preceding(struct("last_day", "employee_id")))
    id_changes = ordered.rows.filter("before.last_day < first_day")
    edges = id_changes.selectExpr("employee_id AS one", "before.employee_id AS other")
    components = connected_components(edges).toDF("employee_id", "person_id")
    persons = lookup(pairs, components, ["employee_id"], "left")
    persons = persons.withColumn("person_id", coalesce("person_id", "employee_id"))
    canonical_names = persons.groupBy("person_id").agg(
        F.max("spelling")["employee"].alias("person")
    )
    resolved = lookup(persons, canonical_names, ["person_id"])
    return materialize(
        resolved.select("name", "employee_id", "is_usual", "person_id", "person")
    )


def compute_hours_by_person(
    detail: DataFrame,
    entries: DataFrame,
    persons: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate monthly hours and count distinct ``names`` per :func:`identify_persons` person.

    Each slice is attributed entirely to the most frequent employee ID among its entries. A name
    that was never logged with an ID forms its own group, with a null ``person_id``.
    """
    slice_employee_ids = (
        filter_press_stage(entries.filter(is_employee_work()), rules)
        .groupBy("order_id", "employee", col("end_ts").cast("date").alias("calc_date"))
        .agg(mode("employee_id", deterministic=True).alias("employee_id"))
    )
    monthly = detail.join(slice_employee_ids, _SLICE_KEYS).withColumn(
        "month_start", month_start("business_date")
    )
    hours = sum_hours(monthly, ["month_start", "employee", "employee_id"])
    identities = persons.withColumn("who", struct("person_id", "person"))
    pair_lookup = identities.select("name", "employee_id", "who")
    name_lookup = identities.filter("is_usual").selectExpr("name", "who AS usually")
    hours = hours.withColumn("name", _normalize_name())
    hours = lookup(hours, pair_lookup, ["name", "employee_id"], "left")
    identity = coalesce("who", "usually")
    person = coalesce(identity["person"], "employee").alias("person")
    return (
        lookup(hours, name_lookup, ["name"], "left")
        .groupBy("month_start", identity["person_id"].alias("person_id"), person)
        .agg(
            count_distinct("employee").alias("names"),
            exact_sum3("earned_h").alias("earned_h"),
            exact_sum3("target_h").alias("target_h"),
        )
    )


def earned_hours_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly earned and target hours per person, across all their logged names and IDs."""
    entries = load_entries(spark, data_dir)
    detail, persons = run_concurrently(
        spark, lambda: load_detail(spark, data_dir), lambda: identify_persons(entries)
    )
    return compute_hours_by_person(detail, entries, persons)


def _normalize_name() -> Column:
    unaccented = translate(lower("employee"), "áàâãçéêíóôõúü", "aaaaceeiooouu")
    return trim(regexp_replace(regexp_replace(unaccented, r"\p{M}", ""), r"\h+", " "))


def _find_trusted_pairs(entries: DataFrame, min_share: float) -> DataFrame:
    """Return the trusted (name, employee ID) pairs with their active date ranges.

    A range runs from the 5th to the 95th percentile, so outliers such as a mistyped year do not
    distort it.
    """
    date_range = percentile_approx(col("end_ts").cast("date"), [0.05, 0.95])
    pairs = materialize(
        entries.dropna(subset=["employee_id", "employee"])
        .groupBy("employee_id", "employee")
        .agg(count("*").alias("uses"), date_range.alias("days"))
        .groupBy("employee_id", _normalize_name().alias("name"))
        .agg(
            F.sum("uses").alias("entries"),
            F.max(struct("uses", "employee", "days")).alias("spelling"),
        )
    )
    max_by_name = pairs.groupBy("name").agg(
        F.max(struct("entries", "employee_id")).alias("usual")
    )
    max_by_id = pairs.groupBy("employee_id").agg(F.max("entries").alias("most"))
    is_frequent = col("entries") >= min_share * greatest("usual.entries", "most")
    return (
        lookup(lookup(pairs, max_by_name, ["name"]), max_by_id, ["employee_id"])
        .withColumn("is_usual", col("employee_id") == col("usual.employee_id"))
        .filter(col("is_usual") | is_frequent)
        .selectExpr(
            "*", "spelling.days[0] AS first_day", "spelling.days[1] AS last_day"
        )
    )

"""Reports over arrivals: who is in the country on each day, and the dashboard's table with all its subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import sas_date, whole_int
from starloom.sources import labels

ALL, UNKNOWN = "all", "unknown"


def visitors_present(raw: DataFrame) -> DataFrame:
    """Rows (day, cod_visa, present) for every day between the earliest and the latest arrival.

    A stay is two events: one more visitor on the day of arrival, one fewer on the day after departure.  Summed up per
    day, they leave a row per day and category, and a running sum over those gives the visitors.  Stays are never
    spread over their days.  Copies of an arrival record count once, a missing departure has no end, and a departure
    before the arrival means no stay.
    """
    visitors = raw.groupBy(F.col("cicid").alias("id")).agg(F.min(F.struct(
        whole_int("i94visa").alias("cod_visa"), whole_int("arrdate").alias("arrived"), whole_int("depdate").alias("left"))).alias("v"))
    stays = F.coalesce(F.col("v.left") >= F.col("v.arrived"), F.lit(True)).cast("int")
    events = F.array(F.struct(F.col("v.arrived").alias("day"), stays.alias("change"), F.lit(True).alias("arrival")),
                     F.struct((F.col("v.left") + 1).alias("day"), (-stays).alias("change"), F.lit(False).alias("arrival")))
    changes = (visitors.select("v.cod_visa", F.explode(events).alias("e")).where("e.day is not null")
               .groupBy("cod_visa", "e.day").agg(F.sum("e.change").alias("change"), F.max("e.arrival").alias("arrival")))
    # From here on there is at most a row per category and day, or one per category.
    everywhere = Window.partitionBy()
    first, last = (f(F.when(F.col("arrival"), F.col("day"))) for f in (F.min, F.max))
    calendar = (changes.groupBy("cod_visa").agg(first.alias("first"), last.alias("last"))
                .withColumn("first", F.min("first").over(everywhere)).withColumn("last", F.max("last").over(everywhere))
                .select("cod_visa", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("change"), F.lit(True).alias("listed")))
    in_order = Window.partitionBy("cod_visa").orderBy("day")
    days = (calendar.unionByName(changes.select("cod_visa", "day", "change", F.lit(False).alias("listed")))
            .groupBy("cod_visa", "day").agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
            .withColumn("present", F.sum("change").over(in_order)))
    return days.where("listed").select(sas_date("day").alias("day"), "cod_visa", "present")


def _label(label: str) -> Column:
    return F.coalesce(F.col(label), F.lit(UNKNOWN))


def arrivals_dashboard(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrivals, departures and mean stay in days by month, mode and visa, with the subtotals over any of them.

    The arrivals are read once and counted per month and pair of codes.  Labels and subtotals are made from these
    counts.  Whether a column is summed over comes from the grouping itself, so a label that reads 'all' stays a
    group of its own.
    """
    stay = F.when(F.col("depdate") >= F.col("arrdate"), F.col("depdate") - F.col("arrdate"))
    counts = raw.groupBy(whole_int("i94yr").alias("year"), whole_int("i94mon").alias("mon"),
                         whole_int("i94mode").alias("cod_mode"), whole_int("i94visa").alias("cod_visa")).agg(
        F.count("*").alias("arrivals"), F.count(stay).alias("departed"), F.sum(stay).alias("days"))
    named = (counts.join(labels.modes(lines), "cod_mode", "left").join(labels.visas(lines), "cod_visa", "left")
             .select(F.format_string("%04d-%02d", "year", "mon").alias("month"), _label("mode").alias("mode"),
                     _label("visa").alias("visa"), "arrivals", "departed", "days"))
    groups = ["month", "mode", "visa"]
    totals = named.cube(*groups).agg(
        *[F.grouping(g).alias(f"over_{g}") for g in groups], F.sum("arrivals").alias("arrivals"),
        F.sum("departed").alias("departed"), F.sum("days").alias("days"))
    shown = [F.when(F.col(f"over_{g}") == 1, ALL).otherwise(F.col(g)).alias(g) for g in groups]
    return totals.select(*shown, "arrivals", "departed", (F.col("days") / F.nullif("departed", F.lit(0))).alias("mean_stay_days"))


def with_labels(star: dict[str, DataFrame]) -> DataFrame:
    """One row per arrival of the stored star, with its codes spelled out and the population of its state.

    NULL and unlisted codes give NULL.  The code tables come from the fixed label file, so each is small.
    """
    codes = [("country", "cod_country", "cod_country_cit", "country_cit"), ("country", "cod_country", "cod_country_res", "country_res"),
             ("port", "cod_port", "cod_port", "port"), ("mode", "cod_mode", "cod_mode", "mode"), ("visa", "cod_visa", "cod_visa", "visa")]
    arrivals = star["immigration"].select("id_cic", "cod_state", *[column for *_, column, _ in codes])
    for table, key, column, name in codes:
        labelled = star[table].select(F.col(key).alias("_code"), F.col(table).alias(name))
        arrivals = arrivals.join(labelled, F.col(column) == F.col("_code"), "left").drop("_code")
    people = star["us_demographic"].groupBy(F.col("state_code").alias("cod_state")).agg(F.sum("total_population").alias("state_population"))
    return arrivals.join(people, "cod_state", "left").select("id_cic", *[name for *_, name in codes], "state_population")

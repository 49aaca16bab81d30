"""The arrivals (immigration) star: typed fact, code dimensions, state demographics.

Questions over the fact count arrivals per code first (a partial
aggregation that absorbs a port or state holding a large share of the
rows) and only then join the code tables, so no join ever sees fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import parse_mmddyyyy, sas_date, whole_int, whole_long
from starloom.operators.selection import keyed_positions
from starloom.sources import labels

# Raw arrival column -> star column, for the columns the star uses.
RENAMES = [
    ("cicid", "id_cic"), ("i94yr", "year"), ("i94mon", "month"), ("i94cit", "cod_country_cit"),
    ("i94res", "cod_country_res"), ("i94port", "cod_port"), ("arrdate", "arrival_date"),
    ("i94mode", "cod_mode"), ("i94addr", "cod_state"), ("depdate", "departure_date"),
    ("i94bir", "age"), ("i94visa", "cod_visa"), ("count", "count"), ("biryear", "birth_year"),
    ("dtaddto", "date_admitted"), ("gender", "gender"), ("airline", "airline"),
    ("admnum", "adm_num"), ("fltno", "flight_number"), ("visatype", "visa_type"),
]

DEMOGRAPHIC_SUMS = [
    ("male_population", "male_population"), ("female_population", "female_population"),
    ("total_population", "total_population"), ("number_of_veterans", "number_veterans"),
    ("foreign_born", "foreign_born"),
]

#: Columns and types of the stored tables.
STAR_SCHEMAS = {
    "country": "cod_country int, country string",
    "port": "cod_port string, port string",
    "mode": "cod_mode int, mode string",
    "visa": "cod_visa int, visa string",
    "us_demographic": ("state_code string, state string, male_population long, female_population long, "
                       "total_population long, number_veterans long, foreign_born long"),
    "immigration": ("id_cic long, year int, month int, cod_country_cit int, cod_country_res int, cod_port string, "
                    "arrival_date date, cod_mode int, cod_state string, departure_date date, age int, cod_visa int, "
                    "count int, birth_year int, date_admitted date, gender string, airline string, adm_num long, "
                    "flight_number string, visa_type string"),
}


def renamed(raw: DataFrame) -> DataFrame:
    """The used raw columns under the star's names, values and types unchanged."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in RENAMES])


def immigration_fact(raw: DataFrame) -> DataFrame:
    """One typed fact row per raw arrival record, no filter and no de-duplication.

    Doubles become integers by dropping the fraction, SAS day counts become
    dates, ``dtaddto`` is parsed as MMddyyyy (NULL unless a real 8-digit date).
    """
    c = F.col
    return raw.select(
        whole_long(c("cicid")).alias("id_cic"), whole_int(c("i94yr")).alias("year"),
        whole_int(c("i94mon")).alias("month"), whole_int(c("i94cit")).alias("cod_country_cit"),
        whole_int(c("i94res")).alias("cod_country_res"), c("i94port").alias("cod_port"),
        sas_date(c("arrdate")).alias("arrival_date"), whole_int(c("i94mode")).alias("cod_mode"),
        c("i94addr").alias("cod_state"), sas_date(c("depdate")).alias("departure_date"),
        whole_int(c("i94bir")).alias("age"), whole_int(c("i94visa")).alias("cod_visa"),
        whole_int(c("count")).alias("count"), whole_int(c("biryear")).alias("birth_year"),
        parse_mmddyyyy(c("dtaddto")).alias("date_admitted"), c("gender"), c("airline"),
        whole_long(c("admnum")).alias("adm_num"), c("fltno").alias("flight_number"),
        c("visatype").alias("visa_type"))


def state_demographics(cities: DataFrame) -> DataFrame:
    """Per (state_code, state) sums of the population columns read as integers.

    Every input row counts (a city counts once per group row it has); NULLs are
    skipped and an all-NULL group sums to NULL.
    """
    sums = [F.sum(F.col(src).try_cast("long")).alias(dst) for src, dst in DEMOGRAPHIC_SUMS]
    return cities.groupBy("state_code", "state").agg(*sums)


def group_sum_text(cities: DataFrame, keys: list[str], measure: str, out: str) -> DataFrame:
    """Sum of a text measure read as integer per group, plus the group's row count."""
    return cities.groupBy(*keys).agg(F.sum(F.col(measure).try_cast("long")).alias(out),
                                     F.count(F.lit(1)).alias("rows"))


def _counts(raw: DataFrame, code) -> DataFrame:
    return raw.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("total"))


def arrivals_by_mode(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrivals per listed travel mode label, largest first, ties by label."""
    per_code = _counts(raw, whole_int(F.col("i94mode")))
    dim = labels.modes(lines)
    return (per_code.join(dim, per_code.code == dim.cod_mode)
            .groupBy(F.col("mode")).agg(F.sum("total").cast("long").alias("total"))
            .orderBy(F.desc("total"), "mode"))


def arrivals_by_visa(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrivals per visa category label, largest first, ties by label."""
    per_code = _counts(raw, whole_int(F.col("i94visa")))
    dim = labels.visas(lines)
    return (per_code.join(dim, per_code.code == dim.cod_visa)
            .groupBy(F.col("visa")).agg(F.sum("total").cast("long").alias("total"))
            .orderBy(F.desc("total"), "visa"))


def arrivals_by_state(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """States of the demographics data ranked by arrivals (exact, case-sensitive codes)."""
    per_code = _counts(raw, F.col("i94addr"))
    known = cities.select(F.col("state_code").alias("code")).distinct()
    joined = per_code.join(known, "code").select(F.col("code").alias("state_code"), "total")
    ranked = keyed_positions(joined, [F.desc("total"), F.asc("state_code")], "rank")
    return ranked.select("rank", "state_code", F.col("total").cast("long").alias("total")).orderBy("rank")


def arrivals_by_port(raw: DataFrame) -> DataFrame:
    """Arrivals per port code, largest first, ties by code in byte order, with positions."""
    per_port = raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("n"))
    ranked = keyed_positions(per_port, [F.desc("n"), F.asc("i94port")], "position")
    return ranked.select("position", "i94port", "n").orderBy("position")


def arrivals_with_port(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrival rows joined to the port dimension on the exact code; unlisted ports drop out.

    The port table comes from the fixed label file (hundreds of rows); adaptive
    execution broadcasts it by its measured size.
    """
    dim = labels.ports(lines)
    facts = raw.select(whole_long(F.col("cicid")).alias("id_cic"), F.col("i94port").alias("cod_port"))
    return facts.join(dim, "cod_port").select("id_cic", "cod_port", "port")


def missing_references(raw: DataFrame, lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Per referencing column, the arrival rows whose non-NULL code is not in its dimension.

    Arrivals are counted per distinct code of each column first; only those
    small per-code tables meet the dimensions (anti-joins).
    """
    dims = {
        "country": labels.countries(lines).select(F.col("cod_country").alias("code")),
        "port": labels.ports(lines).select(F.col("cod_port").alias("code")),
        "mode": labels.modes(lines).select(F.col("cod_mode").alias("code")),
        "visa": labels.visas(lines).select(F.col("cod_visa").alias("code")),
        "state": cities.select(F.col("state_code").alias("code")).distinct(),
    }
    refs = [("i94cit", "country", True), ("i94res", "country", True), ("i94port", "port", False),
            ("i94mode", "mode", True), ("i94visa", "visa", True), ("i94addr", "state", False)]
    out = None
    for column, dim, numeric in refs:
        code = whole_int(F.col(column)) if numeric else F.col(column)
        per_code = _counts(raw.where(F.col(column).isNotNull()), code)
        missing = per_code.join(dims[dim], "code", "left_anti")
        row = missing.agg(F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("observed")) \
            .select(F.lit(column).alias("column"), "observed")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("observed") == 0)

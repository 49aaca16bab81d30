"""Jobs over arrival records, the code-label file and city demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import parse_mmddyyyy, sas_date, whole_long
from starloom.operators import events as ev
from starloom.plans import arrivals as arr
from starloom.plans import quality, visits
from starloom.schemas import read_table
from starloom.session import scratch_path, use_utc
from starloom.sinks import loads
from starloom.sources import labels


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


# Label entries in SQL: block starts carried down the line order, end markers
# carried the same way, entry lines split into code and label.
LABEL_ENTRIES_CTE = r"""
marked AS (
  SELECT line_no, line,
    CASE WHEN regexp_extract(line, '^\s*(?:value\s+|/\*\s*)(\S+)', 1)
              IN ('i94cntyl', '$i94prtl', 'i94model', 'i94addrl', 'I94VISA')
         THEN regexp_extract(line, '^\s*(?:value\s+|/\*\s*)(\S+)', 1) END AS start_name,
    CASE WHEN regexp_matches(line, '^\s*;\s*$') THEN line_no END AS semi_mark,
    CASE WHEN contains(line, '*/') THEN line_no END AS close_mark,
    CASE WHEN regexp_matches(line, '^[ \t]*$') THEN line_no END AS blank_mark
  FROM label_lines),
annotated AS (
  SELECT line_no, line,
    last_value(start_name IGNORE NULLS) OVER w AS block,
    last_value(CASE WHEN start_name IS NOT NULL THEN line_no END IGNORE NULLS) OVER w AS block_line,
    last_value(semi_mark IGNORE NULLS) OVER w AS last_semicolon,
    last_value(close_mark IGNORE NULLS) OVER w AS last_close,
    last_value(blank_mark IGNORE NULLS) OVER w AS last_blank
  FROM marked
  WINDOW w AS (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
entries AS (
  SELECT block, line_no, block_line, last_semicolon, last_close, last_blank,
    CASE WHEN regexp_matches(line, '^\s*''')
         THEN regexp_extract(line, '^\s*(?:''([^'']*)''|([0-9]+))\s*=\s*(?:''((?:[^'']|'''')*)''|([^'';]*?))\s*;?\s*$', 1)
         ELSE regexp_extract(line, '^\s*(?:''([^'']*)''|([0-9]+))\s*=\s*(?:''((?:[^'']|'''')*)''|([^'';]*?))\s*;?\s*$', 2)
    END AS code,
    trim(CASE WHEN regexp_matches(line, '=\s*''')
         THEN replace(regexp_extract(line, '^\s*(?:''([^'']*)''|([0-9]+))\s*=\s*(?:''((?:[^'']|'''')*)''|([^'';]*?))\s*;?\s*$', 3), '''''', '''')
         ELSE regexp_extract(line, '^\s*(?:''([^'']*)''|([0-9]+))\s*=\s*(?:''((?:[^'']|'''')*)''|([^'';]*?))\s*;?\s*$', 4)
    END, ' ' || chr(9)) AS label
  FROM annotated
  WHERE block IS NOT NULL
    AND regexp_matches(line, '^\s*(?:''([^'']*)''|([0-9]+))\s*=\s*(?:''((?:[^'']|'''')*)''|([^'';]*?))\s*;?\s*$'))
"""

_COUNTRY_DIM = "SELECT CAST(code AS INT) AS cod_country, arg_max(label, line_no) AS country FROM entries WHERE block = 'i94cntyl' GROUP BY 1"
_PORT_DIM = ("SELECT code AS cod_port, arg_max(label, line_no) AS port FROM entries WHERE block = '$i94prtl' "
             "AND (last_semicolon IS NULL OR last_semicolon < block_line) GROUP BY 1")
_MODE_DIM = "SELECT CAST(code AS INT) AS cod_mode, arg_max(label, line_no) AS mode FROM entries WHERE block = 'i94model' GROUP BY 1"
_VISA_DIM = ("SELECT CAST(code AS INT) AS cod_visa, arg_max(label, line_no) AS visa FROM entries WHERE block = 'I94VISA' "
             "AND (last_close IS NULL OR last_close < block_line) GROUP BY 1")


# ------------------------------------------------------------ label file

def code_label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry line of the five code blocks as (block, line_no, code, label)."""
    (lines,) = _inputs(spark, data_dir, "label_lines")
    return labels.code_labels(lines)


CODE_LABEL_ENTRIES_SQL = f"WITH {LABEL_ENTRIES_CTE} SELECT block, line_no, code, label FROM entries"


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes and labels, invalid-country entries included."""
    (lines,) = _inputs(spark, data_dir, "label_lines")
    return labels.countries(lines)


COUNTRY_DIMENSION_SQL = f"WITH {LABEL_ENTRIES_CTE} {_COUNTRY_DIM}"


def port_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """All port codes, unquoted and exact, with the label of their last listing."""
    (lines,) = _inputs(spark, data_dir, "label_lines")
    return labels.ports(lines)


PORT_DIMENSION_SQL = f"WITH {LABEL_ENTRIES_CTE} {_PORT_DIM}"


def mode_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel mode codes and labels."""
    (lines,) = _inputs(spark, data_dir, "label_lines")
    return labels.modes(lines)


MODE_DIMENSION_SQL = f"WITH {LABEL_ENTRIES_CTE} {_MODE_DIM}"


def visa_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visa category codes and labels held inside a comment of the label file."""
    (lines,) = _inputs(spark, data_dir, "label_lines")
    return labels.visas(lines)


VISA_DIMENSION_SQL = f"WITH {LABEL_ENTRIES_CTE} {_VISA_DIM}"


def cleaned_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode and visa lines split at '=' with blanks, quotes and ';' stripped."""
    (lines,) = _inputs(spark, data_dir, "label_lines")
    return labels.split_clean(lines)


CLEANED_LABEL_PARTS_SQL = f"""
WITH {LABEL_ENTRIES_CTE.split('entries AS')[0].rstrip().rstrip(',')}
SELECT line_no,
  trim(regexp_replace(trim(split_part(line, '=', 1), ' ' || chr(9)), '[\'';]', '', 'g'), ' ' || chr(9)) AS code,
  trim(regexp_replace(trim(split_part(line, '=', 2), ' ' || chr(9)), '[\'';]', '', 'g'), ' ' || chr(9)) AS label
FROM annotated
WHERE len(string_split(line, '=')) = 2
  AND ((block = 'i94model' AND (last_blank IS NULL OR last_blank < block_line))
    OR (block = 'I94VISA' AND (last_close IS NULL OR last_close < block_line)))
"""


# ------------------------------------------------------------ arrivals questions

def arrivals_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per travel mode label, largest first."""
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    return arr.arrivals_by_mode(raw, lines)


ARRIVALS_BY_MODE_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, dim AS ({_MODE_DIM})
SELECT d.mode, CAST(count(*) AS BIGINT) AS total
FROM arrivals_raw a JOIN dim d ON CAST(trunc(a.i94mode) AS INT) = d.cod_mode
GROUP BY d.mode ORDER BY total DESC, d.mode
"""


def arrivals_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per visa category label, largest first."""
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    return arr.arrivals_by_visa(raw, lines)


ARRIVALS_BY_VISA_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, dim AS ({_VISA_DIM})
SELECT d.visa, CAST(count(*) AS BIGINT) AS total
FROM arrivals_raw a JOIN dim d ON CAST(trunc(a.i94visa) AS INT) = d.cod_visa
GROUP BY d.visa ORDER BY total DESC, d.visa
"""


def arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination states of the demographics data ranked by arrivals."""
    raw, cities = _inputs(spark, data_dir, "arrivals_raw", "city_demographics")
    return arr.arrivals_by_state(raw, cities)


ARRIVALS_BY_STATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, state_code) AS INT) AS rank, state_code, total FROM (
  SELECT a.i94addr AS state_code, CAST(count(*) AS BIGINT) AS total FROM arrivals_raw a
  WHERE a.i94addr IN (SELECT state_code FROM city_demographics)
  GROUP BY a.i94addr)
ORDER BY rank
"""


def arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports ordered by arrivals, descending, ties by code in byte order, with positions."""
    (raw,) = _inputs(spark, data_dir, "arrivals_raw")
    return arr.arrivals_by_port(raw)


ARRIVALS_BY_PORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, i94port) AS INT) AS position, i94port, n FROM (
  SELECT i94port, CAST(count(*) AS BIGINT) AS n FROM arrivals_raw GROUP BY i94port)
ORDER BY position
"""


def arrivals_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The used arrival columns under the star's names, values unchanged."""
    (raw,) = _inputs(spark, data_dir, "arrivals_raw")
    return arr.renamed(raw)


ARRIVALS_RENAMED_SQL = "SELECT " + ", ".join(
    f'"{s}" AS {d}' for s, d in arr.RENAMES) + " FROM arrivals_raw"


def arrivals_with_mode_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival records whose travel mode and state are both present (not NULL)."""
    (raw,) = _inputs(spark, data_dir, "arrivals_raw")
    return ev.drop_null_keys(raw, ["i94mode", "i94addr"])


ARRIVALS_WITH_MODE_AND_STATE_SQL = "SELECT * FROM arrivals_raw WHERE i94mode IS NOT NULL AND i94addr IS NOT NULL"


def arrival_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure day counts turned into dates, one row per record id."""
    (raw,) = _inputs(spark, data_dir, "arrivals_raw")
    return raw.select(whole_long("cicid").alias("id_cic"), sas_date("arrdate").alias("arrival_date"),
                      sas_date("depdate").alias("departure_date")).distinct()


ARRIVAL_DATES_SQL = """
SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS id_cic,
  CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrival_date,
  CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure_date
FROM arrivals_raw
"""


def admitted_until_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admitted-until text parsed as MMddyyyy, NULL when malformed."""
    (raw,) = _inputs(spark, data_dir, "arrivals_raw")
    return raw.select(whole_long("cicid").alias("id_cic"), "dtaddto",
                      parse_mmddyyyy("dtaddto").alias("date_admitted")).distinct()


ADMITTED_UNTIL_DATES_SQL = """
SELECT DISTINCT CAST(trunc(cicid) AS BIGINT) AS id_cic, dtaddto,
  CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
    AS date_admitted
FROM arrivals_raw
"""


def arrivals_with_port_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals joined to the port dimension; unlisted ports drop out."""
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    return arr.arrivals_with_port(raw, lines)


ARRIVALS_WITH_PORT_NAMES_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, dim AS ({_PORT_DIM})
SELECT CAST(trunc(a.cicid) AS BIGINT) AS id_cic, a.i94port AS cod_port, d.port
FROM arrivals_raw a JOIN dim d ON a.i94port = d.cod_port
"""


# ------------------------------------------------------------ demographics

def state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population sums per (state_code, state) over every city row."""
    (cities,) = _inputs(spark, data_dir, "city_demographics")
    path = scratch_path(spark, "demographics")
    loads.load_replace(arr.state_demographics(cities), path)
    return spark.read.parquet(path)


STATE_DEMOGRAPHICS_SQL = """
SELECT state_code, state,
  CAST(sum(TRY_CAST(male_population AS BIGINT)) AS BIGINT) AS male_population,
  CAST(sum(TRY_CAST(female_population AS BIGINT)) AS BIGINT) AS female_population,
  CAST(sum(TRY_CAST(total_population AS BIGINT)) AS BIGINT) AS total_population,
  CAST(sum(TRY_CAST(number_of_veterans AS BIGINT)) AS BIGINT) AS number_veterans,
  CAST(sum(TRY_CAST(foreign_born AS BIGINT)) AS BIGINT) AS foreign_born
FROM city_demographics GROUP BY state_code, state
"""


def race_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the text ``count`` per (state_code, race), with the number of input rows."""
    (cities,) = _inputs(spark, data_dir, "city_demographics")
    return arr.group_sum_text(cities, ["state_code", "race"], "count", "total_count")


RACE_COUNTS_BY_STATE_SQL = """
SELECT state_code, race, CAST(sum(TRY_CAST("count" AS BIGINT)) AS BIGINT) AS total_count,
       CAST(count(*) AS BIGINT) AS "rows"
FROM city_demographics GROUP BY state_code, race
"""


# ------------------------------------------------------------ checks

def arrival_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rows per referencing column whose code is missing from its dimension."""
    raw, lines, cities = _inputs(spark, data_dir, "arrivals_raw", "label_lines", "city_demographics")
    return arr.missing_references(raw, lines, cities)


ARRIVAL_REFERENCE_CHECK_SQL = f"""
WITH {LABEL_ENTRIES_CTE},
country AS ({_COUNTRY_DIM}), port AS ({_PORT_DIM}), mode AS ({_MODE_DIM}), visa AS ({_VISA_DIM}),
r AS (
  SELECT 'i94cit' AS c, CAST(count(*) FILTER (WHERE i94cit IS NOT NULL AND CAST(trunc(i94cit) AS INT)
         NOT IN (SELECT cod_country FROM country)) AS BIGINT) AS n FROM arrivals_raw
  UNION ALL SELECT 'i94res', CAST(count(*) FILTER (WHERE i94res IS NOT NULL AND CAST(trunc(i94res) AS INT)
         NOT IN (SELECT cod_country FROM country)) AS BIGINT) FROM arrivals_raw
  UNION ALL SELECT 'i94port', CAST(count(*) FILTER (WHERE i94port IS NOT NULL AND i94port
         NOT IN (SELECT cod_port FROM port)) AS BIGINT) FROM arrivals_raw
  UNION ALL SELECT 'i94mode', CAST(count(*) FILTER (WHERE i94mode IS NOT NULL AND CAST(trunc(i94mode) AS INT)
         NOT IN (SELECT cod_mode FROM mode)) AS BIGINT) FROM arrivals_raw
  UNION ALL SELECT 'i94visa', CAST(count(*) FILTER (WHERE i94visa IS NOT NULL AND CAST(trunc(i94visa) AS INT)
         NOT IN (SELECT cod_visa FROM visa)) AS BIGINT) FROM arrivals_raw
  UNION ALL SELECT 'i94addr', CAST(count(*) FILTER (WHERE i94addr IS NOT NULL AND i94addr
         NOT IN (SELECT state_code FROM city_demographics WHERE state_code IS NOT NULL)) AS BIGINT) FROM arrivals_raw)
SELECT c AS "column", n AS observed, n = 0 AS passed FROM r
"""

# Expected row counts of the arrivals star's code tables.
EXPECTED_CODE_COUNTS = {"country": 289, "port": 660, "mode": 4, "visa": 3}


def arrivals_star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the code tables and the fact against their expected counts;
    a mismatch raises, naming the table and both counts."""
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    tables = {"country": labels.countries(lines), "port": labels.ports(lines),
              "mode": labels.modes(lines), "visa": labels.visas(lines),
              "immigration": arr.immigration_fact(raw)}
    expected = dict(EXPECTED_CODE_COUNTS, immigration=raw)
    return quality.enforce(quality.row_counts(tables, expected), "row counts")


ARRIVALS_STAR_ROW_COUNTS_SQL = f"""
WITH {LABEL_ENTRIES_CTE},
country AS ({_COUNTRY_DIM}), port AS ({_PORT_DIM}), mode AS ({_MODE_DIM}), visa AS ({_VISA_DIM})
SELECT t AS "table", e AS expected, o AS observed, e = o AS passed FROM (
  SELECT 'country' AS t, CAST(289 AS BIGINT) AS e, CAST((SELECT count(*) FROM country) AS BIGINT) AS o
  UNION ALL SELECT 'port', 660, (SELECT count(*) FROM port)
  UNION ALL SELECT 'mode', 4, (SELECT count(*) FROM mode)
  UNION ALL SELECT 'visa', 3, (SELECT count(*) FROM visa)
  UNION ALL SELECT 'immigration', (SELECT count(*) FROM arrivals_raw), (SELECT count(*) FROM arrivals_raw))
"""


def arrivals_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per reporting month and citizenship country label (unlisted codes drop out)."""
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    from starloom.functions import whole_int
    per_code = raw.groupBy(whole_int("i94yr").alias("year"), whole_int("i94mon").alias("month"),
                           whole_int("i94cit").alias("cod_country")).agg(F.count(F.lit(1)).alias("total"))
    return (per_code.join(labels.countries(lines), "cod_country")
            .groupBy("year", "month", "country").agg(F.sum("total").cast("long").alias("total")))


ARRIVALS_BY_MONTH_COUNTRY_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, dim AS ({_COUNTRY_DIM})
SELECT CAST(trunc(a.i94yr) AS INT) AS year, CAST(trunc(a.i94mon) AS INT) AS month, d.country,
       CAST(count(*) AS BIGINT) AS total
FROM arrivals_raw a JOIN dim d ON CAST(trunc(a.i94cit) AS INT) = d.cod_country
GROUP BY 1, 2, 3
"""


def overstays_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals that departed after their admitted-until date, per visa category label.

    Only records with both dates known count; arrivals are reduced per visa
    code before the code table is joined.  ``share`` is overstays over all
    arrivals of the category that have both dates.
    """
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    from starloom.functions import whole_int
    dated = raw.select(whole_int("i94visa").alias("cod_visa"), sas_date("depdate").alias("departed"),
                       parse_mmddyyyy("dtaddto").alias("admitted_until")) \
        .where(F.col("departed").isNotNull() & F.col("admitted_until").isNotNull())
    per_code = dated.groupBy("cod_visa").agg(
        F.count_if(F.col("departed") > F.col("admitted_until")).alias("overstays"),
        F.count(F.lit(1)).alias("known"))
    out = per_code.join(labels.visas(lines), "cod_visa").groupBy("visa").agg(
        F.sum("overstays").cast("long").alias("overstays"), F.sum("known").cast("long").alias("known"))
    return out.select("visa", "overstays", "known",
                      F.round(F.col("overstays") / F.col("known"), 6).alias("share"))


OVERSTAYS_BY_VISA_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, dim AS ({_VISA_DIM}),
d AS (
  SELECT CAST(trunc(i94visa) AS INT) AS cod_visa,
         CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departed,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
           AS admitted_until
  FROM arrivals_raw)
SELECT dim.visa, CAST(count(*) FILTER (WHERE departed > admitted_until) AS BIGINT) AS overstays,
       CAST(count(*) AS BIGINT) AS known,
       round(CAST(count(*) FILTER (WHERE departed > admitted_until) AS DOUBLE) / count(*), 6) AS share
FROM d JOIN dim ON d.cod_visa = dim.cod_visa
WHERE departed IS NOT NULL AND admitted_until IS NOT NULL
GROUP BY dim.visa
"""


def port_traffic_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per port label and travel mode label (unlisted ports or modes drop out)."""
    raw, lines = _inputs(spark, data_dir, "arrivals_raw", "label_lines")
    from starloom.functions import whole_int
    per_code = raw.groupBy(F.col("i94port").alias("cod_port"), whole_int("i94mode").alias("cod_mode")) \
        .agg(F.count(F.lit(1)).alias("total"))
    return (per_code.join(labels.ports(lines), "cod_port").join(labels.modes(lines), "cod_mode")
            .select("cod_port", "port", "mode", F.col("total").cast("long").alias("total")))


PORT_TRAFFIC_BY_MODE_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, ports AS ({_PORT_DIM}), modes AS ({_MODE_DIM})
SELECT a.i94port AS cod_port, p.port, m.mode, CAST(count(*) AS BIGINT) AS total
FROM arrivals_raw a JOIN ports p ON a.i94port = p.cod_port
JOIN modes m ON CAST(trunc(a.i94mode) AS INT) = m.cod_mode
GROUP BY a.i94port, p.port, m.mode
"""


def visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors in the country on each day, per visa category."""
    return visits.visitors_present(*_inputs(spark, data_dir, "arrivals_raw"))


VISITORS_BY_DAY_SQL = """
WITH v AS (SELECT DISTINCT cicid, CAST(trunc(i94visa) AS INT) AS cod_visa, CAST(trunc(arrdate) AS INT) AS a, CAST(trunc(depdate) AS INT) AS d
           FROM arrivals_raw),
days AS (SELECT unnest(generate_series(min(a), max(a))) AS n FROM v)
SELECT CAST(DATE '1960-01-01' + CAST(n AS INT) AS DATE) AS day, c.cod_visa,
  (SELECT count(*) FROM v WHERE v.cod_visa IS NOT DISTINCT FROM c.cod_visa AND a <= n AND (d IS NULL OR (d >= n AND d >= a))) AS present
FROM days, (SELECT DISTINCT cod_visa FROM v) c
"""


def arrivals_and_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's table: arrivals and length of stay by month, mode and visa, with all subtotals."""
    return visits.arrivals_dashboard(*_inputs(spark, data_dir, "arrivals_raw", "label_lines"))


ARRIVALS_AND_STAYS_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, modes AS ({_MODE_DIM}), visas AS ({_VISA_DIM}),
named AS (
  SELECT printf('%04d-%02d', CAST(trunc(i94yr) AS INT), CAST(trunc(i94mon) AS INT)) AS month,
    coalesce(m.mode, 'unknown') AS mode, coalesce(v.visa, 'unknown') AS visa,
    CASE WHEN depdate >= arrdate THEN depdate - arrdate END AS stay
  FROM arrivals_raw a LEFT JOIN modes m ON CAST(trunc(a.i94mode) AS INT) = m.cod_mode
    LEFT JOIN visas v ON CAST(trunc(a.i94visa) AS INT) = v.cod_visa)
SELECT CASE grouping(month) WHEN 1 THEN 'all' ELSE month END AS month, CASE grouping(mode) WHEN 1 THEN 'all' ELSE mode END AS mode,
  CASE grouping(visa) WHEN 1 THEN 'all' ELSE visa END AS visa, count(*) AS arrivals, count(stay) AS departed, avg(stay) AS mean_stay_days
FROM named GROUP BY CUBE (month, mode, visa)
"""

#: Every arrival with its codes spelled out, as ``plans.visits.with_labels`` gives it for the stored star.
ARRIVALS_WITH_LABELS_SQL = f"""
WITH {LABEL_ENTRIES_CTE}, countries AS ({_COUNTRY_DIM}), ports AS ({_PORT_DIM}), modes AS ({_MODE_DIM}), visas AS ({_VISA_DIM}),
people AS (SELECT state_code, CAST(sum(TRY_CAST(total_population AS BIGINT)) AS BIGINT) AS n FROM city_demographics GROUP BY state_code)
SELECT CAST(trunc(cicid) AS BIGINT) AS id_cic, c.country AS country_cit, r.country AS country_res, p.port, m.mode, v.visa,
  s.n AS state_population
FROM arrivals_raw a LEFT JOIN countries c ON CAST(trunc(a.i94cit) AS INT) = c.cod_country
  LEFT JOIN countries r ON CAST(trunc(a.i94res) AS INT) = r.cod_country LEFT JOIN ports p ON a.i94port = p.cod_port
  LEFT JOIN modes m ON CAST(trunc(a.i94mode) AS INT) = m.cod_mode LEFT JOIN visas v ON CAST(trunc(a.i94visa) AS INT) = v.cod_visa
  LEFT JOIN people s ON a.i94addr = s.state_code
"""

"""Salary sort jobs over ``payroll_lines``: salary descending, then age ascending.

A good line has at least 3 tab fields (Java split) whose second and third fields are 32-bit
integers written as an optional sign and ASCII digits.  The sort job collapses people tied
on (salary, age) into one output row; :func:`salary_total_order` keeps every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.parsing import payroll_fields, scan_delimited
from quarry.operators.sorting import freeze, number_rows, secondary_sort_distinct
from quarry.session import new_location
from quarry.sinks.text import read_lines_back
from quarry.sources.tables import read_lines

PAYROLL_GOOD_CTE = r"""
WITH split AS (
  SELECT src_file, byte_offset, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM payroll_lines
), good AS (
  SELECT f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS age, TRY_CAST(f[3] AS INTEGER) AS salary
  FROM split
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
"""

def salary_order() -> list:
    """Salary descending, then age ascending."""
    return [F.desc("salary"), F.asc("age")]


def _payroll(spark: SparkSession, data_dir: str, table: str = "payroll_lines") -> DataFrame:
    return payroll_fields(read_lines(spark, data_dir, table))


def _salary_text(rows: DataFrame) -> DataFrame:
    line = F.concat_ws("\t", "name", F.col("age").cast("string"), F.col("salary").cast("string"))
    return rows.orderBy(*salary_order()).select(line.alias("value"))


def _read_salary_text(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split("value", "\t", -1)
    return read_lines_back(spark, path).select(
        parts[0].alias("name"), parts[1].cast("int").alias("age"), parts[2].cast("int").alias("salary"))


def salary_secondary_sort_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per (salary, age) with the smallest name, sorted, as ``name<TAB>age<TAB>salary``
    text.  Any bad line fails the job before output is committed."""
    out = output or new_location(spark, "salary-sort")
    rows = _payroll(spark, data_dir, "payroll_feed")
    checked = rows.withColumn("salary", F.when(F.col("good"), F.col("salary")).otherwise(
        F.raise_error(F.concat(F.lit("unparseable salary line in "), F.col("src_file"),
                               F.lit(" at offset "), F.col("byte_offset").cast("string"))).cast("int")))
    distinct = secondary_sort_distinct(checked, ["salary", "age"], "name", salary_order())
    _salary_text(distinct).write.mode("errorifexists").text(out)
    return _read_salary_text(spark, out)


def salary_sort_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Like :func:`salary_secondary_sort_job`, with bad lines set aside (file, offset, line)."""
    out = output or new_location(spark, "salary-sort-q")
    parsed = _payroll(spark, data_dir)
    # One parse for both outputs; the raw line is kept only for the rows set aside.
    rows = parsed.select("src_file", "byte_offset", F.when(~F.col("good"), F.col("line")).alias("line"),
                         "name", "age", "salary", "good")
    rows = freeze(rows, "parsed-salaries")
    rows.where(~F.col("good")).select("src_file", "byte_offset", "line") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    distinct = secondary_sort_distinct(rows.where("good"), ["salary", "age"], "name", salary_order())
    _salary_text(distinct).write.mode("errorifexists").text(f"{out}/sorted")
    return _read_salary_text(spark, f"{out}/sorted")


SALARY_SORT_QUARANTINE_SQL = PAYROLL_GOOD_CTE + """
SELECT min(name) AS name, age, salary FROM good GROUP BY salary, age
"""


def salary_total_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good line in one total order (salary desc, age asc, name asc) with its position."""
    rows = _payroll(spark, data_dir).where("good").select("name", "age", "salary")
    return number_rows(rows, salary_order() + [F.asc("name")])


SALARY_TOTAL_ORDER_SQL = PAYROLL_GOOD_CTE + """
SELECT name, age, salary,
       CAST(row_number() OVER (ORDER BY salary DESC, age, name) AS BIGINT) AS position FROM good
"""


PAYROLL_FIELDS = [("name", "string"), ("age", "int"), ("salary", "int")]


def payroll_department_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Staff and salaries per department (the folder of the file) and age.

    Lines that do not hold a name, an age and a salary are set aside with file and offset under
    ``quarantine`` in the output folder.
    """
    out = output or new_location(spark, "department-report")
    lines = read_lines(spark, data_dir, "payroll_lines")
    payroll_fields(lines).where(~F.coalesce("good", F.lit(False))).select("src_file", "byte_offset", "line") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    typed = scan_delimited(lines, PAYROLL_FIELDS, on_error="drop")
    return typed.groupBy(F.element_at(F.split("src_file", "/"), -2).alias("department"), "age").agg(
        F.count(F.lit(1)).alias("staff"), F.sum("salary").alias("total_salary"),
        F.percentile("salary", 0.5).alias("median_salary"), F.max("salary").alias("max_salary"))


PAYROLL_DEPARTMENT_REPORT_SQL = r"""
WITH f AS (SELECT src_file, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM payroll_lines),
t AS (SELECT string_split(src_file, '/')[-2] AS department,
             CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS salary FROM f)
SELECT department, age, CAST(count(*) AS BIGINT) AS staff, CAST(sum(salary) AS BIGINT) AS total_salary,
       CAST(median(salary) AS DOUBLE) AS median_salary, max(salary) AS max_salary
FROM t WHERE age IS NOT NULL AND salary IS NOT NULL GROUP BY department, age
"""

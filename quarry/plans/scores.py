"""Exam score jobs over ``score_files``: a month-partitioned external table and reports.

Each line is ``student_id<TAB>course_id<TAB>score``; ids stay text so leading zeros survive.
The month partition is the ``month=`` directory of the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.parsing import typed_scores
from quarry.operators.ranking import top_n_per_group
from quarry.operators.releases import ReleasedTable
from quarry.session import new_location, unique_name
from quarry.sources.tables import read_lines
from quarry.sources.warehouse import external_text_table, recover_partitions

SCORE_COLUMNS = ["student_id", "course_id", "score", "month"]

SCORE_FIELDS_CTE = r"""
WITH split AS (
  SELECT regexp_extract(src_file, 'month=([^/]*)/', 1) AS month,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM score_files
), scores AS (
  SELECT month, f[1] AS student_id, f[2] AS course_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 0 AND 100
              THEN TRY_CAST(f[3] AS INTEGER) END AS valid_score
  FROM split
)
"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "score_files")


def land_score_partitions(spark: SparkSession, data_dir: str, location: str) -> None:
    """Land the score lines as text files under ``month=YYYYMM`` directories."""
    lines = _scores(spark, data_dir).withColumn(
        "month", F.regexp_extract("src_file", r"month=([^/]*)/", 1))
    lines.select("line", "month").write.mode("errorifexists").partitionBy("month") \
        .option("lineSep", "\n").text(location)


def score_table(spark: SparkSession, name: str, location: str, repair: bool = True) -> DataFrame:
    """The external month-partitioned score table over ``location``, typed.

    The table is declared with its schema (lines plus a string ``month`` partition); until
    its partitions are registered it shows no rows.
    """
    external_text_table(spark, name, location, column="line", partition_col="month")
    table = recover_partitions(spark, name) if repair else spark.table(name)
    return typed_scores_from_table(table)


def typed_scores_from_table(table: DataFrame) -> DataFrame:
    """Typed score rows of a score table (``line``, ``month``)."""
    typed = typed_scores(table.withColumn("src_file", F.lit("")).withColumnRenamed("month", "__m"))
    return typed.withColumn("month", F.col("__m")).select(*SCORE_COLUMNS)


def score_partition_repair_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Land scores, declare the external partitioned table, register partitions, read all."""
    loc = location or new_location(spark, "scores")
    land_score_partitions(spark, data_dir, loc)
    return score_table(spark, unique_name("scores"), loc)


SCORE_PARTITION_REPAIR_JOB_SQL = SCORE_FIELDS_CTE + "SELECT student_id, course_id, score, month FROM scores"


def score_month_partition_read(spark: SparkSession, data_dir: str, month: str = "201901",
                               location: str | None = None) -> DataFrame:
    """One month's scores; the partition filter prunes every other month directory."""
    loc = location or new_location(spark, "scores")
    land_score_partitions(spark, data_dir, loc)
    name = unique_name("scores")
    external_text_table(spark, name, loc, column="line", partition_col="month")
    table = recover_partitions(spark, name).where(F.col("month") == F.lit(month))
    return typed_scores_from_table(table)


SCORE_MONTH_PARTITION_READ_SQL = SCORE_FIELDS_CTE + """
SELECT student_id, course_id, score, month FROM scores WHERE month = '201901'
"""


def course_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-score count, mean, min and max per month and course, with invalid lines counted."""
    typed = typed_scores(_scores(spark, data_dir)).where(F.col("course_id").isNotNull())
    v = F.col("valid_score")
    return typed.groupBy("month", "course_id").agg(
        F.count(v).alias("scores"), F.avg(v).alias("avg_score"), F.min(v).alias("min_score"),
        F.max(v).alias("max_score"), F.count_if(v.isNull()).alias("invalid"))


COURSE_SCORE_SUMMARY_SQL = SCORE_FIELDS_CTE + """
SELECT month, course_id, CAST(count(valid_score) AS BIGINT) AS scores, avg(valid_score) AS avg_score,
       min(valid_score) AS min_score, max(valid_score) AS max_score,
       CAST(count(*) FILTER (WHERE valid_score IS NULL) AS BIGINT) AS invalid
FROM scores WHERE course_id IS NOT NULL GROUP BY month, course_id
"""


def top_students_per_course(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` students with the best valid score per month and course (ties: student id)."""
    typed = typed_scores(_scores(spark, data_dir)).where(F.col("valid_score").isNotNull())
    best = typed.groupBy("month", "course_id", "student_id").agg(F.max("valid_score").alias("best"))
    ranked = top_n_per_group(best, ["month", "course_id"], [F.desc("best"), F.asc("student_id")], k)
    return ranked.select("month", "course_id", F.col("rank").cast("int"), "student_id", "best")


TOP_STUDENTS_PER_COURSE_SQL = SCORE_FIELDS_CTE + """
, best AS (SELECT month, course_id, student_id, max(valid_score) AS best FROM scores
           WHERE valid_score IS NOT NULL GROUP BY ALL)
SELECT month, course_id, CAST(rank AS INTEGER) AS rank, student_id, best FROM (
  SELECT *, row_number() OVER (PARTITION BY month, course_id ORDER BY best DESC, student_id) AS rank
  FROM best) WHERE rank <= 3
"""


def score_table_releases_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """A table of best scores that every month replaces while others read it, and all its releases.

    Each release adds a month to the one before it.  A run that is started again goes on after the last
    month that was released.
    """
    table = ReleasedTable(spark, location or new_location(spark, "best-scores"))
    scores = typed_scores(_scores(spark, data_dir))
    done = {table.release(i).label: i for i in table.numbers()}
    months = sorted(r.month for r in scores.select("month").distinct().collect())
    for month in months:
        if month not in done:
            best = scores.where((F.col("month") == month) & F.col("valid_score").isNotNull()).select("student_id", "course_id", F.col("valid_score").alias("best"))
            if done:
                best = best.union(table.read())
            done[month] = table.replace(best.groupBy("student_id", "course_id").agg(F.max("best").alias("best")), month).number
    found = [table.read(done[x]).select(F.lit(x).alias("release"), "student_id", "course_id", "best") for x in months]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "release string, student_id string, course_id string, best int")


SCORE_TABLE_RELEASES_SQL = SCORE_FIELDS_CTE + """
SELECT m.month AS release, student_id, course_id, max(valid_score) AS best
FROM (SELECT DISTINCT month FROM scores) m JOIN scores s ON s.month <= m.month WHERE valid_score IS NOT NULL GROUP BY ALL
"""

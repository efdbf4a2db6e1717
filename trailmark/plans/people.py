"""Jobs over raw people-export lines (``people_lines``: ``src_file, line_no, line``).

A line is normally ``Name,Age,Location``; every export starts with that header line, which may
recur inside files. Fields are split at every comma, with no quoting or trimming, and keys are
compared as raw text: case, spaces, leading zeros and Unicode form all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.context import read_table
from trailmark.operators import dedup

HEADER = "Name,Age,Location"


def people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw people-export lines."""
    return read_table(spark, data_dir, "people_lines")


DROP_FIRST_LINE_COPIES_SQL = """
SELECT src_file, line_no, line FROM people_lines
WHERE line <> (SELECT line FROM people_lines ORDER BY src_file, line_no LIMIT 1)
"""


def drop_first_line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every line equal to the input's first line (line 1 of the first file by name)."""
    lines = people_lines(spark, data_dir).select("src_file", "line_no", "line")
    header = dedup.first_line(lines, "line", ["src_file", "line_no"])
    return dedup.drop_lines_equal_to(lines, "line", header)


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not the exact header, not empty) with their name and age fields."""
    name, age = dedup.split_fields("line", 2)
    return (lines.where((F.col("line") != F.lit(HEADER)) & (F.col("line") != ""))
            .select("*", name.alias("name"), age.alias("age")))


KEYED_PEOPLE_LINES_SQL = """
SELECT src_file, line_no, split_part(line, ',', 1) AS name,
       CASE WHEN line LIKE '%,%' THEN split_part(line, ',', 2) END AS age, line
FROM people_lines WHERE line <> 'Name,Age,Location'
"""


def keyed_people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-header line keyed by its first two fields, the line kept intact."""
    lines = people_lines(spark, data_dir).where(F.col("line") != F.lit(HEADER))
    name, age = dedup.split_fields("line", 2)
    return lines.select("src_file", "line_no", name.alias("name"), age.alias("age"), "line")


def people_any_survivor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole line per (name, age) key; which of the key's lines survives is not specified
    (the least one is kept, so a rerun on the output changes nothing)."""
    keyed = keyed_lines(people_lines(spark, data_dir)).select("name", "age", "line")
    return dedup.any_per_key(keyed, ["name", "age"])


FIRST_PERSON_LINE_SQL = """
WITH k AS (
  SELECT split_part(line, ',', 1) AS name,
         CASE WHEN line LIKE '%,%' THEN split_part(line, ',', 2) END AS age,
         line, src_file, line_no
  FROM people_lines WHERE line <> 'Name,Age,Location' AND line <> '')
SELECT name, age, line, src_file, line_no FROM k
QUALIFY row_number() OVER (PARTITION BY name, age ORDER BY src_file, line_no) = 1
"""


def first_person_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole line per (name, age) key: the earliest by file name, then line number."""
    keyed = keyed_lines(people_lines(spark, data_dir)).select(
        "name", "age", "line", "src_file", "line_no")
    return dedup.first_per_key(keyed, ["name", "age"], ["src_file", "line_no"])

"""Dedup on key subsets and raw people lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from trailmark.operators import dedup
from trailmark.plans import people

# Made up for the test. The earliest line of a key is in the file that sorts last; locations hold
# quoted commas and a fourth field, which must not matter; near-equal keys must stay apart.
LINES = [
    ("west.csv", 1, "Name,Age,Location"),
    ("west.csv", 2, '"Ilse,44,"Bergen, Norway"'),
    ("west.csv", 3, 'Ilse,44,"Bergen, Norway"'),
    ("west.csv", 4, "Name,Age,Location"),
    ("west.csv", 5, "Ilse,44,Oslo,retired"),
    ("west.csv", 6, 'Ilse,44,"Bergen, Norway"'),
    ("east.csv", 1, "Name,Age,Location"),
    ("east.csv", 2, ""),
    ("east.csv", 3, "ILSE,44,Turku"),
    ("east.csv", 4, "Ilse, 44,Turku"),
    ("east.csv", 5, "Ilse,44.0,Tartu"),
    ("east.csv", 6, "no commas here"),
    ("east.csv", 7, "NAME,AGE,LOCATION"),
]
SCHEMA = "src_file string, line_no long, line string"


def frame(spark, parts=3):
    return spark.createDataFrame(LINES, SCHEMA).repartition(parts)


def test_first_per_key_takes_earliest_line(spark):
    keyed = people.keyed_lines(frame(spark)).select("name", "age", "line", "src_file", "line_no")
    out = {(r.name, r.age): (r.src_file, r.line_no)
           for r in dedup.first_per_key(keyed, ["name", "age"], ["src_file", "line_no"]).collect()}
    assert out == {('"Ilse', "44"): ("west.csv", 2), ("Ilse", "44"): ("west.csv", 3),
                   ("ILSE", "44"): ("east.csv", 3), ("Ilse", " 44"): ("east.csv", 4),
                   ("Ilse", "44.0"): ("east.csv", 5), ("no commas here", None): ("east.csv", 6),
                   ("NAME", "AGE"): ("east.csv", 7)}


def test_any_survivor_is_idempotent(spark):
    keyed = people.keyed_lines(frame(spark)).select("name", "age", "line")
    once = dedup.any_per_key(keyed, ["name", "age"])
    again = dedup.any_per_key(people.keyed_lines(once.select("line")).select("name", "age", "line"),
                              ["name", "age"])
    assert sorted(once.collect()) == sorted(again.collect())
    lines = {r.line for r in once.collect()}
    assert lines <= {x[2] for x in LINES}


def test_drop_lines_equal_to_first(spark):
    lines = frame(spark)
    header = dedup.first_line(lines, "line", ["src_file", "line_no"])
    kept = {(r.src_file, r.line_no) for r in dedup.drop_lines_equal_to(lines, "line", header)
            .collect()}
    assert ("east.csv", 1) not in kept and ("west.csv", 4) not in kept
    assert ("east.csv", 2) in kept and ("east.csv", 7) in kept
    assert len(kept) == len(LINES) - 3


def test_split_fields_no_quoting(spark):
    df = spark.createDataFrame([('"Smith, J",40,"A, B"',), ("x",), ("",), ("a,",)], "line string")
    name, age = dedup.split_fields("line")
    got = [(r.n, r.a) for r in df.select(name.alias("n"), age.alias("a")).collect()]
    assert got == [('"Smith', ' J"'), ("x", None), ("", None), ("a", "")]


def test_people_table_dedup_counts(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/people_lines.parquet")
    keyed = people.keyed_lines(lines)
    first = dedup.first_per_key(keyed.select("name", "age", "line", "src_file", "line_no"),
                                ["name", "age"], ["src_file", "line_no"])
    assert first.count() == keyed.select("name", "age").distinct().count()
    assert first.where(F.col("line") == people.HEADER).count() == 0


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "A", "a ", None]),
                               st.sampled_from(["1", "01", None]),
                               st.integers(min_value=0, max_value=50),
                               st.text(max_size=3)),
                     min_size=1, max_size=40, unique_by=lambda r: r[2]),
       parts=st.integers(min_value=1, max_value=4))
def test_first_per_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k1 string, k2 string, o long, v string").repartition(parts)
    got = {(r.k1, r.k2): (r.o, r.v) for r in
           dedup.first_per_key(df, ["k1", "k2"], ["o"]).collect()}
    expected = {}
    for k1, k2, o, v in rows:
        if (k1, k2) not in expected or o < expected[(k1, k2)][0]:
            expected[(k1, k2)] = (o, v)
    assert got == expected

"""Fill-in-the-middle training texts: a text is cut in three, and its middle moved to the end.

A text is a row of units: a word with the white space before it, or the white space at the end. Two cuts
between units are drawn from a hash of the document's key, so every run cuts a document alike. A regular
expression made for each row counts off the units: its two possessive groups take the prefix and the middle
and never give anything back, so one match in linear time finds all three parts, however long the text is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import spare_name

SPACE = r"\x20\x09-\x0D"
UNIT = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
#: The same units without alternatives, for counting off as many as there are.
NEXT_UNIT = f"[{SPACE}]*+[^{SPACE}]*+"
MARKERS = ("<P>", "<S>", "<M>")
RESULTS = ["output", "form", "n_units", "prefix_chars", "middle_chars"]


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the key's text; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def in_replacement(text: str) -> str:
    return re.sub(r"([\\$])", r"\\\1", text)


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 50,
                   suffix_first: int = 80, seed: int = 42, markers: tuple[str, str, str] = MARKERS,
                   carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry`` (default: all) with ``output``, ``form``, ``n_units``, ``prefix_chars`` and
    ``middle_chars``, which replace columns of the same name.

    ``percent`` of the texts are cut. Of these, ``suffix_first`` percent take the form ``spm`` (suffix,
    prefix, middle), the others ``psm``; each part follows its marker, given in the order prefix, suffix,
    middle. All other texts stay as they are, in the form ``plain``: so do empty ones and those that hold a
    marker, which could not be put together again. A null text counts as empty. Parts may be empty. Rows
    with the same key are cut at the same draws."""
    start, end, centre = markers
    held = spare_name(df, "whole_text")
    drawn = spare_name(df, "draws")
    units = spare_name(df, "units")
    h = [F.col(drawn)[k] for k in range(4)]
    whole, n = F.col(held), F.col(units)
    first, second = h[0] % (n + 1), h[1] % (n + 1)
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains(whole, F.lit(marker))
    form = (F.when((whole == "") | marked | (h[2] % 100 >= percent), "plain")
            .when(h[3] % 100 < suffix_first, "spm").otherwise("psm"))
    pattern = F.format_string(rf"(?s)\A((?:{NEXT_UNIT}){{%d}}+)((?:{NEXT_UNIT}){{%d}}+)(.*)\z",
                              F.least(first, second), F.abs(first - second))
    p, s, m = map(in_replacement, markers)
    cut = F.regexp_replace(whole, pattern, F.when(F.col("form") == "spm", f"{s}$3{p}$1{m}$2")
                           .otherwise(f"{p}$1{s}$3{m}$2"))
    after_prefix = F.when(F.col("form") == "spm", F.instr("output", F.lit(centre))).otherwise(
        F.instr("output", F.lit(end)))
    prefix_chars = after_prefix - F.instr("output", F.lit(start)) - len(start)
    middle_chars = F.length("output") - F.instr("output", F.lit(centre)) - len(centre) + 1
    is_cut = F.col("form") != "plain"

    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in RESULTS]
    rows = df.select(*carry, F.coalesce(F.col(text), F.lit("")).alias(held),
                     F.array(*draws(F.col(key), seed)).alias(drawn))
    rows = rows.withColumn(units, F.regexp_count(held, F.lit(UNIT)).cast("long")).withColumn("form", form)
    rows = rows.withColumn("output", F.when(is_cut, cut).otherwise(whole))
    return rows.select(*carry, "output", "form", n.alias("n_units"),
                       F.when(is_cut, prefix_chars.cast("long")).alias("prefix_chars"),
                       F.when(is_cut, middle_chars.cast("long")).alias("middle_chars"))


def restored(output: str | Column = "output", form: str | Column = "form",
             markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form
    p, s, m = (rf"\Q{x}\E" for x in markers)
    return (F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{p}(.*?){s}(.*?){m}(.*)\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{s}(.*?){p}(.*?){m}(.*)\z", "$2$3$1"))
            .otherwise(output))

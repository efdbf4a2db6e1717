"""Quality rules: figures of each text, and lines that many documents of one host share.

Menus, notices and footers recur across the documents of a host. Every line is normalised and
hashed, and for each host the distinct documents that hold it are counted. Lines above the limit
are boilerplate and count as removed; a document that little else is left of is rejected.

Copies of one document are no reason to reject all of them, so documents with the same lines count
once. Near copies do too: where a line starts or ends like one that many documents share, it counts
as an edited form of that line. A document with any line of its own counts as another document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import stored, with_fields, words

SYMBOLS = b"#*$%&|<>"
#: Bytes that are not the first of a character, and white space.
NO_WORD_CHARACTER = bytes(range(0x80, 0xC0)) + b" \t\n\v\f\r"
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeat_percent`` of them in repeated windows. A line is boilerplate if
    over ``max_documents`` documents of a host hold it. A document is depleted if less than
    ``min_left_percent`` of its words are outside such lines."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 20
    min_left_percent: int = 30


def repeated_words(found: list[bytes], size: int = 5) -> int:
    """Words within windows of ``size`` words that the text holds twice or more."""
    windows = list(zip(*(found[k:] for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    starts = np.zeros(len(windows), np.int64)
    for k, w in enumerate(windows):
        at = first.setdefault(w, k)
        if at != k:
            starts[at] = starts[k] = 1
    return int(np.count_nonzero(np.convolve(starts, np.ones(size, np.int64))))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def with_figures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the figures of its texts; a null text has none (all zero).

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``#*$%&|<>``."""

    @F.arrow_udf(f"struct<{','.join(f'{f}:long' for f in FIGURES)}>")
    def figures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.zeros((len(batch), len(FIGURES)), np.int64)
            for k, value in enumerate(batch):
                t = value.as_py() or b""
                found = words(t)
                rows[k] = (len(found), len(t.translate(None, NO_WORD_CHARACTER)),
                           len(t) - len(t.translate(None, SYMBOLS)), repeated_lines(t),
                           repeated_words(found))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=FIGURES)

    return with_fields(df, figures(F.col(text).cast("binary")), FIGURES)


#: A line as it is compared: digits and case don't tell lines apart.
PLAIN = r"regexp_replace(trim(lower({line})), '[\\s\\d]+', ' ')"
#: Per row: hash and words of every line that has a word, and hashes of its first and last eight words, and of
#: its first and last four together. A line keeps one of these when one place in it is edited.
LINES = r"""
transform(transform(filter(split({text}, '\n'), x -> x rlike '[^ \\x09-\\x0D]'), x -> struct(
    {plain} AS plain, size(split(trim(BOTH ' \t\r' FROM x), '[ \\x09-\\x0D]+')) AS words)), x -> struct(
    xxhash64(x.plain) AS line, x.words AS words,
    xxhash64(substring_index(x.plain, ' ', 8)) AS start, xxhash64(substring_index(x.plain, ' ', -8)) AS end,
    xxhash64(substring_index(x.plain, ' ', 4), substring_index(x.plain, ' ', -4)) AS edges))"""
FORMS = ["start", "end", "edges"]


def boilerplate_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """(host, line) of the lines that over ``max_documents`` documents of a host hold; ``lines`` has a row
    for each line of a document, with the hash of all its lines as ``whole``.

    Only lines in so many different texts come into question. Copies of a document that differ in an edit to
    such a line are one document: the edited line is taken for the line itself. A document's own lines are
    not, even if they begin or end like a shared one."""
    shared = stored(lines.groupBy("host", "line").agg(F.countDistinct("whole").alias("texts"), *[F.min(f).alias(f) for f in FORMS])
                    .where(F.col("texts") > max_documents).drop("texts"), "shared_lines")
    holders = stored(lines.join(shared.select("host", "line"), ["host", "line"]).select("row", "host", "line"), "holders")
    known = lines.join(holders.select("row").distinct(), "row", "left_semi")
    for form in FORMS:
        known = known.join(shared.groupBy("host", form).agg(F.min("line").alias(f"by_{form}")), ["host", form], "left")
    line = F.coalesce(*[f"by_{form}" for form in FORMS], "line")
    documents = known.groupBy("row").agg(F.collect_set(line).alias("forms")).select("row", F.xxhash64(F.array_sort("forms")).alias("document"))
    return (holders.join(documents, "row").groupBy("host", "line").agg(F.countDistinct("document").alias("documents"))
            .where(F.col("documents") > max_documents).select("host", "line"))


def judge_quality(df: DataFrame, rules: QualityRules = QualityRules(), text: str = "text",
                  host: str = "source", carry: list[str] | None = None) -> DataFrame:
    """The rows of ``df``, with the columns in ``carry`` (default: all), the figures, ``base_failed``,
    ``n_boilerplate_words`` and ``kept``. ``clean_documents`` takes the boilerplate lines out.

    Equal rows all stay and share a verdict. Null hosts are one host. Null and empty texts have no
    words and fail the base rules. Columns named like a result are replaced."""
    return judged(df, rules, text, host, carry).drop("boilerplate")


def judged(df: DataFrame, rules: QualityRules, text: str, host: str, carry: list[str] | None) -> DataFrame:
    """``judge_quality`` with the hashes of the boilerplate lines of each text as ``boilerplate``."""
    results = [*FIGURES, "base_failed", "n_boilerplate_words", "kept", "boilerplate"]
    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in results]
    measured = df.select(*[F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)],
                         F.col(host).cast("string").alias("host"), F.col(text).alias("own_text"))
    measured = (with_figures(measured, "own_text")
                .withColumn("lines", F.expr(LINES.format(text="own_text", plain=PLAIN.format(line="x")))).drop("own_text")
                .withColumn("row", F.monotonically_increasing_id()))
    measured = stored(measured, "measured_texts")  # row numbers are fixed from here on

    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"),
                            F.xxhash64(F.array_sort(F.array_distinct("lines.line"))).alias("whole"), F.inline("lines"))
    boilerplate = boilerplate_lines(lines, rules.max_documents)
    removed = (lines.join(boilerplate, ["host", "line"]).groupBy("row")
               .agg(F.sum("words").alias("n_boilerplate_words"), F.collect_set("line").alias("boilerplate")))

    base_failed = ((F.col("n_words") < rules.min_words)
                   | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (measured.join(removed, "row", "left").withColumns({
        "base_failed": base_failed,
        "n_boilerplate_words": F.coalesce("n_boilerplate_words", F.lit(0)).cast("long")})
        .withColumn("kept", ~F.col("base_failed")
                    & (100 * left >= rules.min_left_percent * F.col("n_words")))
        .select(*[F.col(f"carried_{k}").alias(c) for k, c in enumerate(carry)], *results))


def clean_documents(df: DataFrame, rules: QualityRules = QualityRules(), key: str = "doc_id", text: str = "text",
                    host: str = "source", length: str | None = None) -> DataFrame:
    """The rows of ``df`` that the rules keep, without the boilerplate lines of their texts.

    If a column ``length`` is named, it is set to the length of each text that was changed. Whole texts are
    only read here; the rules pass on keys and verdicts. Null texts have no words and are rejected."""
    own = [F.col(key).alias("own_key"), F.xxhash64(text).alias("own_version"), F.col(host).cast("string").alias("own_host")]
    names = ["own_key", "own_version", "own_host"]
    found = judged(df.select(*own, F.col(text).alias("text")), rules, "text", "own_host", names)
    found = stored(found.where("NOT kept OR boilerplate IS NOT NULL").select(*names, "kept", "boilerplate")
                   .dropDuplicates(names), "quality_verdicts")
    rows = df.select(F.struct(*df.columns).alias("row"), *[c.alias(f"of_{n}") for c, n in zip(own, names)])
    same = [F.col(f"of_{n}").eqNullSafe(F.col(n)) for n in names]
    rows = rows.join(found, same, "left").where("kept IS NULL OR kept")
    plain = F.expr(f"""filter(split(own_text, '\\n'), x -> NOT array_contains(boilerplate, xxhash64({PLAIN.format(line="x")})))""")
    rows = rows.withColumn("own_text", F.col("row")[text])
    left = F.when(F.col("boilerplate").isNull(), F.col("own_text")).otherwise(F.array_join(plain, "\n"))
    rows = rows.withColumn("own_text", left)
    new = {text: F.col("own_text")}
    if length:
        new[length] = F.when(F.col("boilerplate").isNull(), F.col("row")[length]).otherwise(
            F.length("own_text").cast(df.schema[length].dataType))
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in df.columns])

"""Document collections.

A collection is addressed by a format and its options: ``mongodb`` with a connection URI,
database and collection on a cluster that has the connector, or a path-based format such as
``json`` anywhere. Writes are plain DataFrame writes, so documents keep nested structs and arrays,
and appends accept documents whose fields differ from earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.context import with_exact_names

# The JSON reader's column for stored documents it cannot parse; never a document field.
UNREADABLE_DOCUMENT = "__unreadable_document__"


@dataclass(frozen=True)
class DocumentStore:
    """A document collection: ``format`` plus ``options``; ``path`` for file-based formats."""

    format: str = "json"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _writer(self, df: DataFrame, mode: str):
        w = df.write.format(self.format).mode(mode).options(**self.options)
        return w

    def _save(self, writer, path: str | None) -> None:
        if path is None:
            writer.save()
        else:
            writer.save(path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the collection's contents with ``df``."""
        self._save(self._writer(df, "overwrite"), self.path)

    def append(self, df: DataFrame) -> None:
        """Add the documents of ``df`` to the collection."""
        self._save(self._writer(df, "append"), self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch so that replaying the batch stores it only once.

        File-based stores keep one folder per batch id and overwrite it; other stores append
        (deduplicating a replay there needs a stable document ``_id``).
        """
        if self.path is None:
            self.append(df)
        else:
            self._save(self._writer(df, "overwrite"), f"{self.path}/batch-{batch_id:012d}")

    def put(self, df: DataFrame, key: str, folders: Sequence[str], number: str) -> None:
        """Store each document under its key, once, however often it is put.

        All documents put under one key must be equal. A database replaces the one it has. A file-based store
        only adds those that it doesn't have yet: they lie in a folder for each value of the columns
        ``folders`` and of ``number``, which grows with new documents, and only the folders that new documents
        belong to are searched. A write that was interrupted can be repeated, as no file is ever replaced."""
        if self.path is None:
            replace = {"idFieldList": key, "operationType": "replace", "upsertDocument": "true"}
            df.write.format(self.format).mode("append").options(**{**replace, **self.options}).save()
            return
        place = [*folders, number]
        writer = df.limit(0).write.format(self.format).options(**self.options)
        writer.mode("append").partitionBy(*place).save(self.path)  # creates the folder
        ranges = df.groupBy(*folders).agg(F.min(number).alias("least"), F.max(number).alias("most")).collect()
        known = F.lit(False)
        for r in ranges:
            here = F.col(number).between(r.least, r.most)
            for c in folders:
                here = here & F.col(c).eqNullSafe(F.lit(r[c]))
            known = known | here
        stored = df.sparkSession.read.format(self.format).options(**self.options).schema(df.schema).load(self.path)
        new = df.join(stored.where(known).select(key), key, "left_anti")
        self._save(self._writer(new, "append").partitionBy(*place), self.path)

    def read(self, spark: SparkSession, schema: StructType | str | None = None, in_folders: bool = False) -> DataFrame:
        """The collection's documents, with a declared schema or one inferred from them. ``in_folders`` is
        for a collection that was filled with ``put``: the folders' columns are part of its documents.

        Stored documents may themselves hold a ``_corrupt_record`` field (a payload kept as
        text); for JSON the reader's own corrupt-record column is renamed so it cannot swallow it.
        """
        r = with_exact_names(spark).read.format(self.format).options(**self.options)
        if self.format == "json":
            r = r.option("columnNameOfCorruptRecord", UNREADABLE_DOCUMENT)
        if self.path is not None and not in_folders:
            r = r.option("recursiveFileLookup", "true")
        if schema is not None:
            r = r.schema(schema)
        return r.load(self.path) if self.path is not None else r.load()

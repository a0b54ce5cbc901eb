"""Tables that are replaced while others read them.

The rows of a table lie in parts, folders that never change.  A release is one small file that lists
them, and it appears under its final name at once.  Readers take the newest release, or an earlier one,
and so get all old or all new rows; a writer that stops half-way leaves folders that nobody lists.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.operators.keyed import range_of


@dataclass(frozen=True)
class Part:
    """A folder of rows; `range` is the number of its key range, and `digest` tells its content."""

    path: str
    range: int = 0
    digest: str = ""


@dataclass(frozen=True)
class Release:
    """What a table held at one time.  splits: the first key of every range but the lowest."""

    number: int
    label: str
    schema: str
    parts: tuple[Part, ...]
    splits: tuple[str, ...] = ()


class ReleasedTable:
    """A table under `root` that changes only by whole releases."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def numbers(self) -> list[int]:
        """The numbers of all releases, oldest first."""
        place = self._path(f"{self.root}/releases")
        names = [x.getPath().getName() for x in self._files.listStatus(place)] if self._files.exists(place) else []
        return sorted(int(x[:-5]) for x in names if re.fullmatch(r"\d+\.json", x))

    def release(self, number: int | None = None) -> Release | None:
        """One release, by default the newest; None before the first."""
        numbers = self.numbers()
        if number is None and not numbers:
            return None
        text = self.spark.read.text(f"{self.root}/releases/{(numbers[-1] if number is None else number):08d}.json", wholetext=True).first()[0]
        found = json.loads(text)
        return Release(**found | {"parts": tuple(Part(**x) for x in found["parts"]), "splits": tuple(found["splits"])})

    def publish(self, label: str, schema: StructType, parts: Sequence[Part], splits: Sequence[str] = (), after: int | None = None) -> Release:
        """Make parts the table's content.  It fails if another writer has published since release `after`."""
        numbers = self.numbers()
        last = (numbers[-1] if numbers else 0) if after is None else after
        release = Release(last + 1, label, schema.json(), tuple(parts), tuple(splits))
        place, draft = f"{self.root}/releases/{release.number:08d}.json", self._path(f"{self.root}/releases/_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(json.dumps(asdict(release)).encode())
        out.close()
        # Renaming never replaces a file here, so of two writers one fails.
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.NONE
        hadoop.FileContext.getFileContext(self._files.getUri(), self.spark._jsc.hadoopConfiguration()).rename(draft, self._path(place), options)
        return release

    def rows(self, release: Release, ranges: Sequence[int] | None = None) -> DataFrame:
        """The rows of a release, or of some of its key ranges."""
        paths = [x.path for x in release.parts if ranges is None or x.range in set(ranges)]
        schema = StructType.fromJson(json.loads(release.schema))
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of the newest release or of the given one."""
        found = self.release(number)
        if found is None:
            raise ValueError(f"no release under {self.root} yet")
        return self.rows(found)

    def replace(self, rows: DataFrame, label: str = "") -> Release:
        """Write rows and make them the whole table."""
        before = self.release()
        place = f"{self.root}/parts/{uuid.uuid4().hex}"
        rows.write.parquet(place)
        return self.publish(label, rows.schema, [Part(place)], after=before.number if before else 0)

    def replace_ranges(self, rows: DataFrame, key: str, splits: Sequence[str], ranges: Sequence[int] | None = None, label: str = "") -> Release:
        """Write rows by ranges of a text key; with `ranges`, all other ranges stay as they are.

        Each range is a part with a digest of its rows, whatever their order.
        """
        before = self.release()
        place = f"{self.root}/parts/{uuid.uuid4().hex}"
        (rows.withColumn("__range", range_of(key, splits)).hint("rebalance", F.col("__range")).sortWithinPartitions("__range", key)
         .write.partitionBy("__range").parquet(place))
        stored = self.spark.read.schema(StructType([*rows.schema.fields, StructField("__range", IntegerType())])).parquet(place)
        # A sum of row hashes does not depend on how the rows are dealt, and repeated rows count.
        digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        new = [Part(f"{place}/__range={r['__range']}", r["__range"], f"{r.n}:{r.digest}")
               for r in stored.groupBy("__range").agg(F.count("*").alias("n"), digest.alias("digest")).collect()]
        kept = [x for x in before.parts if x.range not in set(ranges)] if before and ranges is not None else []
        return self.publish(label, rows.schema, sorted([*kept, *new], key=lambda x: x.range), splits, after=before.number if before else 0)


def bring_up_to_date(source: ReleasedTable, copy: ReleasedTable, key: str, identity: Sequence[str], changes: str) -> DataFrame:
    """Make the copy equal to the source and return the changes: `action` (put or delete) and the row.

    Both tables have the same splits.  Only ranges with different digests are read, compared and
    written anew.  `identity` names the columns that tell a row; they are never null.  The changes
    are stored at the path `changes` before they are applied, with nulls beside the identity of
    deleted rows.
    """
    new, old = source.release(), copy.release()
    if new.splits != old.splits:
        raise ValueError("the tables have different key ranges")
    digests = {x.range: x.digest for x in old.parts}
    fresh = {x.range: x.digest for x in new.parts}
    differ = sorted(i for i in digests.keys() | fresh.keys() if digests.get(i) != fresh.get(i))
    ours, theirs = source.rows(new, differ), copy.rows(old, differ)
    values = [x for x in ours.columns if x not in identity]
    pack = lambda rows, name: rows.select(*identity, F.struct(F.lit(True).alias("is"), *values).alias(name))
    both = pack(ours, "new").join(pack(theirs, "old"), list(identity), "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
    action = F.when(F.col("new").isNull(), "delete").otherwise("put").alias("action")
    both.select(action, *identity, *(F.col(f"new.{x}").alias(x) for x in values)).write.parquet(changes)
    found = source.spark.read.parquet(changes)
    if differ:
        kept = theirs.join(found.select(*identity), list(identity), "left_anti")
        copy.replace_ranges(kept.unionByName(found.where("action = 'put'").drop("action")).select(*ours.columns), key, old.splits, differ, new.label)
    return found

"""Keyed tables with an index by value that follows every merge.

The index holds a table's rows once more, in one part for each value of a column,
so a lookup by value reads that part alone. A merge finds out which rows it really
changes and rewrites only the parts that these leave or enter, from the table's new rows; all
other parts keep their files.

Every merge writes new folders under the table's root and then, last of all, a
small list that says which merge wrote each part. Readers follow the newest list,
so they see a merge whole or not at all, and one that failed can simply run again.
The list has one row for each value that the index has ever held and is read on
the driver, as partitions of any table are: index columns with few values, such
as ratings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.keyed import latest_per_key

CODEC = "zstd"  # each merge writes the table anew, so small files pay


def _plain(value):
    """The value as a key of dictionaries: NaN, which doesn't equal itself, as one object."""
    return math.nan if value != value else value


@dataclass
class IndexedTable:
    """A table with one row a key, the one with the greatest version, indexed by ``value``.

    Rows whose key is null are rejected. Rows whose value is null are in the
    table, but not in the index.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    key: str
    value: str
    version: str = "seq"

    def _folder(self, kind: str, merge: int) -> str:
        return f"{self.root.rstrip('/')}/{kind}/merge={merge}"

    def _merges(self) -> list[int]:
        """Numbers of the merges that were finished, in order."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/parts/merge=*/_SUCCESS")
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(int(s.getPath().getParent().getName().partition("=")[2]) for s in files.globStatus(root) or [])

    def parts(self) -> dict:
        """For each value that the index has held, the merge that wrote its part (None: it is empty)."""
        merges = self._merges()
        if not merges:
            return {}
        listed = self.spark.read.schema(self._listed()).parquet(self._folder("parts", merges[-1]))
        return {_plain(r["value"]): r["merge"] for r in listed.collect()}

    def _listed(self) -> T.StructType:
        return T.StructType([T.StructField("value", self.schema[self.value].dataType), T.StructField("merge", T.IntegerType())])

    def rows(self) -> DataFrame:
        """The table's current rows."""
        merges = self._merges()
        if not merges:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder("rows", merges[-1]))

    def lookup(self, values: list | None = None) -> DataFrame:
        """Current rows with one of the values (None: with any), read from their parts alone."""
        written: dict[int, list] = {}
        for value, merge in self.parts().items():
            if merge is not None and (values is None or value in values):
                written.setdefault(merge, []).append(value)
        found = [self.spark.read.schema(self.schema).parquet(self._folder("index", merge))
                 .where(F.col(self.value).isin(held)).select(*self.schema.names) for merge, held in written.items()]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], self.schema)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge rows into the table and its index.

        Returns the changed rows: (key, ``before``, ``after``), the values that
        the key had and has now. Rows older than the one at hand, or the same
        age, change nothing.
        """
        number = (self._merges() or [-1])[-1] + 1
        current, parts = self.rows(), self.parts()
        new = latest_per_key(batch.select(*self.schema.names), [self.key], self.version)
        old = current.select(self.key, F.col(self.value).alias("_before"), F.col(self.version).alias("_version"),
                             F.lit(True).alias("_known"))
        won = new.join(old, self.key, "left").where(
            F.col("_known").isNull() | (F.col(self.version) > F.col("_version"))
            | (F.col(self.version).isNotNull() & F.col("_version").isNull())).select(*self.schema.names, "_before")
        won.write.mode("overwrite").parquet(self._folder("changes", number), compression=CODEC)
        won = self.spark.read.schema(won.schema).parquet(self._folder("changes", number))

        current.join(won.select(self.key), self.key, "left_anti").unionByName(won.drop("_before")).write.mode(
            "overwrite").parquet(self._folder("rows", number), compression=CODEC)

        sides = F.array(F.struct(F.col(self.value).alias("value"), F.lit(True).alias("entered")),
                        F.struct(F.col("_before").alias("value"), F.lit(False).alias("entered")))
        touched = {_plain(r["value"]): r["entered"] for r in won.select(F.explode(sides).alias("side")).select("side.*")
                   .where("value IS NOT NULL").groupBy("value").agg(F.max("entered").alias("entered")).collect()}  # one row a value
        (self.spark.read.schema(self.schema).parquet(self._folder("rows", number)).where(F.col(self.value).isin(list(touched)))
         .write.mode("overwrite").partitionBy(self.value).parquet(self._folder("index", number), compression=CODEC))
        # A part that rows entered is not empty; only those that rows did nothing but leave need a look.
        left = [value for value, entered in touched.items() if not entered]
        emptied = set(left) - {_plain(r[0]) for r in self.spark.read.schema(self.schema).parquet(self._folder("index", number))
                               .where(F.col(self.value).isin(left)).select(self.value).distinct().collect()} if left else set()
        parts |= {value: None if value in emptied else number for value in touched}
        self.spark.createDataFrame(list(parts.items()), self._listed()).coalesce(1).write.mode("overwrite").parquet(
            self._folder("parts", number))
        return won.select(self.key, F.col("_before").alias("before"), F.col(self.value).alias("after"))

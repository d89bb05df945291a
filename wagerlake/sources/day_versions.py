"""Lake tables kept as versions of days, with a manifest of what is current.

Every build or refresh writes files under its own version and never touches
those of another. Its manifest names, for each table and day, the version that
holds that day's rows, so an unchanged day goes on being read from where it
was. Publications name the manifest; they are appended last, as one file, so
a reader sees every table as it was before a refresh or every table after it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Built tables: partition column (None for small tables stored whole) and the
#: day column whose range is published.
LAKE_TABLES = {
    "silver_events": ("dt", "dt"),
    "gold_daily_kpi": (None, "dt"),
    "gold_cohort_retention": (None, "registration_date"),
    "gold_hourly_kpi": ("dt", "dt"),
    "gold_hourly_monitoring": ("dt", "dt"),
    "gold_player_features": ("snapshot_date", "snapshot_date"),
}

MANIFEST_SCHEMA = "table_name STRING, day DATE, version STRING, row_count BIGINT"
PUBLICATION_SCHEMA = ("table_name STRING, row_count BIGINT, published_from DATE, published_through DATE, "
                      "published_at TIMESTAMP, build STRING")


class UnpublishedLake(RuntimeError):
    """No build of the lake was ever published."""


@dataclass
class LakeVersion:
    """The days of every table of one published state, or of one being built.

    Holds one entry per table and day; rows stay in storage."""

    spark: SparkSession
    path: str
    build: str
    days: dict[str, dict[_dt.date | None, tuple[str, int]]] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> LakeVersion:
        """The state that the last publication names."""
        path = path.rstrip("/")
        last = (publications(spark, path).orderBy(F.col("published_at").desc(), F.col("build").desc())
                .select("build").first())
        if last is None:
            raise UnpublishedLake(f"no publication under {path}")
        state = cls(spark, path, last["build"])
        for r in spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifests/{last['build']}").collect():
            state.days.setdefault(r["table_name"], {})[r["day"]] = (r["version"], r["row_count"])
        return state

    def following(self, build: str) -> LakeVersion:
        """A new state that begins with the days of this one."""
        return LakeVersion(self.spark, self.path, build, {t: dict(d) for t, d in self.days.items()})

    def read(self, name: str) -> DataFrame:
        """The current rows of a table; day filters prune its folders."""
        partition, _ = LAKE_TABLES[name]
        base = f"{self.path}/tables/{name}"
        folders = sorted({f"{base}/version={version}" + (f"/{partition}={_folder_value(day)}" if partition else "")
                          for day, (version, _) in self.days[name].items()})
        return self.spark.read.option("basePath", base).parquet(*folders).drop("version")

    def write(self, name: str, rows: DataFrame, replaced: Iterable[_dt.date | None] = ()) -> None:
        """Store ``rows`` under this build and read back their days, which take
        the place of earlier versions; days in ``replaced`` without rows go.

        A table stored whole must be given whole. Rows are dealt out by day
        before a write by day, so that not every task writes a file for every
        day; adaptive execution gives a large day several writers."""
        partition, day = LAKE_TABLES[name]
        folder = f"{self.path}/tables/{name}/version={self.build}"
        writer = (rows.hint("rebalance", partition) if partition else rows).write.mode("errorifexists")
        (writer.partitionBy(partition) if partition else writer).parquet(folder)
        current = self.days.setdefault(name, {})
        for gone in list(current) if partition is None else replaced:
            current.pop(gone, None)
        counts = self.spark.read.schema(rows.schema).parquet(folder).groupBy(day).count()
        current.update({r[0]: (self.build, r[1]) for r in counts.collect()})

    def publish(self) -> DataFrame:
        """Store the manifest, then append the publication row of every table.
        Returns those rows, read back."""
        rows = [(name, day, version, count) for name, days in self.days.items()
                for day, (version, count) in days.items()]
        manifest = f"{self.path}/manifests/{self.build}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(manifest)
        ranges = self.spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).groupBy("table_name").agg(
            F.sum("row_count").alias("row_count"), F.min("day").alias("published_from"),
            F.max("day").alias("published_through"))
        (ranges.select("*", F.current_timestamp().alias("published_at"), F.lit(self.build).alias("build"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/publications"))
        return publications(self.spark, self.path).where(F.col("build") == self.build)


def publications(spark: SparkSession, path: str) -> DataFrame:
    """Every publication of the lake under ``path``."""
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(f"{path.rstrip('/')}/publications")


def _folder_value(day: _dt.date | None) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()


def differing_days(before: DataFrame, after: DataFrame, day: str) -> list[_dt.date | None]:
    """Days whose rows, repeats counted, are not the same in both tables.

    A day is told by its row count and two sums of row hashes, which do not
    depend on the order of rows."""
    def digests(rows: DataFrame) -> DataFrame:
        columns = sorted(rows.columns)
        total = lambda *salt: F.sum(F.xxhash64(*salt, *columns).cast("decimal(38,0)"))
        return rows.groupBy(F.col(day).alias("day")).agg(
            F.struct(F.count(F.lit(1)), total(), total(F.lit(1))).alias("digest"))

    old, new = digests(before), digests(after).withColumnRenamed("digest", "new")
    same: Column = old["day"].eqNullSafe(new["day"])
    return [r[0] for r in old.join(new, same, "full").where(~F.col("digest").eqNullSafe(F.col("new")))
            .select(F.coalesce(old["day"], new["day"])).collect()]

"""Tables partitioned into buckets by key, so that updating a few keys rewrites only a few partitions."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.model.spec import INT, TableSpec
from martwright.storage.namespace import Draft, Namespace

BUCKETS = 1024


def partition_by_bucket(spec: TableSpec) -> TableSpec:
    """Return a table spec partitioned by ``bucket``."""
    return replace(spec, fields={**spec.fields, "bucket": INT}, partition_by="bucket")


@dataclass(frozen=True)
class Bucketing:
    """Assigns ranges of ``run_length`` consecutive values of the key column ``code`` to buckets, round-robin.

    Recent keys are close together, so they fall into few buckets, and the bucket count never exceeds ``BUCKETS``.
    """

    code: str
    run_length: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column."""
        return df.withColumn(
            "bucket",
            F.expr(
                f"int(pmod(zeroifnull({self.code}) DIV {self.run_length}, {BUCKETS}))"
            ),
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets of the keys in ``df``."""
        return [
            bucket
            for (bucket,) in self.assign(df).select("bucket").distinct().collect()
        ]

    def stage(
        self, target: Namespace, spec: TableSpec, df: DataFrame, buckets: list[int]
    ) -> Draft:
        """Stage ``df`` as a full overwrite of the given buckets."""
        return target.stage_partitions(
            spec, self.assign(df).hint("rebalance", "bucket"), replaces=buckets
        )


def read_buckets(target: Namespace, spec: TableSpec, buckets: list[int]) -> DataFrame:
    """Read the rows stored in the given buckets."""
    return target.read(spec).filter(F.col("bucket").isin(buckets)).drop("bucket")

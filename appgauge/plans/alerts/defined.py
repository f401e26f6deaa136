"""User-defined products and 15-minute metrics, updated incrementally from new log files.

Products that declare `sums` or `distinct` counts store mergeable partial aggregates per bucket, so each run reads
only the files that have landed since the last. Products with arbitrary aggregates, such as a median, recompute
every day affected by those files.
"""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.functions.counts import alias_columns
from appgauge.functions.periods import bucket_start, utc_day
from appgauge.operators.bitmaps import (
    bitmap_cardinality,
    singleton_bitmap,
    bitmap_union,
)
from appgauge.operators.skew import broadcast_if_small
from appgauge.sinks.switched import SwitchedTable
from appgauge.sources.deliveries import FileBatch, pending_batches
from appgauge.sources.logs import LOGS
from appgauge.workspace import materialize, release

_BUCKET_KEY = ["day", "product", "period"]
_PARTIAL_AGGREGATES_SCHEMA = "day date, product string, period timestamp, figure string, word bigint, bits bigint, total double"
_AGGREGATES_SCHEMA = (
    "day date, product string, period timestamp, figures map<string, double>"
)


@dataclass(frozen=True)
class Product:
    """A product definition: its source `logs` and its `metrics` as SQL expressions.

    `sums` defines numeric expressions to sum per bucket, and `distinct` defines integer expressions whose distinct
    values are counted; nulls are ignored. Metrics are then formulas over those names. If neither is set, metrics are
    aggregate expressions over the bucket's rows.
    """

    name: str
    logs: Sequence[str]
    metrics: Mapping[str, str]
    sums: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.metrics or not self.logs or not set(self.logs) <= set(LOGS):
            raise ValueError(
                f"{self.name} needs a metric and one or both of the logs {LOGS}."
            )
        if duplicates := self.sums.keys() & self.distinct.keys():
            raise ValueError(
                f"{self.name} has both a sum and a distinct count named {', '.join(sorted(duplicates))}."
            )

    @property
    def is_mergeable(self) -> bool:
        """Whether the aggregates can be updated incrementally, without rereading old rows."""
        return bool(self.sums or self.distinct)

    @property
    def stored_definition(self) -> list:
        """The fields that the stored aggregates depend on. Formulas over them can change without a recompute."""
        return [
            self.name,
            sorted(self.logs),
            self.sums,
            self.distinct,
            {} if self.is_mergeable else self.metrics,
        ]

    def parts(self, read_log: Callable[[str], DataFrame], batch_id: int) -> DataFrame:
        """Compute mergeable partial aggregates. Sums use `batch_id` as `word`, so they too are idempotent on replay."""
        null_bits = F.lit(None).cast("long")
        null_total = F.lit(None).cast("double")
        partials = {
            name: {**singleton_bitmap(F.expr(sql)), "total": null_total}
            for name, sql in self.distinct.items()
        }
        for name, sum_sql in self.sums.items():
            partials[name] = {
                "word": F.lit(batch_id).cast("long"),
                "bits": null_bits,
                "total": F.expr(sum_sql).cast("double"),
            }
        partials_array = F.array(
            *(
                F.struct(F.lit(name).alias("figure"), *alias_columns(cols))
                for name, cols in partials.items()
            )
        )
        rows = self._bucketed(read_log).select(*_BUCKET_KEY, F.inline(partials_array))
        return rows.groupBy(*_BUCKET_KEY, "figure", "word").agg(
            bitmap_union(), F.sum("total").alias("total")
        )

    def aggregated(self, read_log: Callable[[str], DataFrame]) -> DataFrame:
        """Compute each bucket's aggregates (`figures`) for a non-mergeable product."""
        return (
            self._bucketed(read_log)
            .groupBy(*_BUCKET_KEY)
            .agg(self._metric_map().alias("figures"))
        )

    def points(self, aggregates: DataFrame) -> DataFrame:
        """Return the `value` of each of this product's metrics for each stored bucket."""
        buckets = aggregates.filter(F.col("product") == self.name)
        if self.is_mergeable:
            agg_cols = alias_columns(
                {name: F.col("figures")[name] for name in (*self.sums, *self.distinct)}
            )
            buckets = buckets.select("product", "period", *agg_cols).withColumn(
                "figures", self._metric_map()
            )
        values = buckets.select(
            "product", "period", F.explode("figures").alias("metric", "value")
        )
        return values.select("product", "metric", "period", "value")

    def _metric_map(self) -> Column:
        return F.create_map(
            *chain(
                *(
                    (F.lit(name), F.expr(sql).cast("double"))
                    for name, sql in self.metrics.items()
                )
            )
        )

    def _bucketed(self, read_log: Callable[[str], DataFrame]) -> DataFrame:
        rows = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            map(read_log, self.logs),
        )
        return rows.withColumns(
            {"day": utc_day(), "product": F.lit(self.name), "period": bucket_start()}
        )


def refresh_metric_points(
    spark: SparkSession, data_dir: str, job_dir: str, products: Sequence[Product]
) -> DataFrame:
    """Ingest changed log files and return all data points of the products' metrics.

    Each set of definitions has its own tables in `job_dir`, so changing a definition triggers a full backfill.
    """
    definitions = json.dumps(
        sorted(product.stored_definition for product in products),
        sort_keys=True,
        default=dict,
    )
    state_dir = f"{job_dir}/{hashlib.sha256(definitions.encode()).hexdigest()[:16]}"
    partials_table = SwitchedTable(
        spark,
        f"{state_dir}/parts",
        _PARTIAL_AGGREGATES_SCHEMA,
        "day",
        sort_by=("period",),
    )
    aggregates_table = SwitchedTable(
        spark, f"{state_dir}/figures", _AGGREGATES_SCHEMA, "day"
    )
    mergeable = [product for product in products if product.is_mergeable]
    for batch in pending_batches(
        data_dir,
        aggregates_table,
        sorted({log for product in products for log in product.logs}),
    ):
        updates = [
            product.aggregated(batch.rows_of_days)
            for product in products
            if not product.is_mergeable
        ]
        updates = reduce(
            DataFrame.union,
            (
                [*updates, _merged(mergeable, batch, partials_table)]
                if mergeable
                else updates
            ),
        )
        if batch.replaces_days:
            aggregates_table.replace(updates, batch.days)
        else:
            aggregates_table.upsert(updates, ["product", "period"])
    return reduce(
        DataFrame.union,
        (product.points(aggregates_table.read()) for product in products),
    )


def _merged(
    products: Sequence[Product], batch: FileBatch, partials_table: SwitchedTable
) -> DataFrame:
    """Merge a batch into the stored partial aggregates and return the `figures` of the affected buckets."""

    def compute_partials(read_log: Callable[[str], DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (product.parts(read_log, batch.number) for product in products),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*_BUCKET_KEY, "figure", "word").agg(
            bitmap_union(), F.max("total").alias("total")
        )

    if batch.replaces_days:
        partials_table.replace(compute_partials(batch.rows_of_days), batch.days)
        affected = partials_table.read(batch.days)
    else:
        new_partials = materialize(compute_partials(batch.new_rows))
        partials_table.compact(batch.days, merge_partials)
        partials_table.append(new_partials)
        buckets = broadcast_if_small(new_partials.select(*_BUCKET_KEY).distinct())
        affected = merge_partials(
            partials_table.read(batch.days).join(buckets, _BUCKET_KEY, "left_semi")
        )
        release(new_partials)
    values = affected.groupBy(*_BUCKET_KEY, "figure").agg(
        (bitmap_cardinality() + F.zeroifnull(F.sum("total"))).alias("value")
    )
    aggregate_map = F.map_from_entries(F.collect_list(F.struct("figure", "value")))
    return values.groupBy(*_BUCKET_KEY).agg(aggregate_map.alias("figures"))

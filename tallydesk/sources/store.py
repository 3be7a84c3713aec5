"""Versioned tables that persist between runs and are committed together atomically.

A table consists of immutable Parquet *layers* and a merge function (``fold``) that combines their
rows on read. An update writes only its own rows as a new layer, so its cost scales with the size of
the update rather than the table. It becomes visible once a versioned manifest listing the layer is
written. A job that stops before then leaves the previous version intact.

Layers of a keyed table are sorted by a hash of the key, so that lookups of a few keys can use
Parquet statistics to skip nearly all other rows.

A store supports one writer at a time and never deletes data; see `TableStore.unused_layers`.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.functions.expressions import identifier, aliased_exprs
from tallydesk.operators.joins import semi_join
from tallydesk.schema import to_ddl
from tallydesk.session import empty_dataframe
from tallydesk.sources.files import Files, join, literal_path

# When a table exceeds this many layers, the newest are compacted into one.
MAX_LAYERS = 6

_NUM_BUCKETS = 4096
_ROWS_PER_PAGE = 1024
_MAX_RANGES = 64

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LayeredTableSpec:
    """A stored table's schema and merge function.

    Merging a subset of the layers first, as compaction does, must not change the final result.
    """

    columns: Mapping[str, str]
    fold: MergeFunction = lambda df: df
    key: Sequence[str] = ()

    def keyed_by(self, *key_columns: str) -> LayeredTableSpec:
        """Return a copy of this spec bucketed by ``key_columns`` for `Layers.matching` lookups."""
        return replace(self, key=key_columns)


@dataclass(frozen=True)
class Layers:
    """A point-in-time view of a table's layers, oldest first. Slice it to select a subset."""

    spark: SparkSession
    table: LayeredTableSpec
    paths: Sequence[str]

    def __len__(self) -> int:
        return len(self.paths)

    def __getitem__(self, layer_slice: slice) -> Layers:
        return replace(self, paths=self.paths[layer_slice])

    def rows(self) -> DataFrame:
        """Return all rows in these layers without merging them."""
        return self._scan(self.table.columns)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows whose key is in ``keys_df``, reading only the relevant buckets."""
        buckets_df = keys_df.select(
            _hash_bucket(self.table.key).alias("bucket")
        ).distinct()
        bucket_ids = json.loads(
            buckets_df.selectExpr("to_json(collect_list(bucket))").first()[0]
        )
        candidates_df = self._scan({**self.table.columns, "_bucket": "int"}).filter(
            _bucket_range_predicate(sorted(bucket_ids))
        )
        return semi_join(candidates_df.drop("_bucket"), keys_df, self.table.key)

    def _scan(self, columns: Mapping[str, str]) -> DataFrame:
        if not self.paths:
            return empty_dataframe(self.spark, to_ddl(columns))
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *map(literal_path, self.paths)
        )


def _hash_bucket(key_columns: Sequence[str]) -> Column:
    return F.expr(
        f"int(pmod(xxhash64({', '.join(map(identifier, key_columns))}), {_NUM_BUCKETS}))"
    )


def _bucket_range_predicate(buckets: Sequence[int]) -> str:
    """Build a SQL range predicate that covers the sorted buckets and excludes the widest gaps.

    Parquet can skip pages using range filters, but uses only the min and max of a long ``IN`` list.
    """
    if not buckets:
        return "false"
    gaps = [(low, high) for low, high in pairwise(buckets) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [buckets[0], *chain(*sorted(widest_gaps)), buckets[-1]]
    ranges = zip(bounds[0::2], bounds[1::2])
    return " OR ".join(
        f"(_bucket >= {low} AND _bucket <= {high})" for low, high in ranges
    )


def additive_table_spec(
    keys: Mapping[str, str], measures: Mapping[str, str]
) -> LayeredTableSpec:
    """Return a spec that sums signed deltas per key and drops keys whose sums are all zero."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        sum_exprs = {
            name: f"CAST(sum({name}) AS {dtype})" for name, dtype in measures.items()
        }
        any_nonzero = " OR ".join(f"{name} != 0" for name in measures)
        return df.groupBy(*keys).agg(*aliased_exprs(**sum_exprs)).filter(any_nonzero)

    return LayeredTableSpec({**keys, **measures}, sum_deltas)


def upsert_table_spec(
    keys: Mapping[str, str], values: Mapping[str, str]
) -> LayeredTableSpec:
    """Return a spec that keeps the row with the highest ``batch_id`` for each key."""
    value_columns = {**values, "batch_id": "bigint"}

    def get_latest_rows(df: DataFrame) -> DataFrame:
        latest_exprs = {name: f"max_by({name}, batch_id)" for name in value_columns}
        return df.groupBy(*keys).agg(*aliased_exprs(**latest_exprs))

    return LayeredTableSpec({**keys, **value_columns}, get_latest_rows)


class TableStore:
    """The latest committed version of the tables in ``folder``, plus this instance's staged changes.

    ``notes`` holds small JSON metadata, such as processed file names, committed with the tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, LayeredTableSpec]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._tables = tables
        self._files = Files(spark, folder)
        self.version = self._newest_version()
        manifest_json = (
            self._files.read_text(self._manifest(self.version))
            if self.version
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._layers: dict[str, list[str]] = manifest.get("layers", {})
        self._columns: dict[str, dict[str, str]] = manifest.get("columns", {})
        for name, spec in tables.items():
            self._layers.setdefault(name, [])
            self._columns.setdefault(name, dict(spec.columns))

    def read(self, name: str) -> DataFrame:
        """Read a table by merging its layers."""
        return self._tables[name].fold(self.layers(name).rows())

    def layers(self, name: str) -> Layers:
        """Return a table's layers, so callers can filter by key before merging."""
        spec = replace(self._tables[name], columns=dict(self._columns[name]))
        return Layers(
            self._spark, spec, [self._path(layer) for layer in self._layers[name]]
        )

    def clear(self) -> None:
        """Stage a truncation of all tables. Existing layers remain in storage, unreferenced."""
        for name, spec in self._tables.items():
            self._layers[name], self._columns[name] = [], dict(spec.columns)

    def stage(self, name: str, df: DataFrame, replace: bool = False) -> DataFrame:
        """Write ``df`` as a new layer and return the written rows.

        If ``replace`` is true, the layer replaces all existing layers. New columns are added to the
        table's schema. Changes are not visible to other readers until `commit`.
        """
        layer = self._write(name, df)
        existing_columns = set(map(str.lower, self._columns[name]))
        self._columns[name].update(
            field for field in df.dtypes if field[0].lower() not in existing_columns
        )
        self._layers[name] = [layer] if replace else [*self._layers[name], layer]
        return self.layers(name)[-1:].rows()

    def commit(self) -> None:
        """Publish the staged layers and ``notes`` as the next version.

        Raises ``FileExistsError`` if another writer has committed since this instance was created.
        """
        for name in self._tables:
            if len(self._layers[name]) > MAX_LAYERS:
                self._compact(name)
        manifest = {
            "notes": self.notes,
            "layers": self._layers,
            "columns": self._columns,
        }
        self._files.write_text(
            self._manifest(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version += 1

    def unused_layers(self) -> list[str]:
        """Return the paths of layers that this version does not reference.

        They can be safely deleted while no job is running.
        """
        referenced_layers = {
            layer for layers in self._layers.values() for layer in layers
        }
        stored_layers = self._files.entries(join(self._folder, "layers"))
        return [
            entry.path for entry in stored_layers if entry.name not in referenced_layers
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, without listing all manifests.

        This relies on versions being numbered consecutively from 1.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest(self, version: int) -> str:
        return join(self._folder, "manifests", f"{version:012d}.json")

    def _compact(self, name: str) -> None:
        """Compact the newest layers into one.

        Starting from the oldest, layers are retained while each is larger than all newer layers
        combined and the result stays within `MAX_LAYERS`.
        """
        layers = self._layers[name]
        sizes = list(map(self._files.size, self.layers(name).paths))
        num_retained = 0
        while num_retained < MAX_LAYERS - 1 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        compacted_df = self._tables[name].fold(self.layers(name)[num_retained:].rows())
        self._layers[name] = [*layers[:num_retained], self._write(name, compacted_df)]

    def _write(self, name: str, df: DataFrame) -> str:
        layer = f"{name}-{uuid.uuid4().hex}"
        if key_columns := self._tables[name].key:
            bucketed_df = df.withColumn("_bucket", _hash_bucket(key_columns))
            df = bucketed_df.hint("rebalance", "_bucket").sortWithinPartitions(
                "_bucket"
            )
        df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            self._path(layer)
        )
        return layer

    def _path(self, layer: str) -> str:
        return join(self._folder, "layers", layer)

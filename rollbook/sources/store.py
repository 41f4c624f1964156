"""A Parquet store for job output, with atomic multi-table commits.

Data directories are immutable. A job writes new ones and then publishes a small manifest listing
the directories of every table. Readers use the latest manifest, so an interrupted job leaves the
existing tables unchanged. Only one writer at a time is supported.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.updates import Layer, merge_layers, apply_layers
from rollbook.session import temporary_setting, set_utc_timezone
from rollbook.sources.buckets import BucketSpec
from rollbook.sources.deliveries import (
    fingerprint,
    read_delivery,
    validate_delivery_schema,
)
from rollbook.sources.files import HadoopFileSystem
from rollbook.sources.scratch import new_scratch_path
from rollbook.sources.spec import Table, get_table_name

# Tiered compaction: this many append or patch layers at one level are merged into one at the next.
# Each row is rewritten a logarithmic number of times, and a table's base layer is never rewritten.
MERGE_WIDTH = 8


def _empty_manifest(version: int, generation: int) -> dict[str, Any]:
    """Return an empty manifest. `applied` maps each job and delivery to its commit version."""
    return {
        "version": version,
        "generation": generation,
        "tables": {},
        "marks": {},
        "applied": {},
    }


class Snapshot:
    """The store at one manifest version. Unlisted tables are read from the data directory."""

    def __init__(self, store: "Store", manifest: dict[str, Any]):
        self.spark = store.spark
        self.manifest = manifest
        self._store = store

    @property
    def marks(self) -> dict[str, Any]:
        """Metadata committed with the tables, such as ID counters and stream progress."""
        return self.manifest["marks"]

    def holds(self, table: Table | str) -> bool:
        """Return whether the table is stored, ignoring copies whose source files have changed."""
        entry = self.manifest["tables"].get(get_table_name(table))
        if entry and entry["copied_files"] and self._store.data_dir:
            return entry["copied_files"] == self._store.fingerprint(entry["copy_of"])
        return entry is not None

    def read(self, table: Table | str) -> DataFrame:
        """Read a stored table, falling back to its delivered files, then to an empty DataFrame.

        A table given by name must exist in the store.
        """
        if self.holds(table):
            entry = self.manifest["tables"][get_table_name(table)]
            return apply_layers(
                self._store.layers(entry, entry["layers"]), entry["key"]
            )
        if isinstance(table, str):
            raise KeyError(f"the store holds no table {table}")
        if table.delivered and self._store.data_dir:
            return read_delivery(self.spark, self._store.data_dir, table)
        return table.empty(self.spark)

    def read_through(
        self, table: Table, copy_name: str, predicate: Column
    ) -> DataFrame:
        """Read a table through its read-optimized copy, pruned by `predicate`.

        The result is a superset of the matching rows: layers written since the copy was made are
        applied unfiltered. If there is no copy, the whole table is returned.
        """
        if not self.holds(copy_name):
            return self.read(table)
        layers = [Layer(self.read(copy_name).filter(predicate).select(*table.columns))]
        if num_covered := self.manifest["tables"][copy_name].get("covers"):
            entry = self.manifest["tables"][table.name]
            layers += self._store.layers(entry, entry["layers"][num_covered:])
        return apply_layers(layers, table.key)


class Draft:
    """The staged writes of one commit. Reads see the snapshot from before the commit."""

    def __init__(self, job: str, store: "Store", before: Snapshot):
        self.job = job
        self.spark = store.spark
        self.manifest = copy.deepcopy(before.manifest)
        self.writes: dict[str, Callable[[str], None]] = {}
        self._store = store
        self._before = before
        self._written: set[str] = set()

    @property
    def marks(self) -> dict[str, Any]:
        """The metadata that this commit will save."""
        return self.manifest["marks"]

    def holds(self, table: Table | str) -> bool:
        """Return whether the table is stored, including this commit's staged writes."""
        return get_table_name(table) in self.manifest["tables"]

    def read(self, table: Table | str) -> DataFrame:
        """Read a table like `Snapshot.read`, but validate the schema of delivered files first."""
        if isinstance(table, Table) and not self._before.holds(table):
            self._store.verify(table)
        return self._before.read(table)

    def clear(self) -> None:
        """Reset the store, discarding its tables, metadata and feed progress."""
        self.manifest = _empty_manifest(
            self.manifest["version"], self.manifest["generation"] + 1
        )

    def replace(
        self,
        table: Table | str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        copy_of: Table | None = None,
    ) -> None:
        """Overwrite the table and invalidate every table written as a `copy_of` it.

        A copy with all of the source's columns stays valid after appends and patches, since they
        can be merged on read. Any other copy, such as a summary, is invalidated by any change.
        """
        is_declared = isinstance(table, Table)
        rows = table.conform(rows) if is_declared else rows
        name = self._begin_write(table)
        tables = self.manifest["tables"]
        for stale_copy in self._copies(name):
            del tables[stale_copy]
        is_delivery_copy = copy_of and copy_of.delivered and not self.holds(copy_of)
        is_full_copy = (
            copy_of
            and self.holds(copy_of)
            and set(copy_of.columns) <= set(rows.columns)
        )
        write_parquet = rows.write.partitionBy(*partition_by).parquet
        path = self._folder(
            name, partial(buckets.write, rows) if buckets else write_parquet
        )
        tables[name] = {
            "schema": rows.schema.jsonValue(),
            "key": table.key if is_declared else None,
            "copy_of": copy_of.name if copy_of else None,
            "covers": len(tables[copy_of.name]["layers"]) if is_full_copy else 0,
            "copied_files": (
                self._store.fingerprint(copy_of) if is_delivery_copy else None
            ),
            "layers": [{"rows": path, "buckets": buckets and list(buckets)}],
        }

    def append(self, table: Table | str, rows: DataFrame) -> None:
        """Append rows without rewriting the stored table."""
        if isinstance(table, Table):
            self._add_layer(table, Layer(table.conform(rows)))
        elif self.holds(table):
            self._add_layer(table, Layer(rows))
        else:
            self.replace(table, rows)

    def patch(
        self, table: Table, rows: DataFrame, *, drops: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key or, if `drops` is given, delete those keys and insert `rows`."""
        rows = table.conform(rows)
        self._add_layer(
            table, Layer(rows, rows if drops is None else drops.select(table.key))
        )

    def _add_layer(self, table: Table | str, layer: Layer) -> None:
        if not self.holds(table):
            self.replace(
                table, apply_layers([Layer(self.read(table)), layer], table.key)
            )
            return
        name = self._begin_write(table)
        tables = self.manifest["tables"]
        entry, copies = tables[name], self._copies(name)
        for stale_copy in [
            other for other, num_covered in copies.items() if not num_covered
        ]:
            del tables[stale_copy]
        # Copies reference the layers they cover by count, so exclude those layers from compaction.
        num_retained, level = _plan_compaction(
            entry["layers"], max([1, *copies.values()])
        )
        if layers_to_merge := self._store.layers(entry, entry["layers"][num_retained:]):
            layer = merge_layers([*layers_to_merge, layer], entry["key"])
        layer_spec = {
            "rows": self._folder(name, layer.rows.write.parquet),
            "level": level,
        }
        if layer.drops is layer.rows:
            layer_spec["drops"] = layer_spec["rows"]
        elif layer.drops is not None:
            layer_spec["drops"] = self._folder(name, layer.drops.write.parquet)
        entry["layers"][num_retained:] = [layer_spec]

    def _copies(self, name: str) -> dict[str, int]:
        """Map each copy of a table to its covered layer count (0 if any change invalidates it)."""
        tables = self.manifest["tables"].items()
        return {
            other: entry.get("covers", 0)
            for other, entry in tables
            if entry["copy_of"] == name
        }

    def _begin_write(self, table: Table | str) -> str:
        name = get_table_name(table)
        if name in self._written:
            raise ValueError(f"{name} is written twice in one commit")
        self._written.add(name)
        return name

    def _folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        path = f"{name}/{uuid.uuid4().hex}"
        self.writes[path] = write_fn
        return path


def _plan_compaction(layers: list[dict[str, Any]], num_pinned: int) -> tuple[int, int]:
    """Return how many layers to retain when adding one, and the level to compact the rest into."""
    levels = [layer.get("level", 0) for layer in layers[num_pinned:]]
    level, num_to_merge = 0, MERGE_WIDTH - 1
    while len(levels) >= num_to_merge and max(levels[-num_to_merge:]) <= level:
        del levels[-num_to_merge:]
        level += 1
    return num_pinned + len(levels), level


class Store:
    """A versioned table store in `store_dir`, overlaid on the tables delivered in `data_dir`.

    Without `store_dir`, a new store is created in the scratch directory, making the job a dry
    run. Without `data_dir`, tables start empty. Nothing is ever written to `data_dir`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, store_dir: str | None = None
    ):
        set_utc_timezone(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._store_dir = store_dir
        self._verified: set[Table] = set()
        self.current = self.snapshot(self._newest_version() if store_dir else 0)

    @cached_property
    def root(self) -> str:
        """The fully qualified path of the store directory."""
        path = str(self._store_dir or new_scratch_path(self.spark, "store"))
        return HadoopFileSystem(self.spark, path).full_name(path)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table as of this instance's latest commit, or as of when it was opened."""
        return self.current.read(table)

    def snapshot(self, version: int) -> Snapshot:
        """Return the snapshot after the first `version` commits."""
        if version == 0:
            return Snapshot(self, _empty_manifest(version, generation=0))
        return Snapshot(
            self, json.loads(self._files.read_text(self._manifest_path(version)))
        )

    @contextmanager
    def commit(self, job: str, *feeds: Table) -> Iterator[Draft]:
        """Stage writes and commit them atomically if the block exits without an error.

        Rerunning a job on unchanged `feeds` files is idempotent: it reads the same snapshot as the
        first run, reports the same result and writes nothing. If the files have changed,
        `rollbook.operators.intake` determines which requests are new.
        """
        delivery_key = f"{job}:{self.fingerprint(*feeds)}" if feeds else None
        applied_version = self.current.manifest["applied"].get(delivery_key)
        if applied_version:
            yield Draft(job, self, self.snapshot(applied_version - 1))
            return
        draft = Draft(job, self, self.current)
        yield draft
        version = draft.manifest["version"] = draft.manifest["version"] + 1
        if delivery_key:
            draft.manifest["applied"][delivery_key] = version
        self._write_folders(draft.writes)
        self._files.create_text(
            self._manifest_path(version), json.dumps(draft.manifest)
        )
        self.current = Snapshot(self, draft.manifest)

    def layers(
        self, entry: dict[str, Any], specs: Sequence[dict[str, Any]]
    ) -> list[Layer]:
        """Load the given layers of a table's manifest entry."""
        schema = StructType.fromJson(entry["schema"])

        def read(path: str | None, buckets: list | None = None) -> DataFrame | None:
            if buckets:
                return BucketSpec(*buckets).read(
                    self.spark, schema, f"{self.root}/{path}"
                )
            return path and self.spark.read.schema(schema).parquet(
                f"{self.root}/{path}"
            )

        return [
            Layer(read(s["rows"], s.get("buckets")), read(s.get("drops")))
            for s in specs
        ]

    def stream_folder(self, job: str) -> str:
        """Return a streaming job's state directory. Clearing the store resets the stream."""
        return f"{self.root}/streams/{job}/{self.current.manifest['generation']}"

    def verify(self, table: Table) -> None:
        """Raise if the table's delivered files have a missing or mistyped column."""
        if table.delivered and self.data_dir and table not in self._verified:
            validate_delivery_schema(self.spark, self.data_dir, table)
            self._verified.add(table)

    def fingerprint(self, *tables: Table | str) -> str | None:
        """Return a hash identifying the currently delivered files of these tables."""
        return fingerprint(self.spark, self.data_dir, tables) if self.data_dir else None

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.root)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing all manifests.

        This relies on version numbers being contiguous.
        """
        latest, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _write_folders(self, writes: dict[str, Callable[[str], None]]) -> None:
        """Run the writes concurrently, so that small ones don't leave the cluster idle."""
        # Parquet has no usable min/max statistics for the default INT96 timestamps.
        timestamp_conf = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        with temporary_setting(
            self.spark, *timestamp_conf
        ), ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(write_fn),
                    f"{self.root}/{path}",
                )
                for path, write_fn in writes.items()
            ]
        for future in futures:
            future.result()

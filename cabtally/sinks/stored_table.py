"""A partitioned Parquet table with atomic updates.

Spark cannot safely overwrite the partitions it is reading. Each update therefore writes to a new
`version=N` folder, then publishes a small commit file listing the versions (layers) that make up
each partition. Until that file exists, readers and reruns see the previous snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabtally import paths
from cabtally.session import default_settings, create_empty_df, run_concurrently
from cabtally.sinks.folders import replace_table
from cabtally.sinks.merging import MergeSpec

# Compaction is not worth the cost below this many layers.
MIN_LAYERS_TO_COMPACT = 4
# A lookup reads one page per file when a layer's files have overlapping keys, so use a tenth of the default row limit.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Maps each partition to its layers as [version, size in bytes] pairs, oldest first.
Layers = Mapping[str, Sequence[Sequence[int]]]


class StoredTable:
    """A versioned table at `path` that supports one writer at a time.

    `partition` is the partitioning expression. It must have low cardinality, such as months or bucket
    numbers, and its string values may contain only letters, digits, `-` and `_`. Appending requires
    a `merge` rule whose keys determine the partition.

    A commit can also include `properties` and a `ledger`, an auxiliary table such as the list of
    processed files. Both are committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        merge: MergeSpec | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = F.lit("all") if partition is None else partition
        self.merge = merge
        self._commit = read_latest_commit(spark, path)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit["version"]

    @property
    def properties(self) -> dict[str, Any]:
        return self._commit["properties"]

    @property
    def partitions(self) -> list[str]:
        return sorted(self._layers())

    def reopened(self) -> StoredTable:
        """Return a new instance at the latest commit, which another process may have written."""
        return StoredTable(
            self.spark, self.path, self.schema, self.partition, self.merge
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only the given `partitions`, ignoring any that do not exist."""
        snapshot = self._layers(partitions)
        base_df = self._read_layers(
            {name: layers[:1] for name, layers in snapshot.items()}
        )
        delta_layers = {
            name: layers[1:] for name, layers in snapshot.items() if len(layers) > 1
        }
        return (
            self.merge.onto(base_df, self._read_layers(delta_layers))
            if delta_layers
            else base_df
        )

    def look_up(
        self,
        key_filter: Callable[[DataFrame], DataFrame],
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Look up rows by key, applying `key_filter` first so that only matching rows are merged."""
        return self.merge.of(
            key_filter(self._read_layers(self._layers(partitions))).select(
                *self.schema.names
            )
        )

    def read_ledger(self, schema: StructType | str) -> DataFrame:
        """Read the last committed ledger, or return an empty DataFrame if there is none."""
        version = self._commit["ledger"]
        return self._read(
            [f"{self.path}/ledger/version={version}"] if version else [], schema
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in `df`."""
        return [
            name
            for (name,) in df.select(self.partition.cast("string")).distinct().collect()
        ]

    def commit(
        self,
        df: DataFrame,
        replacing: Iterable[str],
        ledger: DataFrame | None = None,
        regroup: bool = True,
        **properties: Any,
    ) -> None:
        """Overwrite the partitions in `replacing` with `df`, which may also add new partitions.

        Disable `regroup` to avoid a shuffle when each task already holds rows for only a few partitions.
        """
        retained = self._layers(self._layers().keys() - set(replacing))
        written = self._write(self._regrouped(df) if regroup else df, ledger)
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"rows fall in partitions that are not being replaced: {conflicts}"
            )
        self._publish(retained | written, ledger, properties)

    def append(
        self,
        df: DataFrame,
        ledger: DataFrame | None = None,
        sort: bool = False,
        is_merged: bool = False,
        **properties: Any,
    ) -> None:
        """Merge `df` into the table by writing a new layer, sorted by the merge keys if `sort` is set.

        A run of recent layers is compacted into the new layer once its oldest is no larger than the rest
        combined. A row is thus rewritten only when its layer doubles, keeping the layer count logarithmic.

        Set `is_merged` if the merge rule would leave `df` unchanged. Unless compaction is due, the rows
        are then written without a shuffle, and `sort` only sorts within each file.
        """
        snapshot = self._layers()
        stable_counts = {
            name: _count_stable_layers([size for _, size in layers])
            for name, layers in snapshot.items()
        }
        to_compact = {
            name: layers[stable_counts[name] :] for name, layers in snapshot.items()
        }
        if is_merged and not any(to_compact.values()):
            with default_settings(df.sparkSession, SMALL_PAGE_OPTIONS):
                written = self._write(
                    df.sortWithinPartitions(*self.merge.keys) if sort else df, ledger
                )
        else:
            merged_df = self.merge.of(self._read_layers(to_compact).unionByName(df))
            written = self._write(
                (
                    merged_df.orderBy(*self.merge.keys)
                    if sort
                    else self._regrouped(merged_df)
                ),
                ledger,
            )
        retained = {
            name: layers[: stable_counts[name]] for name, layers in snapshot.items()
        }
        new_snapshot = {
            name: [*retained.get(name, []), *written.get(name, [])]
            for name in retained | written
        }
        self._publish(
            {name: layers for name, layers in new_snapshot.items() if layers},
            ledger,
            properties,
        )

    def _layers(self, partitions: Iterable[str] | None = None) -> dict[str, list]:
        layers = self._commit["partitions"]
        return (
            layers
            if partitions is None
            else {name: layers[name] for name in partitions if name in layers}
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions are written as one file and large ones are split across tasks."""
        return (
            df.select(*self.schema.names, self.partition.alias("part"))
            .hint("rebalance", "part")
            .drop("part")
        )

    def _write(self, df: DataFrame, ledger: DataFrame | None) -> dict[str, list]:
        """Write the next version and return the new layer for each non-empty partition."""
        version = self.version + 1
        if paths.exists(self.spark, _get_commit_path(self.path, version)):
            raise FileExistsError(
                f"another writer has changed the table under {self.path}"
            )
        version_path = f"{self.path}/rows/version={version}"
        output_df = df.select(*self.schema.names, self.partition.alias("part"))
        writers = [partial(replace_table, output_df, version_path, ["part"])]
        if ledger is not None:
            writers.append(
                partial(replace_table, ledger, f"{self.path}/ledger/version={version}")
            )
        run_concurrently(self.spark, *writers)
        # Sizes are only used to select layers for compaction.
        return {
            name: [
                [
                    version,
                    (
                        paths.size(self.spark, f"{version_path}/part={name}")
                        if self.merge
                        else 0
                    ),
                ]
            ]
            for name in paths.list_child_names(self.spark, version_path, "part=")
        }

    def _publish(
        self, layers: Layers, ledger: DataFrame | None, properties: dict[str, Any]
    ) -> None:
        version = self.version + 1
        commit = {
            "version": version,
            "schema": self.schema.jsonValue(),
            "merge": self.merge and self.merge._asdict(),
            "partitions": layers,
            "ledger": self._commit["ledger"] if ledger is None else version,
            "properties": self.properties | properties,
        }
        paths.publish_text(
            self.spark, _get_commit_path(self.path, version), json.dumps(commit)
        )
        self._commit = commit

    def _read_layers(self, layers: Layers) -> DataFrame:
        return self._read(_get_layer_paths(self.path, layers), self.schema)

    def _read(self, folders: list[str], schema: StructType | str) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*sorted(folders))


def _count_stable_layers(sizes: list[int]) -> int:
    """Count the oldest layers to leave uncompacted: each exceeds all newer ones combined, or too few remain."""
    starts = range(len(sizes) - MIN_LAYERS_TO_COMPACT + 1)
    return next(
        (start for start in starts if sizes[start] <= sum(sizes[start + 1 :])),
        len(sizes),
    )


def _get_layer_paths(path: str, partition_layers: Layers) -> list[str]:
    return [
        f"{path}/rows/version={version}/part={name}"
        for name, layers in partition_layers.items()
        for version, _ in layers
    ]


def _get_commit_path(path: str, version: int) -> str:
    return f"{path}/commits/version={version}"


def read_latest_commit(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest commit of the table at `path`. Its `version` is 0 if the table does not exist.

    Versions are consecutive, so an exponential then binary search finds the latest without listing them all.
    """
    version, upper = 0, 1
    while paths.exists(spark, _get_commit_path(path, upper)):
        version, upper = upper, 2 * upper
    while upper - version > 1:
        middle = (version + upper) // 2
        version, upper = (
            (middle, upper)
            if paths.exists(spark, _get_commit_path(path, middle))
            else (version, middle)
        )
    if not version:
        return {"version": 0, "partitions": {}, "ledger": None, "properties": {}}
    return json.loads(paths.read_text(spark, _get_commit_path(path, version)))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table using the schema and merge rule recorded in its latest commit."""
    commit = read_latest_commit(spark, path)
    if not commit["version"]:
        raise FileNotFoundError(f"there is no stored table under {path}")
    merge = commit["merge"] and MergeSpec(**commit["merge"])
    return StoredTable(
        spark, path, StructType.fromJson(commit["schema"]), merge=merge
    ).read()


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that the table at `path` no longer references, for a retention job to delete."""
    commit = read_latest_commit(spark, path)

    def list_version_paths(subdir: str) -> list[str]:
        versions = sorted(
            map(int, paths.list_child_names(spark, f"{path}/{subdir}", "version="))
        )
        return [
            f"{path}/{subdir}/version={version}"
            for version in versions
            if version <= commit["version"]
        ]

    layer_paths = [
        f"{folder}/part={name}"
        for folder in list_version_paths("rows")
        for name in paths.list_child_names(spark, folder, "part=")
    ]
    active_paths = {
        *_get_layer_paths(path, commit["partitions"]),
        f"{path}/ledger/version={commit['ledger']}",
    }
    return [
        folder
        for folder in layer_paths + list_version_paths("ledger")
        if folder not in active_paths
    ]

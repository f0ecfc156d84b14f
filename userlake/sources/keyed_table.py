"""A Parquet table with one row per key and upsert support."""

import json
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from userlake.operators.records import latest_per_key
from userlake.session import cached, empty_frame, fits_broadcast
from userlake.sources import filesystem
from userlake.sources.lake import Lake, partition_overwrite_writer

BUCKET_BYTES_SETTING = "spark.userlake.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20

# Compact when pending rows reach this fraction of the bucketed rows, or fill this many directories.
_COMPACTION_RATIO = 0.1
_MAX_PENDING_FOLDERS = 1000


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: the version (number of committed upserts) and the active data directories."""

    version: int = 0
    side: int = 1
    n_buckets: int = 1
    filled_buckets: Sequence[int] = ()
    bucket_rows: int = 0
    bytes_per_row: float = 100
    waiting_folders: int = 0
    waiting_rows: int = 0

    def has_room_for(self, n_rows: int) -> bool:
        """Check whether ``n_rows`` more pending rows can be added without triggering compaction."""
        below_threshold = (
            self.waiting_rows + n_rows < _COMPACTION_RATIO * self.bucket_rows
        )
        return below_threshold and self.waiting_folders < _MAX_PENDING_FOLDERS

    def bytes_with(self, n_rows: int) -> float:
        """Estimate the table size in bytes after adding ``n_rows`` rows."""
        return (self.bucket_rows + self.waiting_rows + n_rows) * self.bytes_per_row


class KeyedTable:
    """A merge-on-read table, hash-bucketed by ``key``, with pending upserts stored separately.

    For duplicate keys, the row with the greatest ``order`` values is kept; ties go to the latest write.

    An upsert writes only its own rows. Compaction rewrites the buckets when pending rows reach 10% of the bucketed
    rows, so the amortized cost per row stays constant as the table grows. Each compaction recomputes the bucket
    count, targeting ``spark.userlake.bucketBytes`` per bucket.

    The table holds the only copy of previously upserted data, so active directories are never overwritten: a small
    manifest file commits new ones, and until then readers see the previous snapshot. Only one writer may run
    at a time, and a reader must finish before the second subsequent upsert.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        key: str,
        schema: StructType,
        order: Sequence[str] = (),
    ):
        self.spark = lake.spark
        self.location = f"{lake.root}/keyed/{name}"
        self.key = key
        self.schema = schema
        self.order = order

    def version(self) -> int:
        """Return the number of committed non-empty upserts."""
        return self._pointer().version

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        manifest = self._pointer()
        return self._read(manifest, manifest.filled_buckets)

    def rows_for(
        self, keys: DataFrame, buckets: Collection[int] = (), exact: bool = True
    ) -> DataFrame:
        """Return stored rows matching ``keys``. Only their ``buckets`` are scanned; pass these if known.

        With ``exact=False``, skip the semi join and return all rows in those buckets plus all pending rows.
        """
        manifest = self._pointer()
        buckets_to_scan = set(manifest.filled_buckets)
        if len(buckets_to_scan) > 1:
            buckets_to_scan &= set(buckets or self._rows_per_bucket(manifest, keys))
        df = self._read(manifest, buckets_to_scan)
        return (
            df.join(keys, self.key, "left_semi").select(self.schema.names)
            if exact
            else df
        )

    def upsert(self, changes: DataFrame, expected_bytes: int | None = None) -> None:
        """Upsert ``changes``, which must have at most one row per key.

        Given a size estimate in ``expected_bytes``, the initial load skips caching and counting the rows.
        An estimate above one bucket per shuffle partition is considered unreliable and ignored.
        """
        manifest = self._pointer()
        df = changes.select(self.schema.names)
        max_bytes = self._bucket_bytes() * int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        if not manifest.version and expected_bytes and expected_bytes <= max_bytes:
            self._rewrite_buckets(manifest, df, expected_bytes)
            return
        with cached(df):
            if not (n_rows := df.count()):
                return
            batch = df.withColumn("upsert_no", F.lit(manifest.waiting_folders))
            if manifest.has_room_for(n_rows):
                partition_overwrite_writer(
                    batch.hint("rebalance"), "upsert_no"
                ).parquet(f"{self.location}/waiting")
                n_pending = manifest.waiting_rows + n_rows
                self._commit(
                    replace(
                        manifest,
                        waiting_folders=manifest.waiting_folders + 1,
                        waiting_rows=n_pending,
                    )
                )
                return
            if manifest.bucket_rows:
                existing = self._buckets(manifest, manifest.filled_buckets)
                df = self._apply(self._waiting(manifest).union(batch), existing)
            self._rewrite_buckets(manifest, df, manifest.bytes_with(n_rows))

    def merge(
        self,
        changes: DataFrame,
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        keeps_others: bool = False,
    ) -> None:
        """Upsert ``resolve(existing, changes)``, where ``existing`` has only the rows matching keys in ``changes``.

        Set ``keeps_others`` only if ``resolve`` returns unmatched existing rows unchanged. A merge that must read
        and rewrite all buckets then passes it the whole table, scanning the table once instead of twice.
        """
        manifest = self._pointer()
        with cached(changes):
            # When ``order`` is set, each resolved row must still be compared with the existing row.
            counts = (
                self._rows_per_bucket(manifest, changes)
                if keeps_others and not self.order
                else {}
            )
            n_rows = sum(counts.values())
            touches_all_buckets = manifest.filled_buckets and counts.keys() >= set(
                manifest.filled_buckets
            )
            if touches_all_buckets and not manifest.has_room_for(n_rows):
                existing = self.rows_for(changes, counts.keys(), exact=False)
                merged = resolve(existing, changes.filter(F.col(self.key).isNotNull()))
                self._rewrite_buckets(
                    manifest,
                    merged.select(self.schema.names),
                    manifest.bytes_with(n_rows),
                )
            else:
                self.upsert(resolve(self.rows_for(changes, counts.keys()), changes))

    def _rewrite_buckets(
        self, manifest: _Manifest, df: DataFrame, n_bytes: float
    ) -> None:
        """Write ``df``, the full table of roughly ``n_bytes``, to the inactive ``side`` partition and commit it."""
        n_buckets = math.ceil(n_bytes / self._bucket_bytes())
        side, metrics = 1 - manifest.side, Observation()
        # The rebalance hint lets multiple tasks write the same bucket.
        bucketed = df.select("*", self._bucket(n_buckets)).hint(
            "rebalance", "bucket" if n_buckets > 1 else self.key
        )
        observed = bucketed.observe(
            metrics,
            F.collect_set("bucket").alias("buckets"),
            F.count("*").alias("n_rows"),
        )
        partition_overwrite_writer(
            observed.withColumn("side", F.lit(side)), "side", "bucket"
        ).parquet(self.location)
        if not metrics.get["n_rows"]:
            return

        updated = _Manifest(
            manifest.version,
            side,
            n_buckets,
            sorted(metrics.get["buckets"]),
            metrics.get["n_rows"],
        )
        sample_bytes = filesystem.get_size_bytes(
            self.spark, self._bucket_folder(updated, updated.filled_buckets[0])
        )
        self._commit(
            replace(
                updated,
                bytes_per_row=sample_bytes
                * len(updated.filled_buckets)
                / updated.bucket_rows,
            )
        )

    def _commit(self, manifest: _Manifest) -> None:
        """Commit ``manifest`` as the next version, making its directories visible to readers."""
        updated = replace(manifest, version=manifest.version + 1)
        filesystem.write_text(
            self.spark, self._pointer_file(updated.version), json.dumps(asdict(updated))
        )

    def _read(self, manifest: _Manifest, buckets: Iterable[int]) -> DataFrame:
        existing = self._buckets(manifest, buckets)
        return (
            self._apply(self._waiting(manifest), existing)
            if manifest.waiting_folders
            else existing
        )

    def _apply(self, upserts: DataFrame, existing: DataFrame) -> DataFrame:
        """Merge ``upserts`` into ``existing``. Existing rows with no matching upsert bypass the aggregation."""
        candidates = upserts
        if self.order:
            # The two joins below avoid shuffling the existing rows only if the keys can be broadcast.
            if not fits_broadcast(upserts.select(self.key)):
                return self._apply_in_one_join(upserts, existing)
            matched = existing.join(upserts, self.key, "left_semi")
            candidates = upserts.unionByName(matched.withColumn("upsert_no", F.lit(-1)))
        latest = latest_per_key(candidates, self.key, [*self.order, "upsert_no"]).drop(
            "upsert_no"
        )
        return (
            existing.join(upserts, self.key, "left_anti")
            .unionByName(latest)
            .select(self.schema.names)
        )

    def _apply_in_one_join(self, upserts: DataFrame, existing: DataFrame) -> DataFrame:
        old = existing
        new = latest_per_key(upserts, self.key, [*self.order, "upsert_no"])
        old_sort_key, new_sort_key = (
            F.struct(*(df[name] for name in self.order)) for df in (old, new)
        )
        keep_old = new[self.key].isNull() | (old_sort_key > new_sort_key)
        joined = old.join(new, old[self.key] == new[self.key], "full")
        return joined.select(
            *(
                F.when(keep_old, old[name]).otherwise(new[name]).alias(name)
                for name in self.schema.names
            )
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets)).alias("bucket")

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))

    def _rows_per_bucket(self, manifest: _Manifest, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._bucket(manifest.n_buckets)).count().collect())

    def _bucket_folder(self, manifest: _Manifest, bucket: int) -> str:
        return f"{self.location}/side={manifest.side}/bucket={bucket}"

    def _buckets(self, manifest: _Manifest, buckets: Iterable[int]) -> DataFrame:
        paths = [self._bucket_folder(manifest, bucket) for bucket in buckets]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _waiting(self, manifest: _Manifest) -> DataFrame:
        schema = StructType(list(self.schema)).add("upsert_no", IntegerType())
        root = f"{self.location}/waiting"
        paths = [
            f"{root}/upsert_no={upsert_no}"
            for upsert_no in range(manifest.waiting_folders)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def _pointer_file(self, version: int) -> str:
        # Alternate between two files so that an interrupted write leaves the previous manifest in effect.
        return f"{self.location}/_pointer_{version % 2}.json"

    def _pointer(self) -> _Manifest:
        manifests = [_Manifest()]
        for path in map(self._pointer_file, (0, 1)):
            if filesystem.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    manifests.append(
                        _Manifest(**json.loads(filesystem.read_text(self.spark, path)))
                    )
        return max(manifests, key=lambda manifest: manifest.version)

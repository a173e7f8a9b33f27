"""A Parquet table with one row per key and upsert support."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrisk.operators.ordering import Order, first_per_key
from stayrisk.sources.folders import Folder
from stayrisk.sources.versions import iter_complete_versions, new_version


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps, for each key, the upserted row that sorts first by ``order``.

    Precedence depends only on row values, so batches can be replayed or arrive out of order. Each upsert writes
    only its own rows as a new version, and reads merge them with the latest snapshot. Changes are compacted into
    a new snapshot after ``max_pending`` upserts. Concurrent writers are not supported.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    order: Order
    max_pending: int = 32
    max_broadcast_keys: int = 2_000_000

    def _parts(self) -> list[str]:
        """Return the paths of the pending change sets, newest first, followed by the latest snapshot if any."""
        paths = []
        for version in iter_complete_versions(self.folder):
            if version.has("snapshot"):
                return [*paths, (version / "snapshot").path]
            paths.append((version / "changes").path)
        return paths

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Return the current state of the table. Later upserts do not affect the result.

        With at most ``max_broadcast_keys`` pending changes, only rows with a changed key are shuffled.
        """
        paths = self._parts()
        reader = self.folder.spark.read.schema(self.schema)
        if len(paths) <= 1:
            return reader.parquet(*paths)
        pending_df = reader.parquet(*paths[:-1])
        base_df = reader.parquet(paths[-1])
        if pending_df.count() > self.max_broadcast_keys:
            return first_per_key(base_df.union(pending_df), self.key, self.order)
        changed_keys_df = F.broadcast(
            pending_df.select(F.struct(*self.key).alias("_changed"))
        )
        join_condition = F.struct(*self.key) == F.col("_changed")
        candidates_df = base_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).union(pending_df)
        return base_df.join(changed_keys_df, join_condition, "left_anti").union(
            first_per_key(candidates_df, self.key, self.order)
        )

    def upsert(self, df: DataFrame) -> None:
        changes_df = first_per_key(
            df.select(*StructType.fromDDL(self.schema).names), self.key, self.order
        )
        with new_version(self.folder) as version:
            version.write_table("changes", changes_df)
        if len(self._parts()) > self.max_pending:
            with new_version(self.folder) as version:
                version.write_table("snapshot", self.read())

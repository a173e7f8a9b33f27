"""Directory access and read/write helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import io
import json
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType


@dataclass(frozen=True)
class Folder:
    """A folder addressed by path or URI. Writes fail if the target already exists."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """Like :attr:`uri`, but unescaped to match Spark's file listings."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        file_system, path = (self / name)._locate()
        return file_system.exists(path)

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the files or folders matching the glob ``name``, or 0 if none match."""
        file_system, path = (self / name)._locate()
        matches = file_system.globStatus(path) or []
        return sum(
            file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def make_temporary(self, name: str) -> Folder:
        """Create a new subfolder that is removed when the application exits."""
        if self.has(name):
            raise FileExistsError((self / name).path)
        file_system, path = (self / name)._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return self / name

    def copy_to(self, target: Folder) -> None:
        """Recursively copy the folder to ``target``, which may be on another file system."""
        (source_fs, source_path), (target_fs, target_path) = (
            self._locate(),
            target._locate(),
        )
        if target_fs.exists(target_path):
            raise FileExistsError(target.path)
        file_util = self.spark._jvm.org.apache.hadoop.fs.FileUtil
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        if not file_util.copy(
            source_fs, source_path, target_fs, target_path, False, hadoop_conf
        ):
            raise OSError(f"could not copy {self.path} to {target.path}")

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        df.write.parquet((self / name).path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet((self / name).path)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self / name).path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV with a header, serializing nested columns as JSON."""
        json_columns = {
            f.name: F.to_json(f.name)
            for f in df.schema
            if not isinstance(f.dataType, AtomicType)
        }
        df.withColumns(json_columns).write.csv(
            (self / f"{name}.csv").path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def read_csv(
        self, name: str, max_rows: int = 10_000
    ) -> list[dict[str, str | None]]:
        """Collect the rows of a CSV report as dicts of strings."""
        report_df = self.spark.read.csv(
            (self / f"{name}.csv").path, header=True, escape='"', multiLine=True
        )
        rows = report_df.take(max_rows + 1)
        if len(rows) > max_rows:
            raise ValueError(f"{name} has more than {max_rows} rows")
        return [row.asDict() for row in rows]

    def write_json(self, name: str, document: Any) -> None:
        self._write_bytes(f"{name}.json", json.dumps(document, indent=2).encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self._read_bytes(f"{name}.json"))

    def write_arrays(self, name: str, **arrays: np.ndarray) -> None:
        """Write a model's parameters as one ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        self._write_bytes(f"{name}.npz", buffer.getvalue())

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(self._read_bytes(f"{name}.npz"))))

    def _write_bytes(self, name: str, content: bytes) -> None:
        file_system, path = (self / name)._locate()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content)

    def _read_bytes(self, name: str) -> bytes:
        file_system, path = (self / name)._locate()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes()

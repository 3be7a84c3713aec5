"""Streaming sources of raw changes: all columns as strings, with ``action`` and ``file_name``."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallydesk.schema import TEXT, Table, to_string_ddl
from tallydesk.sources.csv_files import read_named_csvs
from tallydesk.sources.files import Files, join, literal_path
from tallydesk.sources.formats import read_parquet_or_empty
from tallydesk.sources.workspace import short_lived_results
from tallydesk.streaming.job import StreamJob

# Cap the batch size when processing a backlog, to limit reprocessing after a failure.
_BATCH_LIMIT = {"maxBytesPerTrigger": 256 << 30}
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_text_stream(
    spark: SparkSession, folder: str, columns: Iterable[str]
) -> DataFrame:
    """Stream the given string columns from the Parquet files under ``folder``."""
    reader = spark.readStream.schema(to_string_ddl(columns)).options(**_BATCH_LIMIT)
    return reader.parquet(literal_path(folder), recursiveFileLookup=True)


def read_change_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream a table's change log from the Parquet files under ``folder``."""
    return read_text_stream(spark, folder, table.log_columns)


class CsvChangeLoader(StreamJob):
    """Loads incoming CSV change files from a data directory into a Parquet log for downstream jobs.

    Spark's streaming CSV source maps columns by position and reads each file in one task. This job
    streams only the paths and passes them to the batch reader, which uses each file's own header
    and splits large files across tasks. As in batch mode, files missing the key or ``action``
    column are rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        super().__init__(spark, folder)
        self.table = table
        self._landed = join(folder, "landed")

    def arriving_files(self, data_dir: str) -> DataFrame:
        """Return the stream of CSV file paths that this job consumes."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        pattern = join(literal_path(data_dir), "delta", f"{self.table.name}_*.csv")
        return reader.options(**_BATCH_LIMIT).load(pattern).select("path")

    def changes(self) -> DataFrame:
        """Return the loaded changes as a stream."""
        Files(self.spark, self.folder).make_folder(self._landed)
        return read_change_stream(self.spark, self._landed, self.table)

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        return {"land": changes.writeStream.foreachBatch(self._land)}

    def read(self) -> DataFrame:
        columns = dict.fromkeys(self.table.log_columns, TEXT)
        return read_parquet_or_empty(self.spark, self._landed, columns)

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a batch once, then move its part files into the log, so retries are idempotent."""
        files = Files(self.spark, self.folder)
        staging_dir = join(self.folder, "drafts", str(batch_id))
        paths = [path for (path,) in batch.collect()]
        if not paths:
            return
        if not files.exists(marker_path := join(staging_dir, "_complete")):
            attempt_id = uuid.uuid4().hex
            with short_lived_results():
                required_columns = [self.table.key, "action"]
                df = read_named_csvs(
                    self.spark, paths, required_columns, named_within="delta"
                )
                df.write.parquet(join(staging_dir, attempt_id))
            files.write_text(marker_path, attempt_id)
        for part_file in files.entries(join(staging_dir, files.read_text(marker_path))):
            files.move(part_file.path, join(self._landed, part_file.name))

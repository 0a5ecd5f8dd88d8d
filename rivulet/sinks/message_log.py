"""A message log in a shared folder whose writers publish all their messages at once or none.

Tasks stage files of their own; the commit of the whole write makes them visible
with one small file that lists them.  Each write has a ``publication`` name: a
write that was already published under it adds nothing, so a job can be repeated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from rivulet.schemas import BROKER_SCHEMA


@dataclass
class StagedFile(WriterCommitMessage):
    """The file of one successful task, or None if it had no rows."""

    name: str | None


class MessageLogWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, publication: str):
        self.folder, self.publication = folder.rstrip("/"), publication

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        files, root = FileSystem.from_uri(self.folder)
        name, out = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if out is None:
                files.create_dir(f"{root}/messages", recursive=True)
                out = pq.ParquetWriter(f"{root}/messages/{name}", batch.schema, filesystem=files)
            out.write_batch(batch)
        if out is None:
            return StagedFile(None)
        out.close()
        return StagedFile(name)

    def commit(self, messages: list[StagedFile | None]) -> None:
        files, root = FileSystem.from_uri(self.folder)
        if self.publication in _published(files, root):
            return self.abort(messages)
        files.create_dir(f"{root}/published", recursive=True)
        files.create_dir(f"{root}/staged", recursive=True)
        staged = f"{root}/staged/{uuid.uuid4().hex}.json"
        with files.open_output_stream(staged) as out:
            out.write(json.dumps([m.name for m in messages if m and m.name]).encode())
        files.move(staged, f"{root}/published/{self.publication}.json")

    def abort(self, messages: list[StagedFile | None]) -> None:
        """Deletes what the successful tasks of this write staged."""
        files, root = FileSystem.from_uri(self.folder)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{root}/messages/{message.name}")


class MessageLog(DataSource):
    """``df.write.format("message_log").option("publication", name).mode("append").save(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def writer(self, schema, overwrite: bool) -> MessageLogWriter:
        if overwrite:
            raise ValueError("a message log only grows; use mode('append')")
        return MessageLogWriter(self.options["path"], self.options["publication"])


def _published(files: FileSystem, root: str) -> dict[str, str]:
    """The list file of each publication, by name."""
    found = files.get_file_info(FileSelector(f"{root}/published", allow_not_found=True))
    return {info.base_name.removesuffix(".json"): info.path for info in found}


def publish(messages: DataFrame, folder: str, publication: str) -> None:
    """Appends ``messages`` (broker columns) to the log unless ``publication`` is in it already."""
    messages.sparkSession.dataSource.register(MessageLog)
    messages.select(*BROKER_SCHEMA.names).write.format("message_log").option("publication", publication).mode("append").save(folder)


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All published messages; files of unfinished or failed writes are not read."""
    files, root = FileSystem.from_uri(folder.rstrip("/"))
    names = [name for path in _published(files, root).values() for name in json.loads(files.open_input_stream(path).read())]
    if not names:
        return spark.createDataFrame([], BROKER_SCHEMA)
    return spark.read.schema(BROKER_SCHEMA).parquet(*[f"{folder.rstrip('/')}/messages/{name}" for name in names])

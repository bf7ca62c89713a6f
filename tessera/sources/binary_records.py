"""Fixed-width little-endian binary records as a Spark data source.

A layout is a struct-module style string such as ``<qq`` (two signed 64-bit
integers, 16 bytes) or ``<ii``; records have no header or padding.  Reading
splits every file on record boundaries into partitions of
``records_per_partition`` records, so a large file is read by many tasks;
a file whose size is not a whole number of records is an error.  An
optional ``limit`` reads only the first records in file-name order.

Writing produces one file per partition, named by partition index, so a
range-partitioned and sorted DataFrame is written in key order.  Each task
attempt writes a file of its own.  When all tasks are done, a manifest is
written that names the one file of each partition and its size.  Readers take
the files of the manifest only, so what failed or repeated attempts leave
behind does not count, and a folder without a manifest is refused.
"""

from __future__ import annotations

import json
import posixpath
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter,
                                    DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType,
                               StructField, StructType)

from tessera.session import filesystem, ship_package

MANIFEST = "_manifest.json"

# struct-module codes supported in a layout, with NumPy and Spark types.
_CODES = {
    "i": ("<i4", IntegerType()),
    "q": ("<i8", LongType()),
    "f": ("<f4", FloatType()),
    "d": ("<f8", DoubleType()),
}


def parse_layout(layout: str, names: list[str]):
    if not layout.startswith("<"):
        raise ValueError("only little-endian layouts ('<...') are supported")
    codes = list(layout[1:])
    if len(codes) != len(names):
        raise ValueError(f"layout {layout!r} has {len(codes)} fields, got {len(names)} names")
    dtype = np.dtype([(nm, _CODES[c][0]) for nm, c in zip(names, codes)])
    schema = StructType([StructField(nm, _CODES[c][1], False)
                         for nm, c in zip(names, codes)])
    return dtype, schema


def write_manifest(uri: str, files: list[tuple[str, int]]) -> None:
    """Declare a folder of record files complete: ``files`` are its names and
    sizes in bytes, in reading order."""
    fs, root = filesystem(uri)
    path = posixpath.join(root, MANIFEST)
    if fs.get_file_info(path).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{uri} already holds records")
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(json.dumps({"files": files}).encode())


def list_record_files(uri: str):
    """``[(path, size)]`` of a single file, or of the files that a folder's
    manifest names."""
    fs, root = filesystem(uri)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return fs, [(root, info.size)]
    path = posixpath.join(root, MANIFEST)
    if fs.get_file_info(path).type != pafs.FileType.File:
        raise FileNotFoundError(f"{uri} has no manifest, so its records are incomplete")
    with fs.open_input_stream(path) as f:
        files = json.loads(f.read())["files"]
    return fs, [(posixpath.join(root, name), size) for name, size in files]


class _Slice(InputPartition):
    def __init__(self, path: str, first: int, count: int):
        super().__init__((path, first, count))
        self.path, self.first, self.count = path, first, count


class _Reader(DataSourceReader):
    def __init__(self, options, dtype):
        self.uri = options["path"]
        self.dtype = dtype
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.chunk = int(options.get("records_per_partition", 4 * 1024 * 1024))
        self.batch = int(options.get("records_per_batch", 1024 * 1024))

    def partitions(self):
        _, files = list_record_files(self.uri)
        width = self.dtype.itemsize
        remaining = self.limit
        out = []
        for path, size in files:
            if size % width:
                raise ValueError(
                    f"{path}: {size} bytes is not a whole number of {width}-byte records")
            records = size // width
            if remaining is not None:
                records = min(records, remaining)
                remaining -= records
            for first in range(0, records, self.chunk):
                out.append(_Slice(path, first, min(self.chunk, records - first)))
            if remaining == 0:
                break
        return out or [_Slice("", 0, 0)]

    def read(self, partition):
        if partition.count == 0:
            return
        fs, _ = filesystem(self.uri)
        width = self.dtype.itemsize
        with fs.open_input_file(partition.path) as f:
            done = 0
            while done < partition.count:
                take = min(self.batch, partition.count - done)
                start = (partition.first + done) * width
                buf = f.read_at(take * width, start)
                if len(buf) != take * width:
                    raise ValueError(f"{partition.path}: short read at byte {start}")
                recs = np.frombuffer(buf, dtype=self.dtype)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(recs[name]) for name in self.dtype.names],
                    names=list(self.dtype.names))
                done += take


class _Written(WriterCommitMessage):
    def __init__(self, partition: int, name: str, size: int):
        self.partition, self.name, self.size = partition, name, size


class _Writer(DataSourceArrowWriter):
    def __init__(self, options, dtype):
        self.uri = options["path"]
        self.dtype = dtype

    def write(self, iterator):
        from pyspark import TaskContext
        partition = TaskContext.get().partitionId()
        fs, root = filesystem(self.uri)
        fs.create_dir(root, recursive=True)
        name = f"part-{partition:08d}-{uuid.uuid4().hex}.bin"
        size = 0
        with fs.open_output_stream(posixpath.join(root, name)) as out:
            for batch in iterator:
                recs = np.empty(batch.num_rows, dtype=self.dtype)
                for field in self.dtype.names:
                    col = batch.column(batch.schema.get_field_index(field))
                    if col.null_count:
                        raise ValueError(f"column {field} holds NULL; records cannot")
                    recs[field] = col.to_numpy(zero_copy_only=False)
                data = recs.tobytes()
                out.write(data)
                size += len(data)
        return _Written(partition, name, size)

    def commit(self, messages):
        done = sorted((m for m in messages if m is not None), key=lambda m: m.partition)
        write_manifest(self.uri, [(m.name, m.size) for m in done])

    def abort(self, messages):
        fs, root = filesystem(self.uri)
        for m in messages:
            if m is not None:
                fs.delete_file(posixpath.join(root, m.name))


class FixedRecords(DataSource):
    """``spark.read.format("fixedrecords").option("layout", "<qq")
    .option("names", "src,dst").load(path)``; writing takes the same
    options."""

    @classmethod
    def name(cls):
        return "fixedrecords"

    def _layout(self):
        names = [n.strip() for n in self.options["names"].split(",")]
        return parse_layout(self.options["layout"], names)

    def schema(self):
        return self._layout()[1]

    def reader(self, schema):
        return _Reader(self.options, self._layout()[0])

    def writer(self, schema, overwrite):
        return _Writer(self.options, self._layout()[0])


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(FixedRecords)


def write_records(df: DataFrame, path: str, layout: str) -> int:
    """Write ``df``'s columns as fixed-width records into a new folder, one
    file per partition; returns the number of bytes written."""
    spark = df.sparkSession
    _register(spark)
    fs, root = filesystem(path)
    if fs.get_file_info(root).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{path} already exists")
    names = df.columns
    df.write.format("fixedrecords").mode("append").option("layout", layout).option(
        "names", ",".join(names)).save(path)
    _, files = list_record_files(path)
    return sum(size for _, size in files)


def read_records(spark: SparkSession, path: str, layout: str, names: list[str],
                 limit: int | None = None,
                 records_per_partition: int | None = None) -> DataFrame:
    """Read fixed-width records; with ``limit`` only the first ones."""
    _register(spark)
    # Giving the schema spares Spark a Python planning call to derive it.
    reader = spark.read.format("fixedrecords").schema(parse_layout(layout, names)[1]).option(
        "layout", layout).option("names", ",".join(names))
    if limit is not None:
        reader = reader.option("limit", str(limit))
    if records_per_partition is not None:
        reader = reader.option("records_per_partition", str(records_per_partition))
    return reader.load(path)

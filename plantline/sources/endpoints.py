"""Pulling ERP tables from HTTP (or file) endpoints with a Python data source.

Each endpoint serves one table as a single JSON array. The data source makes one input
partition per URL, so the fetches run in parallel on executors, each URL fetched exactly once.
An array is parsed while it arrives and passed on in Arrow batches, so a fetch needs the memory of a few
records, however large the table is. Records keep their array position, which becomes ``src_ord`` for tables whose order matters.
"""

from __future__ import annotations

import codecs
import itertools
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

from plantline.schemas import TABLES
from plantline.sources.files import type_text_table

FORMAT = "plantline_endpoint"
#: Bytes read at a time.
CHUNK = 1 << 20

_SPACE = re.compile(r"[ \t\r\n]*")


class EndpointFetchError(RuntimeError):
    """An endpoint could not be fetched or did not hold a JSON array of objects."""


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


def parse_array(chunks: Iterable[bytes]) -> Iterator[object]:
    """The elements of a JSON array of objects that arrives in pieces, one by one."""
    decode = json.JSONDecoder().raw_decode
    text = codecs.getincrementaldecoder("utf-8-sig")()
    rest, opened, closed, after, due = "", False, False, False, False
    for chunk in itertools.chain(chunks, [None]):
        rest += text.decode(chunk or b"", final=chunk is None)
        at = 0
        while True:
            at = _SPACE.match(rest, at).end()
            if at == len(rest):
                break
            mark = rest[at]
            if closed:
                raise ValueError("text after the array")
            if not opened:
                if mark != "[":
                    raise ValueError("not an array")
                opened, at = True, at + 1
            elif mark == "]" and not due:
                closed, at = True, at + 1
            elif after and mark == ",":
                after, due, at = False, True, at + 1
            elif after:
                raise ValueError("no comma between records")
            else:
                try:
                    record, at = decode(rest, at)
                except ValueError:
                    if chunk is None:
                        raise
                    break  # the record goes on in the next chunk
                after, due = True, False
                yield record
        rest = rest[at:]
    if not closed:
        raise ValueError("the array has no end")


def fetch_batches(url: str, schema: pa.Schema, timeout: float = 60.0, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Fetch one URL and yield its records as batches: URL, position, and the text of each named field."""
    import urllib.request

    fields = schema.names[2:]
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            records = enumerate(parse_array(iter(lambda: response.read(CHUNK), b"")))
            while part := list(itertools.islice(records, rows)):
                for at, record in part:
                    if not isinstance(record, dict):
                        raise EndpointFetchError(f"endpoint {url} record {at} is not a JSON object")
                columns = [[v if v is None or isinstance(v, str) else json.dumps(v) for v in (record.get(f) for _, record in part)]
                           for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip([[url] * len(part), [at for at, _ in part], *columns], schema.types, strict=True)], schema=schema)
    except EndpointFetchError:
        raise
    except Exception as exc:
        raise EndpointFetchError(f"cannot read endpoint {url}: {exc}") from exc


class _EndpointReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.urls = json.loads(options["urls"])
        self.columns = pa.schema([(f.name, pa.int64() if isinstance(f.dataType, LongType) else pa.string()) for f in schema.fields])

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition):
        yield from fetch_batches(partition.url, self.columns)


class EndpointDataSource(DataSource):
    """``spark.read.format("plantline_endpoint").schema(s).option("urls", json_list).load()``.

    The schema's first two fields are the URL and the record position; the rest are text fields
    looked up by name in each record.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return "_url string, _pos long"

    def reader(self, schema: StructType):
        return _EndpointReader(schema, self.options)


def _register(spark: SparkSession) -> None:
    # The reader runs in executor Python workers, which need not have this package installed:
    # ship this module's code with the data source instead of a reference to it.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(EndpointDataSource)


def read_endpoint_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Fetch one table from its URL and return it typed; ``src_ord`` is the array position when
    the records carry none."""
    return read_endpoint_tables(spark, {table: url})[table]


def read_endpoint_tables(spark: SparkSession, urls: dict[str, str], staging: str | None = None) -> dict[str, DataFrame]:
    """Fetch several tables, one URL each, in one parallel scan; returns typed frames by name.

    All URLs are read by a single scan with one partition per URL, so the fetches run at the same
    time on different executors, and each URL is fetched once: the text rows are landed in
    ``staging`` (a new folder under the shared work folder by default) and every table is typed
    from there. A fetch writes its rows as they come, one table to a file, without sorting them into folders.
    """
    from plantline.session import scratch_path

    _register(spark)
    names = list(urls)
    fields: list[str] = []
    for t in names:
        for f in TABLES[t].fields:
            if f.name not in fields:
                fields.append(f.name)
    schema = StructType([StructField("_url", StringType()), StructField("_pos", LongType())]
                        + [StructField(f, StringType()) for f in fields])
    raw = spark.read.format(FORMAT).schema(schema).option("urls", json.dumps([urls[t] for t in names])).load()
    staging = staging or scratch_path(spark, "endpoint-extracts")
    raw.write.mode("overwrite").parquet(staging)
    landed = spark.read.schema(schema).parquet(staging)
    out = {}
    for t in names:
        part = landed.filter(F.col("_url") == urls[t])
        own = TABLES[t].fields
        if "src_ord" in TABLES[t].names:
            order = F.coalesce(F.col("src_ord"), F.col("_pos").cast("string"))
        else:
            own, order = [*own, StructField("src_ord", LongType())], F.col("_pos").cast("string")
        cols = [order.alias("src_ord") if f.name == "src_ord" else F.col(f.name) for f in own]
        out[t] = type_text_table(part.select(*cols), t, StructType(own))
    return out

"""Small helpers around functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from vintagekit.session import fresh_dir


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that turning a batch of long
    texts into Python strings needs little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column as strings; null becomes the empty text."""
    return [t or "" for t in batch.column(name).to_pylist()]


def keep_rows(docs: DataFrame, judge: Callable[[pa.RecordBatch], Sequence[bool]]) -> DataFrame:
    """The rows for which ``judge`` says true, unchanged, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(judge(batch), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so that later
    steps and repeated tasks don't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

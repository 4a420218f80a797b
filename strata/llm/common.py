"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from strata.session import work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage at a table that every executor can reach, so a lost
    executor costs only the tasks after it, and a result used twice is
    computed once.
    """
    path = f"{work_dir(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, count: int) -> Column:
    """A fixed split of the rows: CRC-32 of the key's decimal text, modulo
    ``count``."""
    return F.crc32(F.col(key).cast("string")) % count


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def row_blocks(batches: Iterator[pa.RecordBatch], sizes: Callable[[pa.RecordBatch], pa.Array],
               most: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``sizes`` add up to about
    ``most`` (one row at least), so that memory does not follow the batch size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(sizes(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most)))
            yield batch.slice(start, stop - start)
            start = stop


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_chars: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows holding about ``block_chars`` characters, with their texts.
    NULL texts come as empty strings."""
    for block in row_blocks(batches, lambda batch: pc.utf8_length(batch.column(column)), block_chars):
        yield block, [t or "" for t in block.column(column).to_pylist()]


def per_text(function: Callable[[str], object], kind: pa.DataType) -> Callable[[str], Column]:
    """``function`` of a text as a column function with results of type
    ``kind``.  NULL is passed as the empty string.  Only the text column goes to
    Python; the rest of each row stays where it is."""
    @F.arrow_udf(from_arrow_type(kind))
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [pa.array([function(t) for t in block], kind) for _, block in text_blocks([batch])]
        return pa.concat_arrays([pa.array([], kind), *found])
    return run


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

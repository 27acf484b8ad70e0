"""Running a Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail.llm.expressions import packed


def with_text_results(
    docs: DataFrame, text: str, measure: Callable[[bytes | None], tuple], fields: str, carry: Sequence[str] | None = None
) -> DataFrame:
    """Apply ``measure`` to the UTF-8 bytes of every text (``None`` for NULL).

    Returns the columns named in ``carry`` (all by default) as the struct
    ``row``, and the results of ``measure`` as the columns that ``fields``
    declares.  Rows stay where they are: there is no shuffle, and a worker
    holds one batch at a time.
    """
    base = docs.select(packed(docs.select(*carry) if carry else docs), docs[text].cast("string").cast("binary").alias("text"))
    schema = StructType([base.schema["row"], *StructType.fromDDL(fields).fields])
    types = [f.type for f in to_arrow_schema(StructType.fromDDL(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [measure(t.as_py()) for t in batch.column(1)]
            columns = zip(*results) if results else [()] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return base.mapInArrow(run, schema)

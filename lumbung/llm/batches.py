"""Run a function over the texts of a table, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TextFunction = Callable[[list], dict]


def with_text_results(
    df: DataFrame,
    make: Callable[[], TextFunction],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """The columns ``keep`` of ``df`` and the columns ``fields`` computed from ``text``.

    ``make`` is called once per task and returns a function from a list of texts (None for
    null) to a dict of equally long lists or arrays, one per field. A kept column that has the
    name of a result is replaced by it. Texts travel to Python in Arrow batches; one batch is
    held at a time.
    """
    results = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in results.names]
    kept = df.select(*keep).schema
    schema = StructType([*kept.fields, *results.fields])
    source = text if text in keep else "__text"
    rows = df.select(*keep) if text in keep else df.select(*keep, df[text].alias(source))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            found = function(batch.column(source).to_pylist())
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.array(found[c]) for c in results.names]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *results.names])

    return rows.mapInArrow(run, schema)


class Memo(dict):
    """Results of a function by argument, for the distinct words of the texts a task reads.

    Emptied when it holds ``limit`` entries, so its memory is bounded whatever the vocabulary.
    """

    def __init__(self, function: Callable, limit: int = 500_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value

"""Helpers shared by the text operators: row selection and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows whose results a worker holds at once.
_STEP_ROWS = 1000
#: What this Python worker made from broadcast values, for as long as it has them.
_made: WeakKeyDictionary[Broadcast, dict[Callable, Any]] = WeakKeyDictionary()


def make_once(shared: Broadcast, make: Callable[[Any], Any] | None = None) -> Any:
    """A broadcast value, or what ``make`` gives for it, made once in a Python worker.

    Spark uses a worker again for later stages, where it drops the broadcasts
    that a task does not use.  What was made from them goes at the same time, also
    if the later stage makes nothing: the models of earlier stages would not fit
    beside an executor's heap.
    """
    if make is None:
        return shared.value
    made = _made.setdefault(shared, {})
    if make not in made:
        made[make] = make(shared.value)
    return made[make]


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``step`` to the rows of ``df``, some at a time; it returns the output columns by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _STEP_ROWS):
                yield pa.RecordBatch.from_pydict(step(batch.slice(start, _STEP_ROWS)), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def only_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` whose id is in ``ids``, every column kept; null is an id like any other.

    ``ids`` may be as long as ``docs``, so it is never broadcast.
    """
    wanted = ids.select(F.col(id_col).alias("_wanted")).hint("merge")
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["_wanted"]), "left_semi")


def text_or_empty(text: str | Column) -> Column:
    """A text column as strings, null as the empty text."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))


def number_lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column as arrays, without making a Python object of each number; null is an empty list."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    for start, end, known in zip(ends, ends[1:], column.is_valid()):
        yield values[start : end if known.as_py() else start]

"""Apply a Python model to a DataFrame's text column in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hustings.llm.documents import sanitised_text, with_struct_fields

# Intermediate arrays can use up to 100 times as much memory as the input text.
SLICE_BYTES = 1 << 20

TextModel = Callable[[pa.Array], list[pa.Array]]


def add_model_columns(
    docs: DataFrame, model: TextModel, schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns defined in ``schema_ddl``, computed by ``model`` from an array of texts.

    The model is broadcast, so its size must not depend on the corpus. Each Python worker
    deserialises it once, so any state it caches is reused by later tasks on that worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_PickleByValue(model))

    @arrow_udf(schema)
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, slice_bytes):
                outputs = zip(
                    broadcast_model.value(texts[batch_slice]), fields, strict=True
                )
                arrays = [array.cast(field.type) for array, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(docs, apply_model(sanitised_text()))


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return contiguous slices of whole texts, exceeding ``slice_bytes`` by at most the last text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)

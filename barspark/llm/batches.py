"""Apply NumPy functions to texts in size-bounded Arrow slices and return the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.inputs import CLEAN_TEXT_SQL, quoted
from barspark.llm.ragged import iter_bounded_slices

# Vectorized code needs about 50 bytes of working memory per byte of text.
SLICE_BYTES = 2 << 20

TextFunction = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def map_texts(
    docs: DataFrame,
    func: TextFunction,
    outputs: Mapping[str, str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to the texts and return ``keep_cols`` plus the ``outputs`` (column name to SQL type)."""
    input_df = select_text_and_passthrough(docs, keep_cols, outputs)
    result_df = input_df.mapInArrow(
        lambda batches: compute_slices(batches, func), result_schema(input_df, outputs)
    )
    return expand_passthrough_columns(result_df)


def map_documents(
    docs: DataFrame, func: TextFunction, outputs: Mapping[str, str]
) -> DataFrame:
    """Like ``map_texts``, but preserve each input row unchanged in the ``doc`` struct.

    Valid UTF-8 text is blanked in the struct and restored afterwards, as sending it twice would double the batch size.
    """
    stripped_doc = F.struct("*").withField(
        "text", F.expr("IF(is_valid_utf8(text), '', text)")
    )
    input_df = docs.select(stripped_doc.alias("doc"), "text")
    result_df = map_texts(
        input_df,
        lambda texts: {**func(texts), "text": texts},
        {**outputs, "text": "string"},
        ["doc"],
    )
    return result_df.select(
        result_df.doc.withField(
            "text", F.expr("IF(doc.text = '', text, doc.text)")
        ).alias("doc"),
        *outputs,
    )


def select_text_and_passthrough(
    docs: DataFrame, keep_cols: Sequence[str], outputs: Iterable[str]
) -> DataFrame:
    """Select the cleaned ``text`` and a ``carried`` struct of the ``keep_cols`` that no output replaces."""
    return docs.selectExpr(
        f"{passthrough_struct(keep_cols, outputs)} AS carried",
        f"{CLEAN_TEXT_SQL} AS text",
    )


def passthrough_struct(keep_cols: Sequence[str], outputs: Iterable[str]) -> str:
    return f"struct({', '.join(quoted(name) for name in keep_cols if name.lower() not in outputs)})"


def result_schema(df: DataFrame, outputs: Mapping[str, str]):
    return df.selectExpr(
        "carried",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in outputs.items()),
    ).schema


def expand_passthrough_columns(df: DataFrame) -> DataFrame:
    return df.select("carried.*", *df.columns[1:])


def compute_slices(
    batches: Iterable[pa.RecordBatch], func: TextFunction
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.record_batch({"carried": batch["carried"], **func(batch["text"])})


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]
        # Arrow's allocator would otherwise retain freed memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()

"""Helpers for numeric columns packed into one array of doubles per row.

Spark generates and compiles code for every column at every step, but treats an array as a single column. A table with
hundreds of columns that is joined or scanned repeatedly should therefore stay packed until the final output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.functions.sql import quoted


def unpack_element_sql(array_col: str, index: int, alias: str, data_type: str) -> str:
    """Return SQL that extracts one array element as a column. A null array yields null for every element."""
    return f"CAST(get({quoted(array_col)}, {index}) AS {data_type}) AS {quoted(alias)}"


def arrays_to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length arrays to a ``(width, len(arrays))`` matrix, with NaN for null elements and null arrays."""
    is_valid = arrays.is_valid().to_numpy(zero_copy_only=False)
    matrix = np.full((width, len(arrays)), np.nan)
    matrix[:, is_valid] = (
        pc.list_flatten(arrays)
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), width)
        .T
    )
    return matrix

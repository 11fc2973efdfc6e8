"""Batches of texts cut at white space, so that each different piece is looked at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ids, pieces``: text ``r`` has the pieces numbered ``ids[starts[r]:starts[r + 1]]``
    (none if null). White space is what Python's ``str.split()`` takes for it; a piece may be empty."""
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    encoded = split.values.dictionary_encode()
    return split.offsets.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary.to_numpy(False)


def rows_at(starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The text to which each of the ``places`` in ``ids`` belongs."""
    return np.searchsorted(starts, places, "right") - 1

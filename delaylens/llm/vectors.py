"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector column holds a vector with finite components that are not all zero."""
    return F.expr(f"""coalesce(
        forall(`{vector}`, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity'))
        and exists(`{vector}`, x -> x != 0), false)""")


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of a column of equally long arrays, in double precision."""
    return np.stack(column.to_numpy()).astype(np.float64)


def unpacked(packed: bytes, width: int) -> np.ndarray:
    """A matrix stored as its bytes."""
    return np.frombuffer(packed, np.float64).reshape(-1, width)

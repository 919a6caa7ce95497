"""Binning of numeric values by cut points."""

from collections.abc import Iterable

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotwise.functions.columns import ColumnOrName, as_column

_INPUT, _OUTPUT = "_to_bin", "_binned"


def with_bin(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    cuts: Iterable[float],
    cut_in_bin_below: bool,
) -> DataFrame:
    """Add the zero-based bin index of ``value``, found by binary search in the JVM.

    Duplicate and infinite cut points are ignored, and a null value gets a null bin.
    """
    cuts = np.array(list(cuts), dtype=float)
    cuts = cuts[np.isfinite(cuts)]
    if cut_in_bin_below:
        with np.errstate(over="ignore"):
            cuts = np.nextafter(cuts, np.inf)
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    splits = np.unique([-np.inf, *(cuts + 0.0), np.inf]).tolist()
    value = as_column(value).cast("double") + 0.0
    if len(splits) == 2:
        return df.withColumn(output_col, when(value.isNotNull(), 0))
    bucketizer = Bucketizer(
        splits=splits, inputCol=_INPUT, outputCol=_OUTPUT, handleInvalid="keep"
    )
    binned_df = bucketizer.transform(df.withColumn(_INPUT, value))
    return binned_df.withColumn(output_col, col(_OUTPUT).cast("int")).drop(
        _INPUT, _OUTPUT
    )

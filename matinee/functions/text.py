"""Text normalization expressions for string matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, trim


def normalize_text(text: Column) -> Column:
    """Trim spaces, convert to lowercase and apply Unicode NFC normalization."""

    # Spark has no built-in Unicode normalization. The UDF is nested so that it is serialized with the task.
    @pandas_udf("string")
    def lower_and_normalize(batch: pd.Series) -> pd.Series:
        return batch.str.lower().str.normalize("NFC")

    return lower_and_normalize(trim(text))

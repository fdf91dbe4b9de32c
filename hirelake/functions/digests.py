"""Row hashing, for comparing rows without shuffling long text columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's hash skips nulls, so a null mask is hashed as well."""
    null_mask = F.expr(
        f"array({', '.join(f'`{column}` IS NULL' for column in columns)})"
    )
    return F.xxhash64(F.lit(seed), null_mask, *columns)

"""DataFrame helpers shared by several operators."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return ``prefix`` with enough underscores appended to avoid a column name collision."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for length in count()
        if (name := prefix + "_" * length) not in existing_names
    )


def sample_training_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, taking the lowest hashes of ``doc_id``.

    The input is first filtered to about twice the sample size. Otherwise every partition would send
    ``max_rows`` rows to a single task.
    """
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(id_hash <= fraction * 2**63)
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )

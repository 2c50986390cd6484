"""Hash keys and row digests derived from other columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, xxhash64


def hash_key(*cols: Column) -> Column:
    """Return the hex MD5 of the columns concatenated with no separator; null if any is null."""
    return md5(concat(*[col.cast("string") for col in cols]))


def row_digest(col_names: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that fingerprint wide, flat rows for equality comparisons.

    Shuffling the digest costs 16 bytes per row. Across a trillion rows, the probability of any
    hash collision is about 1e-15.
    """
    # xxhash64 skips nulls, so add null indicators to capture which columns are null.
    hash_inputs = [*col_names, *[F.col(name).isNull() for name in col_names]]
    return [
        xxhash64(lit(salt), *hash_inputs).alias(f"_digest_{salt}") for salt in (1, 2)
    ]

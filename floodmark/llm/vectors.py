"""Column expressions over embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all components are finite and at least one is nonzero. The result is never null."""
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def binary_quantize(vector: Column) -> Column:
    """Return a binary code with a bit set for each positive component, or null for a zero or non-finite vector."""
    bits = F.array_join(
        F.transform(vector, lambda value: F.when(value > 0, "1").otherwise("0")), ""
    )
    octets = F.regexp_extract_all(bits, F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(is_finite_nonzero(vector), F.unhex(F.array_join(hex_bytes, "")))

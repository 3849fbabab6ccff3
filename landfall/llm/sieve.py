"""A table of fixed size that sifts hashes inside a scan, ahead of an exact join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEADING_BITS = 24


class Sieve:
    """Lets through every hash of a set and few others, whatever the set's size.

    Only leading bits are kept, so the table takes 2 MB however many hashes
    there are. The more there are, the more others pass too; an exact join must
    follow.
    """

    def __init__(self, leading: np.ndarray) -> None:
        table = np.zeros(1 << LEADING_BITS, dtype=bool)
        table[leading] = True
        self.table = np.packbits(table)

    @classmethod
    def of(cls, hashes: DataFrame) -> Sieve:
        """A sieve for the single long column of ``hashes``."""
        leading = F.shiftrightunsigned(hashes.columns[0], 64 - LEADING_BITS).cast("int")
        return cls(hashes.select(leading.alias("p")).distinct().toArrow()["p"].to_numpy())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        leading = (hashes >> np.uint64(64 - LEADING_BITS)).astype(np.int64)
        return (self.table[leading >> 3] >> (7 - (leading & 7)).astype(np.uint8)) & 1 == 1

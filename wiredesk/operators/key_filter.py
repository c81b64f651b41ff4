"""Bloom filter for dropping unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

from wiredesk.operators.reuse import stored

# Caps the broadcast size. At 12 million keys, the false positive rate is about 10%.
_MAX_CELLS = 1 << 20
_KEYS_PER_CELL = 6
_BITS_PER_KEY = 3


class BloomFilter:
    """A Bloom filter over a column's values, including null, stored as a table of 64-bit cells."""

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._type = rows.select(key).schema[0].dataType
        self._size = min(rows.count() // _KEYS_PER_CELL + 1, _MAX_CELLS)
        cell_index, mask = self._place(rows[key])
        self._cells = stored(
            rows.groupBy(cell_index.alias("cell")).agg(bit_or(mask).alias("bits")),
            "keys",
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, possibly with false positives."""
        if rows.select(self._key).schema[0].dataType != self._type:
            # Skip filtering: keys of different types can match in a join but hash differently.
            return rows
        cell_index, mask = self._place(rows[self._key])
        might_contain = (self._cells["cell"] == cell_index) & (
            self._cells["bits"].bitwiseAND(mask) == mask
        )
        return rows.join(broadcast(self._cells), might_contain, "semi")

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the cell index and bitmask for a key."""
        key_hash, mask = xxhash64(key), lit(0)
        for seed in range(_BITS_PER_KEY):
            bit_index = pmod(F.hash(key_hash, lit(seed)), 64)
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), bit_index)
            )
        return pmod(key_hash, self._size), mask

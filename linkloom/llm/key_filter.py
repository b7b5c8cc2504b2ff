"""A size-bounded Bloom filter that lets tasks drop most non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# 32 MB. Above roughly 20 million keys, false positives increase and the join discards more rows.
MAX_SLOTS = 1 << 22

# Each key sets three bits in one 64-bit slot. These shifts extract the bit indices from the key.
_BIT_SHIFTS = (40, 46, 52)


class BloomFilter:
    """Membership filter for well-mixed 64-bit hashes, with few false positives and no false negatives."""

    def __init__(self, rows: DataFrame, key: str):
        num_slots = min(MAX_SLOTS, 4 << rows.count().bit_length())
        mask_expr = " | ".join(
            f"shiftleft(1L, int(({key} >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        by_slot = rows.groupBy(col(key).bitwiseAND(num_slots - 1).alias("slot"))
        slot_masks = by_slot.agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
        self._slots = np.zeros(num_slots, np.int64)
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be present in the filter."""
        keys = keys.view(np.int64)
        slots = self._slots[keys & (len(self._slots) - 1)]
        candidates = np.flatnonzero(slots)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                (slots[candidates] >> (keys[candidates] >> shift & 63)) & 1 == 1
            ]
        return candidates

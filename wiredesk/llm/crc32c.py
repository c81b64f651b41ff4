"""Vectorized CRC-32C checksums for batches of records.

Because a CRC is linear, records can be split into short blocks that are checksummed in parallel.
Each block's CRC is then advanced over zero bytes representing the rest of its record.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from wiredesk.llm.ragged import lengths_to_offsets, concat_ranges

# The bit-reversed Castagnoli polynomial, and the constant used to mask stored checksums.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
# This prefix turns an all-zero register into all ones, the initial value for CRC-32C.
_PRESET = (0x641F6454).to_bytes(4, "little")
_BLOCK_DOUBLINGS = 5
_BLOCK_BYTES = 4 << _BLOCK_DOUBLINGS


def compute_checksums(records: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each record."""
    sizes = np.array([len(record) + len(_PRESET) for record in records], np.int64)
    block_counts = -(-sizes // _BLOCK_BYTES)
    pad_sizes = (block_counts * _BLOCK_BYTES - sizes).tolist()
    padded = b"".join(
        part
        for pad_size, record in zip(pad_sizes, records)
        for part in (bytes(pad_size), _PRESET, record)
    )
    block_crcs = np.zeros(block_counts.sum(), np.uint32)
    for word in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        block_crcs = _advance_registers(block_crcs ^ word, 0)
    remaining_blocks = -concat_ranges(1 - block_counts, block_counts)
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        idx = np.flatnonzero(remaining_blocks >> bit & 1)
        block_crcs[idx] = _advance_registers(block_crcs[idx], _BLOCK_DOUBLINGS + bit)
    return ~np.bitwise_xor.reduceat(block_crcs, lengths_to_offsets(block_counts)[:-1])


def compute_masked_checksums(records: Sequence[bytes]) -> list[int]:
    """Compute masked (rotated and offset) checksums, which are safe for data with embedded CRCs."""
    checksums = compute_checksums(records)
    return ((checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)).tolist()


def _advance_registers(registers: np.ndarray, doublings: int) -> np.ndarray:
    """Advance the CRC registers over `4 << doublings` zero bytes."""
    low_table, high_table = _build_lookup_tables(doublings)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _build_lookup_tables(doublings: int) -> np.ndarray:
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    if doublings:
        return _advance_registers(
            _advance_registers(registers, doublings - 1), doublings - 1
        )
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers

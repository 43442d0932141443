"""Fixed-width bit packing of unsigned integers, least significant bit first, with no gaps.

Eight values occupy exactly ``bit_width`` bytes. This allows random access to any value, and each
of the eight lanes can be processed with one strided NumPy operation.
"""

from collections.abc import Iterator

import numpy as np

LANES = 8


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed for any id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def packed_size(count: int, bit_width: int) -> int:
    """Return the size in bytes of ``count`` packed values, zero-padded to a multiple of eight values."""
    return -(-count // LANES) * bit_width


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ``ids`` using ``bit_width`` bits per value. ``bit_width`` must be at most 32."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bit_width:
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} don't fit into {bit_width} bits"
        )
    if not len(ids):
        return b""
    groups = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    buffer = np.zeros((len(groups), bit_width + 8), np.uint8)
    for lane, (lane_view, shift) in enumerate(_iter_lane_views(buffer, bit_width)):
        lane_view |= groups[:, lane].astype(np.uint64) << shift
    return buffer[:, :bit_width].tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack whole groups of values, including the zero padding in the last group."""
    buffer = np.pad(
        np.frombuffer(packed, np.uint8).reshape(-1, bit_width), ((0, 0), (0, 8))
    )
    groups = np.empty((len(buffer), LANES), np.uint32)
    if len(buffer):
        for lane, (lane_view, shift) in enumerate(_iter_lane_views(buffer, bit_width)):
            groups[:, lane] = lane_view >> shift & (1 << bit_width) - 1
    return groups.ravel()


def _iter_lane_views(
    buffer: np.ndarray, bit_width: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield, per lane, a strided 64-bit view covering its values and their bit offset in that view."""
    for lane in range(LANES):
        byte_offset, shift = divmod(lane * bit_width, 8)
        yield np.ndarray(
            len(buffer), "<u8", buffer, byte_offset, buffer.strides[:1]
        ), shift

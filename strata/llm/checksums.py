"""CRC-32C checksums of many byte strings at once.

The checksum's register is linear in its input, so 64-byte blocks of all
strings advance side by side, and neighbouring blocks are then joined by the
linear map that moves a register past the bytes of the right-hand one.
"""

from __future__ import annotations

import numpy as np

_POLYNOMIAL = 0x82F63B78
_BLOCK = 64


def _first_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


_BYTE = _first_table()


def _apply(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    out = tables[0][registers & 255]
    for i in (1, 2, 3):
        out = out ^ tables[i][(registers >> np.uint32(8 * i)) & 255]
    return out


def _past(count: int) -> np.ndarray:
    """Tables of the map that moves a register past ``count`` zero bytes."""
    tables = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for _ in range(count):
        tables = _BYTE[tables & 255] ^ (tables >> np.uint32(8))
    return tables


_WORD = _past(4)
_JOINS = [_past(_BLOCK)]


def crc32c(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32C of each ``data[bounds[i]:bounds[i + 1]]``."""
    sizes = np.diff(bounds)
    blocks = -(-sizes // _BLOCK)
    ends = np.cumsum(blocks) * _BLOCK
    padded = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    padded[np.arange(int(sizes.sum())) + np.repeat(ends - np.cumsum(sizes), sizes)] = data[bounds[0] : bounds[-1]]
    for i in range(4):  # the register starts as all ones
        longer = sizes > i
        padded[(ends - sizes)[longer] + i] ^= 255
    words = padded.view("<u4").reshape(-1, _BLOCK // 4)
    registers = np.zeros(len(words), np.uint32)
    for i in range(_BLOCK // 4):
        registers = _apply(_WORD, registers ^ words[:, i])
    level = 0
    while len(blocks) and blocks.max() > 1:
        if level == len(_JOINS):
            _JOINS.append(_apply(_JOINS[-1], _JOINS[-1].ravel()).reshape(4, 256))
        registers = np.insert(registers, (np.cumsum(blocks) - blocks)[blocks % 2 == 1], 0)
        blocks = (blocks + 1) // 2
        registers = _apply(_JOINS[level], registers[0::2]) ^ registers[1::2]
        level += 1
    out = np.zeros(len(sizes), np.uint32)
    out[sizes > 0] = registers
    short = np.array([0xFFFFFFFF >> 8 * int(min(s, 4)) for s in sizes], np.uint32) if (sizes < 4).any() else 0
    return ~(out ^ short)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums turned and shifted, so that checksums of data that holds checksums stay sound."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(0xA282EAD8)

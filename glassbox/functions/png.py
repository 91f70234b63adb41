"""Decode PNG bytes to RGB pixels with zlib and numpy.

Used inside Arrow batches on executors, one file at a time. Supports the
non-interlaced colour types of the PNG specification (grey, RGB, palette,
grey + alpha, RGBA) at bit depths 1 to 16. Grey is repeated into three
channels, alpha is dropped without blending and 16-bit samples keep their
high byte. Anything malformed (bad signature, CRC mismatch, truncated data,
missing IEND, interlacing) raises ``ValueError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _chunks(data: bytes):
    if not data.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    pos = len(SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise ValueError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise ValueError("truncated chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise ValueError("chunk CRC mismatch")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Pixel bytes from filtered rows; each row starts with the number of its filter."""
    rows = raw.reshape(height, stride + 1)
    kinds, lines = rows[:, 0], rows[:, 1:]
    if kinds.max() > 4:
        raise ValueError("unknown filter type")
    pixels = lines.reshape(height, stride // bpp, bpp).copy()
    if kinds.max() > 2:
        out = _by_diagonals(pixels, kinds)
    else:
        out = pixels
        for y in np.flatnonzero(kinds):
            if kinds[y] == 1:
                out[y] = np.cumsum(out[y], axis=0, dtype=np.uint8)
            elif y:
                out[y] += out[y - 1]
    return out.reshape(height, stride)


def _by_diagonals(pixels: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Undo filters that look left and up at once: all pixels of an anti-diagonal need only earlier ones."""
    height, width, bpp = pixels.shape
    out = np.zeros((height + 1, width + 1, bpp), np.int16)
    for d in range(height + width - 1):
        y = np.arange(max(0, d - width + 1), min(height, d + 1))
        x = d - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (pixels[y, x] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8)


def decode_png(data: bytes) -> tuple[int, int, bytes]:
    """``(height, width, rgb_bytes)`` with pixels row-major, three bytes each."""
    header = palette = None
    idat = []
    seen_end = False
    for ctype, body in _chunks(bytes(data)):
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise ValueError("incomplete PNG")
    width, height, depth, ctype, _, _, interlace = header
    if interlace != 0 or ctype not in CHANNELS or width == 0 or height == 0:
        raise ValueError("unsupported PNG layout")
    channels = CHANNELS[ctype]
    bits = depth * channels
    stride = (width * bits + 7) // 8
    bpp = max(1, bits // 8)
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    if raw.size != height * (stride + 1):
        raise ValueError("pixel data has the wrong size")
    lines = _unfilter(raw, height, stride, bpp)
    if depth == 16:
        samples = lines.reshape(height, width * channels, 2)[:, :, 0]
    elif depth == 8:
        samples = lines[:, :width * channels]
    else:
        bitsarr = np.unpackbits(lines, axis=1)[:, :width * channels * depth]
        vals = bitsarr.reshape(height, width * channels, depth)
        weights = 1 << np.arange(depth - 1, -1, -1)
        samples = (vals * weights).sum(axis=2).astype(np.uint16)
        if ctype != 3:
            samples = samples * (255 // ((1 << depth) - 1))
        samples = samples.astype(np.uint8)
    px = samples.reshape(height, width, channels)
    if ctype == 3:
        if palette is None:
            raise ValueError("palette missing")
        idx = px[:, :, 0].astype(np.int64)
        if idx.max(initial=0) >= len(palette):
            raise ValueError("palette index out of range")
        rgb = palette[idx]
    elif channels in (1, 2):
        rgb = np.repeat(px[:, :, :1], 3, axis=2)
    else:
        rgb = px[:, :, :3]
    return int(height), int(width), np.ascontiguousarray(rgb, dtype=np.uint8).tobytes()


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode an ``(h, w, 3)`` uint8 array as an RGB PNG (filter 0)."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(t, b):
        return struct.pack(">I", len(b)) + t + b + struct.pack(">I", zlib.crc32(t + b) & 0xFFFFFFFF)

    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))

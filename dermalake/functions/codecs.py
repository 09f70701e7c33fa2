"""Small image decoders used inside Arrow batch tasks: PNG and uncompressed BMP to RGB pixels.

Pillow is used when it is importable; otherwise these decoders cover the formats the raw zone holds
(8/16-bit PNG of every colour type, non-interlaced; 8/24/32-bit uncompressed BMP). The format is taken
from the bytes, never from the file name.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

try:  # optional, richer decoder (JPEG, TIFF, interlaced PNG)
    from PIL import Image as _PILImage
except ImportError:  # Pillow is not installed
    _PILImage = None

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}  # PNG colour type -> samples per pixel


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = np.frombuffer(raw, dtype=np.uint8)[: height * (stride + 1)].reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind, line = rows[y, 0], rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1 and stride % bpp == 0:
            # Sub: each byte adds the reconstructed byte one pixel to the left -> running sum per channel
            cur = (np.cumsum(line.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1)
        elif kind == 2:
            cur = (line + prev) & 0xFF
        else:
            cur = np.zeros(stride, dtype=np.int32)
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                up = prev[x]
                if kind == 1:
                    pred = left
                elif kind == 3:
                    pred = (left + up) >> 1
                elif kind == 4:
                    ul = prev[x - bpp] if x >= bpp else 0
                    p = left + up - ul
                    pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
                    pred = left if (pa <= pb and pa <= pc) else (up if pb <= pc else ul)
                else:
                    raise ValueError(f"bad PNG filter {kind}")
                cur[x] = (line[x] + pred) & 0xFF
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> np.ndarray:
    pos, idat, palette, header = 8, [], None, None
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise ValueError("truncated PNG")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None:
        raise ValueError("PNG without header")
    width, height, depth, colour, _, _, interlace = header
    if interlace or depth not in (8, 16) or colour not in _CHANNELS:
        raise ValueError("unsupported PNG layout")
    samples = _CHANNELS[colour]
    bytes_per_sample = depth // 8
    bpp = samples * bytes_per_sample
    pixels = _unfilter(zlib.decompress(b"".join(idat)), height, width * bpp, bpp)
    pixels = pixels.reshape(height, width, samples, bytes_per_sample)[..., 0]  # 16-bit: keep the high byte
    if colour == 3:
        if palette is None:
            raise ValueError("palette PNG without palette")
        return palette[pixels[..., 0]]
    if samples in (1, 2):
        return np.repeat(pixels[..., :1], 3, axis=2)
    return pixels[..., :3]


def decode_bmp(data: bytes) -> np.ndarray:
    offset = struct.unpack("<I", data[10:14])[0]
    width, height = struct.unpack("<ii", data[18:26])
    bits, compression = struct.unpack("<HI", data[28:34])
    if compression not in (0, 3) or bits not in (8, 24, 32) or width <= 0 or height == 0:
        raise ValueError("unsupported BMP layout")
    rows, top_down = abs(height), height < 0
    stride = ((width * bits + 31) // 32) * 4
    body = np.frombuffer(data, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    if bits == 8:
        header_size = struct.unpack("<I", data[14:18])[0]
        table = np.frombuffer(data[14 + header_size : offset], dtype=np.uint8).reshape(-1, 4)[:, 2::-1]
        pixels = table[body[:, :width]]
    else:
        pixels = body[:, : width * bits // 8].reshape(rows, width, bits // 8)[..., 2::-1]
    return pixels if top_down else pixels[::-1]


def decode_rgb(data) -> np.ndarray | None:
    """Pixels as an (height, width, 3) uint8 array, or None when the bytes are not a decodable image."""
    if data is None:
        return None
    data = bytes(data)
    try:
        if data.startswith(PNG_SIGNATURE):
            return np.ascontiguousarray(decode_png(data))
        if data[:2] == b"BM":
            return np.ascontiguousarray(decode_bmp(data))
        if _PILImage is not None:
            import io

            with _PILImage.open(io.BytesIO(data)) as im:
                return np.asarray(im.convert("RGB"))
    except Exception:
        return None
    return None

"""PNG decoding and the default image encoder, which converts pixels to a feature vector."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bit depth, colour type, compression, filter and interlace method of a plain 8-bit RGB image.
RGB8_HEADER_FIELDS = (8, 2, 0, 0, 0)
CHANNELS = 3
HISTOGRAM_SIZE = 512


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a complete 8-bit RGB PNG to a (height, width, 3) array. Return None for other input."""
    if not content or not content.startswith(PNG_SIGNATURE):
        return None
    try:
        (first_type, header), *chunks = _iter_png_chunks(content)
        width, height, *fields = struct.unpack(">IIBBBBB", header)
        if (
            first_type != b"IHDR"
            or tuple(fields) != RGB8_HEADER_FIELDS
            or not width
            or not height
        ):
            return None
        stride = 1 + CHANNELS * width
        decompressor = zlib.decompressobj()
        compressed = b"".join(
            data for chunk_type, data in chunks if chunk_type == b"IDAT"
        )
        scanlines = decompressor.decompress(compressed, height * stride + 1)
        if not decompressor.eof:
            return None
        return _unfilter_scanlines(
            np.frombuffer(scanlines, np.uint8).reshape(height, stride)
        )
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None


def _iter_png_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    offset, chunk_type = len(PNG_SIGNATURE), b""
    while chunk_type != b"IEND":
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + size
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("checksum mismatch")
        yield chunk_type, content[offset + 8 : end]
        offset = end + 4


def _unfilter_scanlines(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters, one anti-diagonal at a time.

    A pixel is predicted from its left, upper and upper-left neighbours, so all pixels of an
    anti-diagonal can be reconstructed at once. In a padded, flattened image they form one slice.
    """
    filter_types = scanlines[:, :1]
    height = len(scanlines)
    width = scanlines.shape[1] // CHANNELS
    if filter_types.max() > 4:
        raise ValueError("unknown line filter")
    padded = np.zeros((height + 1, width + 1, CHANNELS), np.int16)
    padded[1:, 1:] = scanlines[:, 1:].reshape(height, width, CHANNELS)
    flat = padded.reshape(-1, CHANNELS)
    for diagonal in range(height + width - 1 if filter_types.any() else 0):
        top, bottom = max(diagonal - width + 1, 0), min(diagonal + 1, height)
        up_left, up, left, current = (
            flat[diagonal + top * width + shift :: width][: bottom - top]
            for shift in (0, 1, width + 1, width + 2)
        )
        current += filter_types[top:bottom].choose(
            [0, left, up, left + up >> 1, _paeth_predictor(left, up, up_left)]
        )
        current &= 255
    return padded[1:, 1:].astype(np.uint8)


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    dist_left = abs(up - up_left)
    dist_up = abs(left - up_left)
    dist_up_left = abs(left + up - 2 * up_left)
    nearest_upper = np.where(dist_up <= dist_up_left, up, up_left)
    return np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, nearest_upper)


def colour_histograms(images: list[np.ndarray]) -> np.ndarray:
    """Compute a normalized colour histogram with 8 x 8 x 8 bins for each image."""
    image_bins = [
        (pixels.reshape(-1, CHANNELS) // 32) @ np.array([64, 8, 1]) for pixels in images
    ]
    return np.stack(
        [np.bincount(bins, minlength=HISTOGRAM_SIZE) / len(bins) for bins in image_bins]
    )

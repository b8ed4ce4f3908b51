"""Render heatmap tiles as PNG images, which Spark has no built-in functions for."""

import struct
import zlib

import numpy as np
import pandas as pd

TILE_PX = 256

# RGBA colour stops from zero to peak intensity.
GRADIENT = (
    (0, 200, 80, 0),
    (90, 220, 40, 150),
    (250, 230, 30, 190),
    (250, 140, 20, 215),
    (220, 20, 20, 235),
)


def render_tiles(
    xs: pd.Series, ys: pd.Series, counts: pd.Series, peaks: pd.Series, radius_px: int
) -> pd.Series:
    """Render one PNG per tile from the alert `counts` at pixels (`xs`, `ys`), which may lie just outside the tile."""
    squared_offsets = np.arange(-radius_px, radius_px + 1) ** 2
    kernel = np.maximum(
        radius_px**2 - np.add.outer(squared_offsets, squared_offsets), 0
    )
    # The convolution is circular, but the wraparound never reaches the tile. Multiples of 64 are fast FFT sizes.
    fft_size = -(-(TILE_PX + 2 * radius_px) // 64) * 64
    spectrum = np.fft.rfft2(kernel, (fft_size, fft_size)).T.copy()
    header = _png_header()
    return pd.Series(
        [
            header + _png_body(_palette_indexes(*tile, spectrum, radius_px))
            for tile in zip(xs, ys, counts, peaks)
        ]
    )


def _palette_indexes(
    xs: np.ndarray,
    ys: np.ndarray,
    counts: np.ndarray,
    peak_heat: float,
    kernel_spectrum: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Compute the tile's palette indexes. Square-root scaling keeps side streets visible next to a motorway."""
    fft_size = kernel_spectrum.shape[1]
    crop = slice(2 * radius, 2 * radius + TILE_PX)
    # Most pixel rows are empty and can skip the FFT.
    rows, row_indices = np.unique(ys + radius, return_inverse=True)
    pixels = np.bincount(
        row_indices * fft_size + xs + radius, counts, len(rows) * fft_size
    ).reshape(-1, fft_size)
    spectrum = np.zeros_like(kernel_spectrum)
    spectrum[:, rows] = np.fft.rfft(pixels).T
    np.fft.fft(spectrum, out=spectrum)
    spectrum *= kernel_spectrum
    np.fft.ifft(spectrum, out=spectrum)
    heat = np.rint(np.fft.irfft(spectrum[:, crop].T)[:, crop]).astype(np.float32)
    heat *= 255**2 / (peak_heat * radius**2)
    return np.minimum(np.ceil(np.sqrt(np.abs(heat))), 255).astype(np.uint8)


def _png_header() -> bytes:
    stops = np.linspace(0, 255, len(GRADIENT))
    palette = np.column_stack(
        [np.interp(range(256), stops, channel) for channel in zip(*GRADIENT)]
    ).astype(np.uint8)
    indexed_8bit_header = struct.pack(">IIBBBBB", TILE_PX, TILE_PX, 8, 3, 0, 0, 0)
    return (
        b"\x89PNG\r\n\x1a\n"
        + _png_chunk(b"IHDR", indexed_8bit_header)
        + _png_chunk(b"PLTE", palette[:, :3].tobytes())
        + _png_chunk(b"tRNS", palette[:, 3].tobytes())
    )


def _png_body(pixels: np.ndarray) -> bytes:
    unfiltered_scanlines = np.pad(pixels, ((0, 0), (1, 0)))
    return _png_chunk(
        b"IDAT", zlib.compress(unfiltered_scanlines.tobytes(), 3)
    ) + _png_chunk(b"IEND", b"")


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )

"""Per-image NumPy helpers for visual features.

These run inside Arrow batches on executors, one image at a time.  An image
arrives as row-major bytes with 1 (gray), 3 (B, G, R) or 4 (B, G, R, A)
channels; ``Image`` turns it into R, G and B planes.  Every feature here is a
function of an ``Image`` returning one number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np

VALID_CHANNELS = (1, 3, 4)


def decodable(height, width, n_channels, data) -> bool:
    """True when the bytes hold a whole image of the stated shape."""
    if height is None or width is None or n_channels is None or data is None:
        return False
    if height <= 0 or width <= 0 or n_channels not in VALID_CHANNELS:
        return False
    return len(data) == height * width * n_channels


class Image:
    """One decoded image with its derived planes computed on first use."""

    def __init__(self, height: int, width: int, n_channels: int, data: bytes):
        pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, n_channels)
        if n_channels == 1:
            plane = pixels[:, :, 0]
            self.r = self.g = self.b = plane
        else:
            self.b, self.g, self.r = pixels[:, :, 0], pixels[:, :, 1], pixels[:, :, 2]
        self.height, self.width = height, width

    @cached_property
    def gray(self) -> np.ndarray:
        """Luminance in [0, 1]: (0.2125 R + 0.7154 G + 0.0721 B) / 255, in doubles."""
        r = self.r.astype(np.float64)
        g = self.g.astype(np.float64)
        b = self.b.astype(np.float64)
        return (0.2125 * r + 0.7154 * g + 0.0721 * b) / 255

    @cached_property
    def gray8(self) -> np.ndarray:
        """8-bit gray with fixed-point weights: (1868 R + 9617 G + 4899 B + 8192) >> 14."""
        r = self.r.astype(np.int64)
        g = self.g.astype(np.int64)
        b = self.b.astype(np.int64)
        return ((1868 * r + 9617 * g + 4899 * b + 8192) >> 14).astype(np.uint8)

    @cached_property
    def rgb(self) -> np.ndarray:
        """Height x width x 3 array in R, G, B order."""
        return np.stack([self.r, self.g, self.b], axis=2)

    @cached_property
    def color_cells(self) -> np.ndarray:
        """Pixel counts of the 8 x 8 x 8 color cube (channel // 32)."""
        cell = (
            (self.r.astype(np.int64) // 32) * 64
            + (self.g.astype(np.int64) // 32) * 8
            + self.b.astype(np.int64) // 32
        )
        return np.bincount(cell.ravel(), minlength=512)


# ---------------------------------------------------------------------------
# Gray-level and color statistics.


def _percentile(sorted_values: np.ndarray, q: float) -> float:
    n = len(sorted_values)
    k = (n - 1) * q
    f = math.floor(k)
    lower = float(sorted_values[f])
    if f + 1 >= n:
        return lower
    return lower + (k - f) * (float(sorted_values[f + 1]) - lower)


def graylevel_contrast(image: Image) -> float:
    """GLC: 95th minus 5th percentile of gray, interpolated linearly."""
    g = np.sort(image.gray, axis=None)
    return _percentile(g, 0.95) - _percentile(g, 0.05)


def dominant_bins(image: Image) -> float:
    """DNB: of 256 bins over the image's own gray range, those with >= 1% of the largest."""
    g = image.gray.ravel()
    lo, hi = g.min(), g.max()
    if lo == hi:
        return 1.0
    edges = lo + (np.arange(257, dtype=np.float64) * (hi - lo)) / 256
    index = np.clip(np.searchsorted(edges, g, side="right") - 1, 0, 255)
    counts = np.bincount(index, minlength=256)
    return float(np.count_nonzero(counts >= 0.01 * counts.max()))


def graylevel_std(image: Image) -> float:
    """GLS: population standard deviation of gray."""
    return float(np.std(image.gray))


def dominant_colors(image: Image) -> float:
    """DNC: color cells holding at least 1% of the largest cell's pixels."""
    cells = image.color_cells
    return float(np.count_nonzero(cells >= 0.01 * cells.max()))


def dominant_extent(image: Image) -> float:
    """DNE: share of pixels in the largest color cell."""
    cells = image.color_cells
    return float(cells.max() / cells.sum())


# ---------------------------------------------------------------------------
# Connected components, by merging runs of set pixels row by row.


def _runs(mask: np.ndarray):
    """Runs of True along the last axis: (row index, start, end-exclusive)."""
    rows, width = mask.shape
    padded = np.zeros((rows, width + 2), dtype=np.int8)
    padded[:, 1:-1] = mask
    step = np.diff(padded, axis=1)
    start_row, start = np.nonzero(step == 1)
    _, end = np.nonzero(step == -1)
    return start_row, start, end


def _overlap_edges(row, start, end, width, partner):
    """Edges from each run to the runs of row ``partner[its row]`` that share a column.

    Runs are keyed by (row, column) in one sorted order, so the overlapping
    runs of every run are found by two binary searches over all rows at once.
    ``partner`` holds -1 for rows without a partner.
    """
    stride = width + 2
    a = np.nonzero(partner[row] >= 0)[0]
    if len(a) == 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    target = partner[row[a]].astype(np.int64) * stride
    lo = np.searchsorted(row * stride + end, target + start[a], side="right")
    hi = np.searchsorted(row * stride + start, target + end[a], side="left")
    count = np.maximum(hi - lo, 0)
    total = int(count.sum())
    offsets = np.repeat(np.cumsum(count) - count, count)
    left = np.repeat(a, count)
    right = np.arange(total) - offsets + np.repeat(lo, count)
    return left, right


def _merge(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component label of each of ``n`` nodes, by hooking and pointer jumping."""
    labels = np.arange(n)
    if len(left) == 0:
        return labels
    while True:
        la, lb = labels[left], labels[right]
        low = np.minimum(la, lb)
        hooked = labels.copy()
        np.minimum.at(hooked, la, low)
        np.minimum.at(hooked, lb, low)
        while True:
            jumped = hooked[hooked]
            if np.array_equal(jumped, hooked):
                break
            hooked = jumped
        if np.array_equal(hooked, labels):
            return labels
        labels = hooked


def component_sizes(mask: np.ndarray) -> np.ndarray:
    """Pixel counts of the 4-connected components of a 2-D mask (or 6-connected in 3-D)."""
    if mask.ndim == 3:
        depth, height, width = mask.shape
        flat = mask.reshape(depth * height, width)
        index = np.arange(depth * height)
        # Next row in the same slice, and the same row in the next slice.
        partners = [
            np.where(index % height < height - 1, index + 1, -1),
            np.where(index < (depth - 1) * height, index + height, -1),
        ]
    else:
        flat = mask
        index = np.arange(mask.shape[0])
        partners = [np.where(index < mask.shape[0] - 1, index + 1, -1)]
    row, start, end = _runs(flat)
    if len(row) == 0:
        return np.zeros(0, dtype=np.int64)
    edges = [_overlap_edges(row, start, end, flat.shape[1], p) for p in partners]
    left = np.concatenate([e[0] for e in edges])
    right = np.concatenate([e[1] for e in edges])
    labels = _merge(len(row), left, right)
    return np.bincount(labels, weights=end - start).astype(np.int64)[np.unique(labels)]


def largest_component(image: Image) -> float:
    """SLC: area of the largest 4-connected region of non-zero gray8 (0 if none)."""
    sizes = component_sizes(image.gray8 > 0)
    return float(sizes.max()) if len(sizes) else 0.0


# ---------------------------------------------------------------------------
# Filters.


def gaussian_kernel(sigma: float, truncate: float = 4.0) -> np.ndarray:
    radius = int(truncate * sigma + 0.5)
    x = np.arange(-radius, radius + 1, dtype=np.float64)
    k = np.exp(-0.5 * (x / sigma) ** 2)
    return k / k.sum()


def _reflect_index(n: int, radius: int) -> np.ndarray:
    """Indices of a half-sample symmetric extension (d c b a | a b c d | d c b a)."""
    idx = np.arange(-radius, n + radius)
    period = 2 * n
    idx = np.mod(idx, period)
    return np.where(idx >= n, period - 1 - idx, idx)


def correlate_axis(values: np.ndarray, kernel: np.ndarray, axis: int) -> np.ndarray:
    """1-D correlation along ``axis`` with reflected edges, in doubles."""
    radius = len(kernel) // 2
    moved = np.moveaxis(values.astype(np.float64), axis, -1)
    extended = moved[..., _reflect_index(moved.shape[-1], radius)]
    out = np.zeros_like(moved)
    n = moved.shape[-1]
    for i, w in enumerate(kernel):
        out += w * extended[..., i : i + n]
    return np.moveaxis(out, -1, axis)


def gaussian_blur(values: np.ndarray, sigma: float, to_uint8: bool = False) -> np.ndarray:
    """Separable Gaussian over every axis; optionally rounding to bytes after each axis."""
    kernel = gaussian_kernel(sigma)
    out = values
    for axis in range(values.ndim):
        out = correlate_axis(out, kernel, axis)
        if to_uint8:
            out = np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)
    return out


def bright_blobs(image: Image, threshold: int = 200) -> float:
    """NCC: blobs brighter than ``threshold`` after blurring rows, columns and channels together."""
    volume = np.moveaxis(image.rgb, 2, 0)
    blurred = gaussian_blur(volume, 1.0, to_uint8=True)
    return float(len(component_sizes(blurred > threshold)))


def resize_bilinear(values: np.ndarray, out_h: int, out_w: int, anti_alias: bool = True) -> np.ndarray:
    """Bilinear resize of a 2-D or 3-D (h, w, c) array, smoothing first when shrinking."""
    data = values.astype(np.float64)
    in_h, in_w = data.shape[:2]
    if anti_alias:
        for axis, (n_in, n_out) in enumerate(((in_h, out_h), (in_w, out_w))):
            sigma = max(0.0, (n_in / n_out - 1) / 2)
            if sigma > 0:
                data = correlate_axis(data, gaussian_kernel(sigma), axis)

    def coords(n_in, n_out):
        pos = (np.arange(n_out) + 0.5) * (n_in / n_out) - 0.5
        pos = np.clip(pos, 0, n_in - 1)
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, pos - lo

    y0, y1, fy = coords(in_h, out_h)
    x0, x1, fx = coords(in_w, out_w)
    if data.ndim == 3:
        fy = fy[:, None, None]
        fx = fx[None, :, None]
    else:
        fy = fy[:, None]
        fx = fx[None, :]
    top = data[y0][:, x0] * (1 - fx) + data[y0][:, x1] * fx
    bottom = data[y1][:, x0] * (1 - fx) + data[y1][:, x1] * fx
    return top * (1 - fy) + bottom * fy


@lru_cache(maxsize=256)
def resize_weights(length: int, size: int) -> np.ndarray:
    """What each of ``length`` samples adds to each of ``size`` resized ones.

    Samples are smoothed when there are more than ``size``, then interpolated linearly.
    Beyond an edge they mirror without repeating the edge sample.
    """
    sigma = max(0.0, (length / size - 1) / 2)
    kernel = gaussian_kernel(sigma) if sigma else np.ones(1)
    taps = np.arange(len(kernel)) - len(kernel) // 2
    at = (np.arange(size) + 0.5) * length / size - 0.5
    low = np.floor(at).astype(int)
    weights = np.zeros((size, length))
    period = max(1, 2 * (length - 1))
    for neighbour, share in ((0, 1 - (at - low)), (1, at - low)):
        samples = np.mod(low[:, None] + neighbour + taps, period)
        samples = np.where(samples >= length, period - samples, samples)
        np.add.at(weights, (np.arange(size)[:, None], samples), share[:, None] * kernel)
    return weights


def encoder_input(image: Image, size: int = 64) -> np.ndarray:
    """The image resized to ``size`` x ``size`` x 3 with anti-aliasing, in [0, 1]."""
    rows, columns = resize_weights(image.height, size), resize_weights(image.width, size)
    return np.moveaxis(rows @ np.moveaxis(image.rgb / 255.0, 2, 0) @ columns.T, 0, 2)


def _box3(values: np.ndarray) -> np.ndarray:
    kernel = np.full(3, 1.0 / 3.0)
    return correlate_axis(correlate_axis(values, kernel, 0), kernel, 1)


def saliency_map(image: Image, work_size: int = 64) -> np.ndarray:
    """Spectral-residual saliency (Hou and Zhang, 2007), scaled to [0, 1] at full size."""
    small = resize_bilinear(image.gray8.astype(np.float64), work_size, work_size, anti_alias=False)
    spectrum = np.fft.fft2(small)
    log_amplitude = np.log(np.abs(spectrum) + 1e-12)
    residual = log_amplitude - _box3(log_amplitude)
    recon = np.fft.ifft2(np.exp(residual + 1j * np.angle(spectrum)))
    energy = np.abs(recon) ** 2
    kernel = gaussian_kernel(8.0, truncate=2.0 / 8.0 + 1e-9)
    smooth = correlate_axis(correlate_axis(energy, kernel, 0), kernel, 1)
    peak = smooth.max()
    scaled = smooth / peak if peak > 0 else smooth
    return resize_bilinear(scaled, image.height, image.width, anti_alias=False)


def salient_regions(image: Image, threshold: float = 0.02) -> float:
    """NCS: 4-connected regions of the saliency map above ``threshold``."""
    return float(len(component_sizes(saliency_map(image) > threshold)))


def otsu_threshold(gray8: np.ndarray) -> int:
    """Otsu's threshold of an 8-bit image."""
    hist = np.bincount(gray8.ravel(), minlength=256).astype(np.float64)
    total = hist.sum()
    weight0 = np.cumsum(hist)
    mean0 = np.cumsum(hist * np.arange(256))
    weight1 = total - weight0
    grand = mean0[-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        between = (grand * weight0 - mean0 * total) ** 2 / (weight0 * weight1)
    between[~np.isfinite(between)] = -1
    return int(np.argmax(between))


def median3(values: np.ndarray) -> np.ndarray:
    """3 x 3 median filter with replicated edges."""
    padded = np.pad(values, 1, mode="edge")
    h, w = values.shape
    stack = [padded[dy : dy + h, dx : dx + w] for dy in range(3) for dx in range(3)]
    return np.median(np.stack(stack), axis=0).astype(values.dtype)


def ocr_input(image: Image) -> np.ndarray:
    """gray8, binarised with Otsu's threshold, then median-blurred: what OCR reads."""
    g = image.gray8
    binary = np.where(g > otsu_threshold(g), 255, 0).astype(np.uint8)
    return median3(binary)


def character_count(image: Image, ocr: Callable[[np.ndarray], str]) -> float:
    """NCH: characters the OCR function reads, inner whitespace included."""
    text = ocr(ocr_input(image))
    return float(len((text or "").strip()))


# Feature codes and the function computing each.
FEATURES: dict[str, Callable[[Image], float]] = {
    "GLC": graylevel_contrast,
    "DNB": dominant_bins,
    "GLS": graylevel_std,
    "DNC": dominant_colors,
    "DNE": dominant_extent,
    "NCC": bright_blobs,
    "SLC": largest_component,
    "NCS": salient_regions,
}
OCR_FEATURE = "NCH"
FEATURE_CODES = (*FEATURES, OCR_FEATURE)
FIVE_FEATURES = ("GLC", "DNB", "GLS", "DNC", "DNE")


def validate_codes(codes) -> list[str]:
    """Check feature codes before any job starts; raises ``ValueError``."""
    codes = list(codes)
    unknown = [c for c in codes if c not in FEATURE_CODES]
    if unknown or not codes:
        raise ValueError(f"unknown feature codes {unknown}; expected codes from {FEATURE_CODES}")
    return codes

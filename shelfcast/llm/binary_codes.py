"""Binary quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

A code stores only the sign of each rotated coordinate, so it represents a hypercube vertex. Its stored
correction factor is the inner product of that vertex with the vector. The vertex's inner product with
a query vector, divided by the factor, is an unbiased estimate of the true inner product, and its error
has a known sub-Gaussian bound. The query vector (`probe`) is quantized to four bits per coordinate, using
stochastic rounding so that the estimate stays unbiased.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

CODE_COLUMNS = {
    "signs": "binary",
    "factor": "float",
    "probe": "binary",
    "step": "float",
}
_MAX_QUANTIZATION_LEVEL = 15


class Quantizer:
    """Randomly rotates and quantizes vectors of a fixed dimension. The code length is a multiple of 64 bits."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        n_bits = -(-dimension // 64) * 64
        q, r = np.linalg.qr(rng.standard_normal((n_bits, dimension)))
        self._rotation = (q * np.sign(r.diagonal())).T
        self._dither = rng.random(n_bits)

    def encode(self, unit_vectors: np.ndarray) -> Mapping[str, Sequence]:
        """Encode unit vectors into the `CODE_COLUMNS`."""
        rotated = unit_vectors @ self._rotation
        max_abs = np.abs(rotated).max(axis=1, keepdims=True)
        step = 2 * max_abs / _MAX_QUANTIZATION_LEVEL
        levels = np.minimum(
            (rotated + max_abs) / step + self._dither, _MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        return {
            "signs": [*map(bytes, np.packbits(rotated > 0, axis=1))],
            "factor": (np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])).astype(
                np.float32
            ),
            "probe": [*map(bytes, high_nibbles << 4 | low_nibbles)],
            "step": step.ravel().astype(np.float32),
        }


def estimate_cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Estimate the cosine similarity between each code in `left` and each probe in `right`."""
    signs = (
        np.unpackbits(_to_byte_matrix(left["signs"]), axis=1).astype(np.float32) * 2 - 1
    )
    packed = _to_byte_matrix(right["probe"])
    levels = (
        np.hstack([packed >> 4, packed & 15]).astype(np.float32)
        - _MAX_QUANTIZATION_LEVEL / 2
    )
    scale = np.outer(
        1 / (left["factor"].to_numpy() * signs.shape[1] ** 0.5),
        right["step"].to_numpy(),
    )
    return signs @ levels.T * scale


def error_scales(
    left: pa.Table, right: pa.Table, min_cosine: float | np.ndarray
) -> np.ndarray:
    """Return the sub-Gaussian error scale for pairs with a cosine similarity of at least `min_cosine`.

    The probability of underestimating the similarity by z times this scale is below exp(-z^2 / 2).
    """
    factor = left["factor"].to_numpy()[:, None]
    n_bits = 8 * len(left["signs"][0].as_py())
    sign_variance = np.maximum(1 - factor**2, 0) * (1 - min_cosine**2) / (n_bits - 1)
    rounding_variance = (right["step"].to_numpy() / 2) ** 2
    return np.sqrt(sign_variance + rounding_variance) / factor


def _to_byte_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )

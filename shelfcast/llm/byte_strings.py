"""Zero-copy conversion between Arrow strings and a flat NumPy byte array with offsets."""

import numpy as np
import pyarrow as pa


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray | bytearray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of consecutive values. `run_offsets` holds each run's start index, then the final end."""
    data, offsets = unpack(values)
    return pack(data, offsets[run_offsets])

"""16-bit PCM RIFF/WAVE reading and writing for one file at a time.

These are the per-file helpers that the audio operators call inside Arrow
batches; Spark decides which files each task sees.

A file is readable when it is ``RIFF``, 4 bytes, ``WAVE``, then chunks (4-byte
id, little-endian 32-bit size, body padded to an even length) that include a
``fmt `` chunk with format 1, at least one channel, a positive rate and 16 bits
per sample, and a later ``data`` chunk whose declared size is a multiple of the
frame size and no larger than the bytes after it.  Other chunks are skipped.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Bytes of a file handed to the header reader before falling back to the whole file.
HEADER_PREFIX = 4096


@dataclass
class WavHeader:
    sample_rate: int | None = None
    channels: int | None = None
    frames: int | None = None
    data_start: int | None = None  # byte offset of the first sample
    error: str | None = None
    need_more: bool = False  # the prefix ended before the header did


def read_header(buf: bytes | None, total_length: int | None = None) -> WavHeader:
    """Parse a WAV header from ``buf``, which may be a prefix of a file of ``total_length`` bytes."""
    if buf is None:
        return WavHeader(error="no content")
    n = len(buf) if total_length is None else int(total_length)
    have = len(buf)

    def beyond(end: int) -> bool:
        return end > have and have < n

    if n < 12:
        return WavHeader(error="too short for a RIFF header")
    if beyond(12):
        return WavHeader(need_more=True)
    if buf[0:4] != b"RIFF" or buf[8:12] != b"WAVE":
        return WavHeader(error="not a RIFF/WAVE file")
    pos = 12
    fmt = None
    while pos + 8 <= n:
        if beyond(pos + 8):
            return WavHeader(need_more=True)
        cid = buf[pos:pos + 4]
        (size,) = struct.unpack_from("<I", buf, pos + 4)
        body = pos + 8
        if cid == b"fmt " and fmt is None:
            if size < 16 or body + 16 > n:
                return WavHeader(error="fmt chunk too short")
            if beyond(body + 16):
                return WavHeader(need_more=True)
            audio_format, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", buf, body)
            if audio_format != 1:
                return WavHeader(error=f"format {audio_format} is not PCM")
            if channels < 1:
                return WavHeader(error="no channels")
            if rate <= 0:
                return WavHeader(error="sample rate is not positive")
            if bits != 16:
                return WavHeader(error=f"{bits} bits per sample, not 16")
            fmt = (rate, channels)
        elif cid == b"data" and fmt is not None:
            rate, channels = fmt
            block = 2 * channels
            if size % block != 0:
                return WavHeader(error="data size is not a whole number of frames")
            if size > n - body:
                return WavHeader(error="file is shorter than its data chunk")
            return WavHeader(sample_rate=rate, channels=channels, frames=size // block, data_start=body)
        pos = body + size + (size & 1)
    if fmt is None:
        return WavHeader(error="no fmt chunk")
    return WavHeader(error="no data chunk after fmt")


def pcm16_to_float(raw: bytes | memoryview | None) -> np.ndarray:
    """Signed little-endian 16-bit samples as floats in [-1, 1)."""
    if raw is None:
        return np.zeros(0, dtype=np.float32)
    usable = len(raw) - (len(raw) & 1)
    return np.frombuffer(raw, dtype="<i2", count=usable // 2).astype(np.float32) / np.float32(32768.0)


def encode_wav(pcm: bytes, sample_rate: int, channels: int) -> bytes:
    """A canonical 44-byte-header PCM WAV around raw 16-bit little-endian samples."""
    block = 2 * channels
    header = b"RIFF" + struct.pack("<I", 36 + len(pcm)) + b"WAVE"
    header += b"fmt " + struct.pack("<IHHIIHH", 16, 1, channels, sample_rate, sample_rate * block, block, 16)
    header += b"data" + struct.pack("<I", len(pcm))
    return header + pcm


def float_to_pcm16(samples: np.ndarray) -> bytes:
    """Floats in [-1, 1) back to 16-bit little-endian samples."""
    scaled = np.clip(np.round(np.asarray(samples, dtype=np.float64) * 32768.0), -32768, 32767)
    return scaled.astype("<i2").tobytes()

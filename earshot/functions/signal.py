"""Signal maths for one window or clip: downmix, resampling, log-mel spectrogram, features.

All functions are vectorised NumPy and act on one signal; the operators apply
them inside Arrow batches.

Spectrogram settings: a periodic Hann window of 2048 samples every 512 samples,
centred by padding 1024 zeros on each side (188 frames for 4 s at 24 kHz);
power is the squared magnitude of the 2048-point transform; 96 triangular bands
of unit peak whose 98 edge and centre points are equally spaced on
``mel = 2595 * log10(1 + f / 700)`` from 0 to 12,000 Hz; value ``ln(1 + power)``.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

TARGET_RATE = 24000
CLIP_SECS = 4.0
N_MELS = 96
N_FFT = 2048
HOP = 512
F_MAX = 12000.0


def downmix(samples: np.ndarray, channels: int) -> np.ndarray:
    """Mean over channels of interleaved samples; mono is returned unchanged."""
    x = np.asarray(samples, dtype=np.float32)
    if channels <= 1:
        return x
    frames = len(x) // channels
    return x[: frames * channels].reshape(frames, channels).mean(axis=1, dtype=np.float64).astype(np.float32)


def resampled_length(n: int, rate: int, target: int = TARGET_RATE) -> int:
    return -(-n * target // rate)


def resample(x: np.ndarray, rate: int, target: int = TARGET_RATE) -> np.ndarray:
    """Band-limited resampling of one signal, flat up to the lower of the two Nyquist frequencies.

    Output sample ``k`` is the signal at time ``k / target``; there are
    ``ceil(n * target / rate)`` of them.  The signal counts as silent outside its
    samples.  It is padded with zeros to a length that both rates divide evenly,
    so the spectrum can be cut or extended without any drift in time.
    """
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    if rate == target or n == 0:
        return x.astype(np.float32)
    common = math.gcd(rate, target)
    up, down = target // common, rate // common
    # At least as much silence as signal keeps its end from reaching its start.
    blocks = _smooth_size(-(-2 * n // down))
    before, after = blocks * down, blocks * up
    spectrum = np.fft.rfft(x, before)
    kept = np.zeros(after // 2 + 1, dtype=np.complex128)
    limit = min(before, after) // 2
    kept[: limit + 1] = spectrum[: limit + 1]
    if before < after:
        kept[limit] /= 2  # shared with its mirror image, which the longer spectrum holds too
    return (np.fft.irfft(kept, after)[: resampled_length(n, rate, target)] * (after / before)).astype(np.float32)


def _smooth_size(least: int) -> int:
    """The smallest even number from ``least`` on that is 1, 3, 5 or 9 times a power of two; transforms of it are fast."""
    return min(odd << max(1, (-(-least // odd) - 1).bit_length()) for odd in (1, 3, 5, 9))


def _hz_to_mel(f):
    return 2595.0 * np.log10(1.0 + np.asarray(f, dtype=np.float64) / 700.0)


def _mel_to_hz(m):
    return 700.0 * (10.0 ** (np.asarray(m, dtype=np.float64) / 2595.0) - 1.0)


@lru_cache(maxsize=8)
def mel_filterbank(n_mels: int = N_MELS, n_fft: int = N_FFT, rate: int = TARGET_RATE, f_max: float = F_MAX) -> np.ndarray:
    """Triangular filters of unit peak, shape (n_mels, n_fft // 2 + 1)."""
    points = _mel_to_hz(np.linspace(0.0, _hz_to_mel(f_max), n_mels + 2))
    freqs = np.arange(n_fft // 2 + 1) * rate / n_fft
    lo, centre, hi = points[:-2, None], points[1:-1, None], points[2:, None]
    rising = (freqs[None, :] - lo) / (centre - lo)
    falling = (hi - freqs[None, :]) / (hi - centre)
    return np.maximum(0.0, np.minimum(rising, falling))


@lru_cache(maxsize=2)
def _hann(n: int) -> np.ndarray:
    return 0.5 - 0.5 * np.cos(2.0 * math.pi * np.arange(n) / n)


def n_frames(n_samples: int, hop: int = HOP) -> int:
    return 1 + n_samples // hop


def log_mel(x: np.ndarray, n_mels: int = N_MELS, rate: int = TARGET_RATE) -> np.ndarray:
    """Log-mel spectrogram of one signal, shape (n_mels, frames)."""
    x = np.asarray(x, dtype=np.float64)
    padded = np.pad(x, (N_FFT // 2, N_FFT // 2))
    count = 1 + (len(padded) - N_FFT) // HOP
    frames = np.lib.stride_tricks.sliding_window_view(padded, N_FFT)[::HOP][:count]
    power = np.abs(np.fft.rfft(frames * _hann(N_FFT), axis=1)) ** 2
    bands = mel_filterbank(n_mels, N_FFT, rate) @ power.T
    return np.log1p(bands)


def fit_frames(mel: np.ndarray, width: int) -> np.ndarray:
    """Copy a spectrogram into a zero-filled (bands, width) array; extra frames drop."""
    out = np.zeros((mel.shape[0], width), dtype=np.float32)
    keep = min(width, mel.shape[1])
    out[:, :keep] = mel[:, :keep]
    return out


def band_statistics(mel: np.ndarray) -> np.ndarray:
    """Model input: each band's mean then each band's standard deviation over frames."""
    return np.concatenate([mel.mean(axis=1), mel.std(axis=1)]).astype(np.float64)


def window_features(samples: np.ndarray, channels: int, rate: int, clip_secs: float = CLIP_SECS,
                    n_mels: int = N_MELS, target: int = TARGET_RATE) -> np.ndarray:
    """The fused transformation shared by training and detection.

    Mono, resampled to ``target``, brought to ``clip_secs`` (zero-filled or cut),
    log-mel, then band statistics.
    """
    mono = downmix(samples, channels)
    y = resample(mono, rate, target)
    width = n_frames(int(round(clip_secs * target)))
    mel = fit_frames(log_mel(y, n_mels, target), width)
    return band_statistics(mel)

"""WAV header rules and signal laws, checked on signals built here."""

import struct

import numpy as np
import pytest

from earshot.functions import signal, wav


def make_wav(frames, rate=8000, channels=1, extra=b"", fmt_code=1, bits=16, data_size=None, truncate=0):
    pcm = wav.float_to_pcm16(np.asarray(frames, dtype=np.float64).ravel())
    size = len(pcm) if data_size is None else data_size
    fmt = struct.pack("<HHIIHH", fmt_code, channels, rate, rate * 2 * channels, 2 * channels, bits)
    body = b"WAVE" + b"fmt " + struct.pack("<I", 16) + fmt + extra + b"data" + struct.pack("<I", size) + pcm
    out = b"RIFF" + struct.pack("<I", len(body)) + body
    return out[: len(out) - truncate] if truncate else out


def test_plain_header():
    h = wav.read_header(make_wav(np.zeros(800), 8000, 1))
    assert (h.sample_rate, h.channels, h.frames, h.data_start, h.error) == (8000, 1, 800, 44, None)


def test_extra_chunk_with_odd_size_is_skipped():
    extra = b"LIST" + struct.pack("<I", 5) + b"abcde" + b"\0"
    h = wav.read_header(make_wav(np.zeros((100, 2)), 16000, 2, extra=extra))
    assert (h.sample_rate, h.channels, h.frames, h.error) == (16000, 2, 100, None)
    assert h.data_start == 44 + 14


@pytest.mark.parametrize("kwargs,reason", [
    (dict(fmt_code=3), "PCM"),
    (dict(bits=8), "bits"),
    (dict(truncate=10), "shorter"),
    (dict(data_size=3), "whole number"),
])
def test_unreadable(kwargs, reason):
    h = wav.read_header(make_wav(np.zeros(100), **kwargs))
    assert h.frames is None and reason in h.error


def test_not_audio_and_empty():
    assert wav.read_header(b"not audio").error
    assert wav.read_header(b"").error


def test_valid_header_without_frames_is_readable():
    h = wav.read_header(make_wav(np.zeros(0)))
    assert h.error is None and h.frames == 0


def test_prefix_asks_for_more_when_header_runs_past_it():
    extra = b"JUNK" + struct.pack("<I", 6000) + b"\0" * 6000
    data = make_wav(np.zeros(10), extra=extra)
    first = wav.read_header(data[:4096], len(data))
    assert first.need_more
    full = wav.read_header(data, len(data))
    assert full.frames == 10 and full.error is None


def test_pcm_round_trip():
    x = np.array([0.0, 0.5, -0.5, -1.0, 0.25])
    assert np.allclose(wav.pcm16_to_float(wav.float_to_pcm16(x)), x)


@pytest.mark.parametrize("rate", [8000, 16000, 22050, 44100, 48000])
def test_resample_keeps_tone_frequency(rate):
    n = 4 * rate - 3
    f = 0.4 * min(rate, 24000) / 2
    x = np.sin(2 * np.pi * f * np.arange(n) / rate)
    y = signal.resample(x, rate)
    assert len(y) == -(-n * 24000 // rate)
    ref = np.sin(2 * np.pi * f * np.arange(len(y)) / 24000)
    inner = slice(240, len(y) - 240)
    err = np.sqrt(np.mean((y[inner] - ref[inner]) ** 2)) / np.sqrt(np.mean(ref[inner] ** 2))
    assert err < 0.02


def test_resample_attenuates_above_new_nyquist():
    rate = 48000
    x = np.sin(2 * np.pi * 15000 * np.arange(4 * rate) / rate)
    y = signal.resample(x, rate)
    assert 20 * np.log10(np.sqrt(np.mean(y[240:-240] ** 2)) / np.sqrt(0.5)) < -20


def test_unchanged_at_target_rate():
    x = np.random.default_rng(1).normal(size=1000).astype(np.float32)
    assert np.array_equal(signal.resample(x, 24000), x)


def test_mel_shape_and_tone_band():
    x = np.sin(2 * np.pi * 1000 * np.arange(96000) / 24000)
    mel = signal.log_mel(x)
    assert mel.shape == (96, 188)
    centres = 700 * (10 ** (np.linspace(0, 2595 * np.log10(1 + 12000 / 700), 98) / 2595) - 1)[1:-1]
    assert abs(int(np.argmax(mel.mean(axis=1))) - int(np.argmin(abs(centres - 1000)))) <= 1


def test_silence_is_zero_and_fit_pads_with_silence():
    mel = signal.log_mel(np.zeros(24000))
    assert np.all(mel == 0)
    fitted = signal.fit_frames(np.ones((96, 50)), 188)
    assert fitted.shape == (96, 188) and fitted[:, 50:].sum() == 0 and fitted[:, :50].min() == 1


def test_downmix_is_channel_mean():
    x = np.array([1.0, 0.0, 0.5, 0.5, -1.0, 1.0], dtype=np.float32)
    assert np.allclose(signal.downmix(x, 2), [0.5, 0.5, 0.0])
    assert np.array_equal(signal.downmix(x, 1), x)


@pytest.mark.parametrize("rate", [8000, 16000, 22050, 44100])
def test_spectrogram_equals_that_of_exact_interpolation(rate):
    n = rate // 4
    x = np.random.default_rng(rate).normal(scale=0.1, size=n)
    # The sum of sinc functions, one per sample; for lower target rates each is as wide as the target's.
    width = min(1.0, 24000 / rate)
    times = np.arange(signal.resampled_length(n, rate)) * rate / 24000
    exact = width * np.sinc(width * (times[:, None] - np.arange(n))) @ x
    inner = slice(4, -4)
    apart = abs(signal.log_mel(signal.resample(x, rate)) - signal.log_mel(exact))
    assert apart[:, inner].max() < 0.05

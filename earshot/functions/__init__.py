"""Column expressions and per-signal helpers (WAV codec, DSP) used by the operators."""

"""Tests for texts much longer than the slices that tasks process. All texts are synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from shopsift.llm import texts
from shopsift.llm.fingerprints import fingerprints_of
from shopsift.llm.language import ngram_profiles
from tests.llm.corpus import make_text_batch, generate_prose


@pytest.mark.parametrize("describe", [fingerprints_of, ngram_profiles])
@pytest.mark.parametrize("stretch", [1, 5, 64])
def test_results_are_independent_of_slice_size(monkeypatch, describe, stretch):
    batch = make_text_batch(
        None,
        generate_prose(1, 40),
        "",
        "a",
        "é🙂",
        "ha " * 50,
        generate_prose(2, 9),
        "",
    )
    expected = describe(batch)
    monkeypatch.setattr(texts, "SLICE_BYTES", stretch)
    assert np.array_equal(describe(batch), expected)


@pytest.mark.parametrize("describe", [fingerprints_of, ngram_profiles])
def test_peak_memory_does_not_grow_with_text_length(describe):
    def measure_peak_memory(batch):
        tracemalloc.start()
        try:
            describe(batch)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    text = generate_prose(1, 200_000)
    assert measure_peak_memory(make_text_batch(text * 8)) < 1.2 * measure_peak_memory(
        make_text_batch(text)
    )

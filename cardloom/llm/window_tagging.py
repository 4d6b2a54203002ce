"""Sliding-window sequence tagging for texts of any length, using a fixed-length model.

Every character is covered by at least one window, and each window is decoded. Overlapping windows
may disagree, so any region where a window predicts a span is decoded again as a whole, using each
character's emissions from the window in which it is most central. A region may cross any number of
windows.
"""

from typing import NamedTuple

import numpy as np

from cardloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from cardloom.llm.bilstm_crf import Tagger
from cardloom.llm.text import Spans, find_class_runs

WINDOW, MARGIN = 256, 16
PADDING = ord("\n")
_STRIDE = WINDOW - 2 * MARGIN
_WINDOW_BATCH_SIZE = 768


class TaggedSpans(NamedTuple):
    rows: np.ndarray
    tags: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tag_texts(tagger: Tagger, symbols: RaggedArray) -> TaggedSpans:
    """Return each text's tagged spans in order, independent of the other texts in the batch."""
    # Pad each text by at least a margin, to a multiple of the stride, so no window spans two texts.
    offsets = lengths_to_offsets(-(-(symbols.lengths + MARGIN) // _STRIDE) * _STRIDE)
    positions = concat_ranges(offsets[:-1], symbols.lengths)
    padded = np.full(offsets[-1] + 2 * MARGIN, PADDING, np.uint8)
    padded[MARGIN:][positions] = symbols.values
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::_STRIDE]

    stitched_emissions = np.empty((_STRIDE, len(tagger.bias), len(windows)), np.float32)
    is_candidate = np.zeros(len(padded), bool)
    for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        emissions = tagger.emissions(np.ascontiguousarray(windows[batch].T))
        stitched_emissions[:, :, batch] = emissions[MARGIN:-MARGIN]
        steps, window_indices = np.nonzero(tagger.best_tags(emissions))
        for shift in range(-MARGIN, MARGIN + 1):
            is_candidate.put(
                (batch_start + window_indices) * _STRIDE + steps + shift,
                True,
                mode="clip",
            )

    in_text = np.zeros(offsets[-1], bool)
    in_text[positions] = True
    tags = _reconcile_tags(
        tagger,
        stitched_emissions,
        find_class_runs(is_candidate[MARGIN:-MARGIN] & in_text, offsets),
    )
    spans = find_class_runs(tags, offsets)
    rows = offsets_to_row_indices(spans.offsets)
    text_starts = offsets[rows]
    return TaggedSpans(
        rows, tags[spans.starts], spans.starts - text_starts, spans.ends - text_starts
    )


def _reconcile_tags(
    tagger: Tagger, stitched_emissions: np.ndarray, regions: Spans
) -> np.ndarray:
    """Decode the regions in batches bucketed by length, returning one tag per position."""
    tags = np.zeros(_STRIDE * stitched_emissions.shape[-1], np.uint8)
    outside_emissions = np.where(np.arange(len(tagger.bias)) == 0, 0, -1e4).astype(
        np.float32
    )
    padded_sizes = 2 ** np.frexp(regions.ends - regions.starts + 1)[1]
    for size in np.unique(padded_sizes):
        starts = regions.starts[padded_sizes == size]
        ends = regions.ends[padded_sizes == size]
        positions = starts + np.arange(-1, size - 1)[:, None]
        in_region = (positions >= starts) & (positions < ends)
        window_indices, steps = np.divmod(positions[in_region], _STRIDE)
        emissions = np.tile(outside_emissions, (*positions.shape, 1))
        emissions[in_region] = stitched_emissions[steps, :, window_indices]
        tags[positions[in_region]] = tagger.best_tags(emissions.mT)[in_region]
    return tags

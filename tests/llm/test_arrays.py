from itertools import chain

import numpy as np
import pytest

from stocktide.llm.arrays import lengths_to_offsets, pad_segments, take_segments

RUNS = [[7, 8], [], [9], []]


def flatten_runs(runs):
    return np.array(list(chain(*runs)), np.int32), np.array(
        list(map(len, runs)), np.int64
    )


@pytest.mark.parametrize(
    ("runs", "gaps", "expected"),
    [
        (RUNS, [1, 0, 2, 0, 1], [-1, 7, 8, -1, -1, 9, -1]),
        ([], [2], [-1, -1]),
        ([[]], [0, 0], []),
    ],
)
def test_pads_before_between_and_after_segments(runs, gaps, expected):
    assert pad_segments(*flatten_runs(runs), np.array(gaps), -1).tolist() == expected


@pytest.mark.parametrize(
    ("runs", "chosen"), [(RUNS, [2, 1, 0, 0]), (RUNS, [1, 3]), ([], [])]
)
def test_take_segments_supports_unordered_and_repeated_indices(runs, chosen):
    values, lengths = flatten_runs(runs)
    selected, offsets = take_segments(
        values, lengths_to_offsets(lengths), np.array(chosen, np.int32)
    )
    actual = [selected[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [runs[index] for index in chosen]

"""Best label sequences of many texts at once."""

from __future__ import annotations

import numpy as np


def best_labels(scores: np.ndarray, firsts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The label of every word on the best path of its text.

    ``scores[i, k]`` is the score of label k for word i, ``firsts`` says where each text begins, and
    ``transitions[j, k]`` is added where label k follows label j. Texts advance together, one word a step.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = firsts[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    labels = np.zeros(len(scores), np.int8)
    if not longest:
        return labels
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    # one row per label, so that every operation runs along the texts
    best = scores[begins[: active[0]]].T.astype(np.float64)
    before = np.zeros((len(scores), len(transitions)), np.int8)
    steps = transitions[:, :, None].astype(np.float64)
    for t in range(1, longest):
        n = active[t]
        rows = begins[:n] + t
        reached, source = best[0, :n] + steps[0], np.zeros((len(steps), n), np.int8)
        for j in range(1, len(steps)):
            other = best[j, :n] + steps[j]
            np.copyto(source, j, where=other > reached)
            np.maximum(reached, other, out=reached)
        before[rows] = source.T
        best[:, :n] = reached + scores[rows].T
    label = best.argmax(0)
    for t in range(longest - 1, -1, -1):
        rows = begins[: active[t]] + t
        labels[rows] = label[: len(rows)]
        label[: len(rows)] = before[rows, label[: len(rows)]]
    return labels

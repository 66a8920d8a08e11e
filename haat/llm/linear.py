"""Linear scorers over hashed character sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from haat.llm.words import TextSlice, mix, text_slices

BUCKETS = 8192


class HashedGrams:
    """A text's share of each hashed run of two and of three bytes.

    ``classes`` maps every byte to the byte it counts as; a run counts if the byte it starts
    with does not map to 0."""

    def __init__(self, classes: np.ndarray):
        self.classes = classes.astype(np.uint32)
        codes = np.arange(1 << 16, dtype=np.uint64)
        self.mixed = (mix(codes + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int32)

    def buckets(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket of the two-byte and the three-byte run at each position, and which count."""
        code = np.r_[self.classes[part.data], np.zeros(2, np.uint32)]
        two = code[:-2] | code[1:-1] << 8
        counts = code[:-2] > 0
        for back in (1, 2):  # a run ends within its text
            counts[np.maximum(part.offsets[1:] - back, part.offsets[:-1])[np.diff(part.offsets) > 0]] = False
        return self.mixed[two], self.mixed[(two * 31 + code[2:] * 0x9E5) & 0xFFFF], counts

    def shares(self, texts: pa.Array) -> np.ndarray:
        """One row of bucket shares for each text; zeros if nothing counts."""
        rows = []
        for part in text_slices(texts):
            two, three, counts = self.buckets(part)
            for a, b in zip(part.offsets, part.offsets[1:]):
                use = counts[a:b]
                total = np.bincount(two[a:b][use], minlength=BUCKETS) + np.bincount(three[a:b][use], minlength=BUCKETS)
                rows.append((total / max(1, total.sum())).astype(np.float32))
        return np.array(rows, np.float32).reshape(-1, BUCKETS)

    def scores(self, part: TextSlice, weights: np.ndarray) -> np.ndarray:
        """``shares @ weights`` for the texts of a slice; ``weights``: a column for each scorer."""
        two, three, counts = self.buckets(part)
        starts, filled = part.offsets[:-1], np.diff(part.offsets) > 0
        out = np.zeros((len(starts), weights.shape[1]))
        if filled.any():
            size = np.maximum(1, 2 * np.add.reduceat(counts, starts[filled], dtype=np.int64))
            for k in range(weights.shape[1]):
                own = np.ascontiguousarray(weights[:, k])
                out[filled, k] = np.add.reduceat((own[two] + own[three]) * counts, starts[filled], dtype=np.float64) / size
        return out


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, hinge: bool = False) -> np.ndarray:
    """Weights of a linear scorer, the constant last, by Newton steps with conjugate gradients.

    ``target``: 0 to 1 (between them for uncertain labels).  ``hinge``: a support vector
    machine with squared hinge loss, else logistic regression.  Columns are scaled to unit
    deviation for the penalty on squared weights."""
    if not len(features):
        return np.zeros(features.shape[1] + 1)
    mean = features.mean(0, dtype=np.float64)
    spread = np.sqrt(np.maximum(0, np.einsum("ij,ij->j", features, features) / len(features) - mean ** 2))
    scale = np.where(spread > 1e-7, 1 / np.maximum(spread, 1e-5), 0)
    project = lambda v: features @ (v[:-1] * scale).astype(np.float32) - mean @ (v[:-1] * scale) + v[-1]
    gather = lambda r: np.r_[scale * (r.astype(np.float32) @ features - mean * r.sum()), r.sum()]
    ridge = np.r_[np.full(features.shape[1], penalty), 1e-3]
    sign = 2 * target - 1

    def state(margin: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        if hinge:
            short = np.maximum(0, 1 - sign * margin)
            return (short ** 2).sum(), -2 * sign * short, 2.0 * (short > 0)
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return (np.logaddexp(0, margin) - target * margin).sum(), chance - target, chance * (1 - chance)

    w = np.zeros(features.shape[1] + 1)
    loss, slope, bend = state(project(w))
    for _ in range(12):
        gradient = gather(slope) + ridge * w
        step, rest = np.zeros_like(w), -gradient
        way, size = rest.copy(), rest @ rest
        for _ in range(25):
            if size < 1e-6 * (gradient @ gradient) or size == 0:
                break
            curve = gather(bend * project(way)) + ridge * way
            length = size / (way @ curve)
            step, rest = step + length * way, rest - length * curve
            before, size = size, rest @ rest
            way = rest + size / before * way
        total, share = loss + (ridge * w * w).sum() / 2, 1.0
        while share > 1e-3:
            new = w + share * step
            loss, slope, bend = state(project(new))
            if loss + (ridge * new * new).sum() / 2 <= total:
                break
            share /= 2
        if np.abs(new - w).max() < 1e-4:
            break
        w = new
    return np.r_[w[:-1] * scale, w[-1] - mean @ (w[:-1] * scale)]

"""Context-tree weighting over bytes with counts from a whole corpus.

Each byte is eight binary decisions. For every decision a tree of contexts, the
last 0 to ``DEPTH`` bytes, holds how often a 0 and a 1 followed. A node's own
estimate is Krichevsky-Trofimov's; it is weighed against its children's by how
well either would have coded the training data, so each decision mixes all
depths. A context that never occurred has no say.

Runs of ``DEPTH + 1`` bytes are held as integers: from the top the context from its last byte
backwards, then the next byte. So sorted runs keep contexts together that end alike.
Contexts of two bytes and more are worked out for all runs that share the last
two context bytes at once; the two levels above are tables of fixed size (``Roots``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 7  # with the next byte, 64 bits
NODES = 1 << 16


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by 8 where it is exact to 1e-12."""
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


_HALVES, _WHOLES = (_log_gamma(np.arange(1 << 12) + x) for x in (0.5, 1.0))  # most nodes have few counts


def _log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to that many zeros and ones in sequence."""
    n = zeros + ones
    few = np.where(n < len(_WHOLES), [zeros, ones, n], 0).astype(np.int64)
    found = _HALVES[few[0]] + _HALVES[few[1]] - np.log(np.pi) - _WHOLES[few[2]]
    many = n >= len(_WHOLES)
    found[many] = _log_gamma(zeros[many] + 0.5) + _log_gamma(ones[many] + 0.5) - np.log(np.pi) - _log_gamma(n[many] + 1)
    return found


def _own_share(evidence: np.ndarray, split: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against its children's."""
    return 1 / (1 + np.exp(np.clip(split - evidence, -700, 700)))


def text_runs(text: bytes) -> np.ndarray:
    """One run for every byte of the text and for its end, which counts as a zero byte; zero bytes precede it."""
    codes, n = np.frombuffer(b"\0" * (DEPTH + 1) + text + b"\0", np.uint8), len(text) + 1
    before = np.ndarray(n, "<u8", codes, strides=(1,))  # the 8 bytes before each byte, the last of them on top
    return before & np.uint64(0xFFFFFFFFFFFFFF00) | codes[DEPTH + 1:]


@dataclass
class Roots:
    """Counts and children's weighted evidence of all nodes with a context of one byte, by context and bits so far."""
    zeros: np.ndarray
    ones: np.ndarray
    split: np.ndarray


@dataclass
class Level:
    """The nodes whose contexts have one length, in order, and the node of each node one byte deeper (or of each run)."""
    parent: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    evidence: np.ndarray
    split: np.ndarray | None
    weighted: np.ndarray


def _levels(runs: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Level]]:
    """The trees that decide bit k from the top, from the deepest contexts to those of two bytes.

    Takes sorted runs. Returns the order in which levels hold them, their bits, the place of each
    two-byte context among ``Roots``, and the levels. Each level is worked out from the nodes of the one below.
    """
    so_far = (runs & np.uint64(0xFF)) >> np.uint64(8 - k)
    order = np.argsort(so_far.astype(np.uint8), kind="stable")
    keys = (runs >> np.uint64(8) | so_far << np.uint64(56))[order]  # the first k bits of the next byte, then the context
    bit = ((runs[order] >> np.uint64(7 - k)) & np.uint64(1)).astype(bool)
    ones = np.where(bit, counts[order], 0.0)
    zeros, below, levels = counts[order] - ones, None, []
    for depth in range(DEPTH, 1, -1):
        starts = np.ones(len(keys), bool)
        starts[1:] = (keys[1:] ^ keys[:-1]) >> np.uint64(8 * (DEPTH - depth)) > 0
        at = np.flatnonzero(starts)
        zeros, ones, keys = np.add.reduceat(zeros, at), np.add.reduceat(ones, at), keys[at]
        evidence = _log_evidence(zeros, ones)
        split = None if below is None else np.add.reduceat(below, at)
        below = evidence if split is None else np.logaddexp(evidence, split) - np.log(2)
        levels.append(Level(np.cumsum(starts) - 1, zeros, ones, evidence, split, below))
    node = (keys >> np.uint64(40) & np.uint64(0xFF00) | keys >> np.uint64(56) | np.uint64(1 << k)).astype(np.int64)
    return order, bit, node, levels


def root_sums(runs: np.ndarray, counts: np.ndarray) -> Roots:
    """What these sorted runs add to the tables of one-byte contexts; sums over all runs make ``Roots``."""
    roots = Roots(*[np.zeros(NODES) for _ in range(3)])
    for k in range(8 if len(runs) else 0):
        _, _, node, levels = _levels(runs, counts, k)
        for total, part in ((roots.zeros, levels[-1].zeros), (roots.ones, levels[-1].ones), (roots.split, levels[-1].weighted)):
            total += np.bincount(node, part, NODES)
    return roots


def _deeper(path: tuple, zeros: np.ndarray, ones: np.ndarray, own: np.ndarray | float) -> tuple:
    """Follows paths from the root by one node: the chance of a 1 if the path ends there, and for longer paths what
    the nodes so far add to it and the weight they leave to others. Unseen nodes change nothing."""
    chance, added, left = path
    estimate = (ones + 0.5) / (zeros + ones + 1)
    return np.where(zeros + ones > 0, added + left * estimate, chance), added + left * own * estimate, left * (1 - own)


def log_probabilities(runs: np.ndarray, counts: np.ndarray, roots: Roots) -> np.ndarray:
    """Natural log probability of each run's last byte after the others.

    ``runs`` are sorted, distinct and hold all training runs with the same last two context bytes; those not seen in
    training have a count of 0.
    """
    evidence = _log_evidence(roots.zeros, roots.ones)
    weighted = np.where(roots.zeros + roots.ones > 0, np.logaddexp(evidence, roots.split) - np.log(2), 0)
    top = Roots(*[x.reshape(256, 256).sum(0) for x in (roots.zeros, roots.ones, weighted)])
    path = _deeper((0.5, 0.0, 1.0), top.zeros, top.ones, _own_share(_log_evidence(top.zeros, top.ones), top.split))
    root_paths = _deeper(tuple(np.tile(x, 256) for x in path), roots.zeros, roots.ones, _own_share(evidence, roots.split))
    total = np.zeros(len(runs))
    for k in range(8 if len(runs) else 0):
        order, bit, node, levels = _levels(runs, counts, k)
        path = tuple(x[node] for x in root_paths)
        while levels:
            level = levels.pop()
            own = 1.0 if level.split is None else _own_share(level.evidence, level.split)
            path = tuple(x[level.parent] for x in _deeper(path, level.zeros, level.ones, own))
        total[order] += np.log(np.where(bit, path[0], 1 - path[0]))
    return total

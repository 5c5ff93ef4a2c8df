"""A byte-level language model by context-tree weighting, fitted on counts of byte sequences.

Each byte is eight binary decisions. For every context of up to ``depth`` preceding bytes, a decision has a
Krichevsky-Trofimov estimate from its counts alone. Going from the longest contexts to the empty one, each
context's evidence is weighed against that of its extensions, half and half beforehand; the resulting weights
mix the estimates of all depths. A symbol that a context has never seen gets its share of what the context's
seen symbols leave, divided as the next shorter context divides it, so that probabilities still add up to one.
"""

from __future__ import annotations

import numpy as np

from sheetfold.llm.keytable import KeyTable
from sheetfold.llm.textbytes import Block

DEPTH = 5
END = 0

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE = np.uint64(8)
# Tags of table keys above the 48 bits of a byte sequence: one per depth for symbols, one for contexts.
_TAG, _CONTEXTS = np.uint64(48), 16


def sequences(block: Block, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of every byte and of each text's end: the byte with the ``depth`` bytes before it.

    A-Z count as a-z. Before a text's start lie zero bytes, and its end is one more zero byte.
    """
    n = len(block.bounds) - 1
    lengths = np.diff(block.bounds)
    text = np.repeat(np.arange(n), lengths + 1)
    data = np.zeros(len(block.data) + depth * (n + 1), np.uint64)
    starts = block.bounds[:-1] + depth * np.arange(1, n + 1)
    at = np.arange(len(text)) + np.repeat(starts - (block.bounds[:-1] + np.arange(n)), lengths + 1)
    inside = np.ones(len(text), bool)
    inside[block.bounds[1:] + np.arange(n)] = False
    data[at[inside]] = _LOWER[block.data]
    data = np.append(data, np.uint64(0))
    code = np.zeros(len(data), np.uint64)
    for back in range(depth, -1, -1):
        code <<= _BYTE
        code[back:] |= data[: len(data) - back]
    return text, code[at]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers (Stirling's series after seven steps up)."""
    steps = np.log(x)
    for k in range(1, 7):
        steps += np.log(x + k)
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - steps


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of so many zeros and ones under the Krichevsky-Trofimov estimate."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def by_depth(code: np.ndarray, count: np.ndarray, depths: range) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Codes and counts for each of ``depths``, from those of sequences at least as long."""
    found = [summed(code & np.uint64((1 << 8 * (d + 1)) - 1), count) for d in depths]
    return [codes for codes, _ in found], [counts for _, counts in found]


def _rise(codes: list[np.ndarray], counts: list[np.ndarray], bit: int, first: int, below: list[np.ndarray] | None) -> tuple:
    """Nodes for one bit of the last byte, from the longest contexts to those of ``first`` bytes.

    Gives, by depth, the nodes, the node and bit of each code, the tallies, the parents and the chances to stop; and
    the weighted evidence of the shortest contexts.
    """
    nodes, member, tallies = [], [], []
    for code, count in zip(codes, counts, strict=True):
        node = code >> np.uint64(8 - bit)
        start = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        one = (code >> np.uint64(7 - bit)) & np.uint64(1) == 1
        nodes.append(node[start])
        member.append((np.cumsum(np.append(True, node[1:] != node[:-1])) - 1, one))
        tallies.append((np.add.reduceat(count * ~one, start), np.add.reduceat(count * one, start)))
    shorter = [node & np.uint64((1 << (8 * (d - 1) + bit)) - 1) if d else None for d, node in enumerate(nodes, first)]
    parents = [shorter[0], *[np.searchsorted(nodes[d - 1], shorter[d]) for d in range(1, len(codes))]]
    stop: list[np.ndarray] = [np.ones(len(x)) for x in nodes]
    weighted = _evidence(*tallies[-1])
    if below is not None:
        own, weighted = weighted, np.logaddexp(weighted, below[bit]) - np.log(2)
        stop[-1] = np.exp(own - weighted) / 2
    for d in range(len(codes) - 2, -1, -1):
        own, size = _evidence(*tallies[d]), len(nodes[d])
        # Occurrences whose longer context is not among the codes count as one more extension.
        rest = [t - np.bincount(parents[d + 1], c, size) for t, c in zip(tallies[d], tallies[d + 1], strict=True)]
        split = np.bincount(parents[d + 1], weighted, size) + _evidence(*rest)
        weighted = np.logaddexp(own, split) - np.log(2)
        stop[d] = np.exp(own - weighted) / 2
    return nodes, member, tallies, parents, stop, weighted


def branch_evidence(codes: list[np.ndarray], counts: list[np.ndarray], first: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each bit, the nodes one byte shorter than ``first`` and the evidence that these branches add to them."""
    found = []
    for bit in range(8):
        *_, parents, _, weighted = _rise(codes, counts, bit, first, None)
        found.append(summed(parents[0], weighted))
    return found


def _weigh(codes: list[np.ndarray], counts: list[np.ndarray], below: list[np.ndarray] | None, trunk: ContextTree | None) -> tuple[list, list]:
    """Log probability of the last byte of each code given the others, for codes of every depth.

    Also gives, for each bit, the deepest nodes with what they pass on to longer contexts.
    """
    result, passed = [np.zeros(len(c)) for c in codes], []
    for bit in range(8):
        nodes, member, tallies, parents, stop, _ = _rise(codes, counts, bit, trunk.depth + 1 if trunk else 0, below)
        mixed, left = np.zeros(len(nodes[0])), np.ones(len(nodes[0]))
        if trunk:
            node, *carried = trunk.passed[bit]
            mixed, left = (x[np.searchsorted(node, parents[0])] for x in carried)
        for d, (zeros, ones) in enumerate(tallies):
            if d:
                mixed, left = mixed[parents[d]], left[parents[d]]
            estimate = (ones + 0.5) / (zeros + ones + 1)
            chance = mixed + left * estimate
            at, one = member[d]
            result[d] += np.log(np.where(one, chance[at], 1 - chance[at]))
            mixed, left = mixed + left * stop[d] * estimate, left * (1 - stop[d])
        passed.append((nodes[-1], mixed, left))
    return result, passed


class ContextTree:
    """Scores texts with the weighted estimates of all context depths.

    A large tree is held in pieces: a trunk of short contexts, and branches, each with all longer contexts that end
    in the same bytes. The trunk needs the evidence of all branches, and a branch needs the trunk; the estimates are
    those of the whole tree.
    """

    def __init__(self, codes: list[np.ndarray], counts: list[np.ndarray], below: list[np.ndarray] | None = None, trunk: ContextTree | None = None):
        """``codes[d]``: sorted sequences of d context bytes and a symbol; each one's end is in ``codes[d - 1]``.

        With a ``trunk``, the codes begin one byte deeper than it ends. ``below``: for each bit, the evidence of the
        branches for each of the deepest nodes, in order.
        """
        self._trunk, self._first = trunk, trunk.depth + 1 if trunk else 0
        self.depth, keys, values = self._first + len(codes) - 1, [], []
        chances, self.passed = _weigh(codes, counts, below, trunk) if len(codes[0]) else ([], [])
        self._unseen = -np.log(256)
        last = trunk.last if trunk else None
        for d, (code, chance) in enumerate(zip(codes, chances, strict=False), self._first):
            keys.append(code | np.uint64(d) << _TAG)
            values.append(chance)
            context = code >> _BYTE
            first = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
            seen = np.add.reduceat(np.exp(chance), first)
            if last:
                shorter = np.exp(last[1][np.searchsorted(last[0], code & np.uint64((1 << 8 * d) - 1))])
                share = np.log(np.maximum(1 - seen, 1e-12) / np.maximum(1 - np.add.reduceat(shorter, first), 1e-12))
                keys.append(context[first] | np.uint64(d + _CONTEXTS) << _TAG)
                values.append(share)
            else:
                self._unseen = float(np.log(max(1 - seen[0], 1e-12) / max(256 - len(code), 1)))
            last = code, chance
        self.last = last
        empty = [np.zeros(0, np.uint64)], [np.zeros(0)]
        self._table = KeyTable(np.concatenate(keys or empty[0]), np.concatenate(values or empty[1]).astype(np.float32))

    def log_chances(self, code: np.ndarray) -> np.ndarray:
        """Natural log probability of each sequence's last byte given those before it."""
        total, left = np.zeros(len(code)), np.arange(len(code))
        for d in range(self.depth, self._first - 1, -1):
            code = code & np.uint64((1 << 8 * (d + 1)) - 1)
            found = self._table(code | np.uint64(d) << _TAG, np.nan)
            known = ~np.isnan(found)
            total[left[known]] += found[known]
            left, code = left[~known], code[~known]
            if d and len(left):
                total[left] += self._table(code >> _BYTE | np.uint64(d + _CONTEXTS) << _TAG, 0.0)
        total[left] += self._trunk.log_chances(code) if self._trunk else self._unseen
        return total

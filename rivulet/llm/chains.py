"""Recursions over chains of hidden states, run over many texts at once.

All texts of a piece lie behind each other in one array. The array is cut into equal
blocks that advance together, one array operation per step; a block first finds what it
does to any state it is entered with, then all blocks learn their true entry state. The
result is that of the plain step-by-step recursion, whatever the lengths of the texts.
"""

from __future__ import annotations

import numpy as np


def filtered(step: np.ndarray, start: np.ndarray, emit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The scaled forward recursion.

    ``step[i, j]`` weighs going from state i to j, ``start`` the state of a text's first
    token, ``emit[t]`` the states of token t; ``first`` marks the first token of each text.
    Returns the normalised state of each token given the tokens so far, and the factor
    each token was normalised by; a text's total weight is the product of its factors.
    """
    n, k = emit.shape
    if not n:
        return emit.copy(), np.zeros(0)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    emits = np.ones((blocks * length, k))
    emits[:n] = emit
    firsts = np.zeros(blocks * length, bool)
    firsts[:n] = first
    emits = np.ascontiguousarray(emits.reshape(blocks, length, k).transpose(1, 0, 2))
    firsts = np.ascontiguousarray(firsts.reshape(blocks, length).T)
    some = firsts.any(axis=1)

    effect = np.broadcast_to(np.eye(k), (blocks, k, k)).copy()
    for t in range(length):
        after = (effect.reshape(-1, k) @ step).reshape(blocks, k, k)
        if some[t]:
            after[firsts[t]] = effect[firsts[t]].sum(axis=2, keepdims=True) * start
        after *= emits[t][:, None, :]
        if t % 8 == 7 or t == length - 1:
            after /= after.max(axis=(1, 2), keepdims=True)
        effect = after
    entry = np.empty((blocks, k))
    state = start / start.sum()
    for b in range(blocks):
        entry[b] = state
        state = state @ effect[b]
        state /= state.sum()

    states, factors, state = np.empty((length, blocks, k)), np.empty((length, blocks)), entry
    for t in range(length):
        after = state @ step
        if some[t]:
            after[firsts[t]] = start
        after *= emits[t]
        factors[t] = after.sum(axis=1)
        state = after / factors[t][:, None]
        states[t] = state
    return states.transpose(1, 0, 2).reshape(-1, k)[:n], factors.T.ravel()[:n]


def smoothed(step: np.ndarray, start: np.ndarray, emit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward: each token's states given its whole text, and expected steps.

    Returns the marginals, the summed expected count of each step from i to j, and the
    forward factors.
    """
    ahead, factors = filtered(step, start, emit, first)
    last = np.roll(first, -1)
    back, _ = filtered(step.T, np.ones(len(start)), emit[::-1], last[::-1])
    back = back[::-1]
    marginals = ahead * back / emit
    marginals /= marginals.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~first)
    before, after = ahead[inner - 1], back[inner]
    weight = ((before @ step) * after).sum(axis=1, keepdims=True)
    return marginals, step * (before.T @ (after / weight)), factors

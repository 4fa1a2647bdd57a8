"""A small causal self-attention language model in numpy.

A text is a row of subword ids.  It is cut into windows of STRIDE ids; each
window is scored once, with the window before it as further context, so the
contexts of neighbouring windows overlap.  All windows of a batch go through
masked attention together.

The next id is predicted in two steps, its group and its place in the group, so
that an id costs two small softmaxes instead of one over the whole vocabulary.
Ids that can begin a word, and the id that ends a text, have groups of their own.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

GROUP = 64
STRIDE = 32
SIZE = 32
HIDDEN = 32
# Windows that go through the model together.
BATCH_WINDOWS = 384
# Attention scores are cut off here, so that their exponentials stay finite.
HIGHEST = np.float32(40)
_FAR = np.float32(-1e9)

Weights = dict[str, np.ndarray]


def new_weights(groups: int, seed: int = 3) -> Weights:
    draw = np.random.default_rng(seed)

    def matrix(*shape: int, scale: float = 1.0) -> np.ndarray:
        return (draw.standard_normal(shape) * scale / np.sqrt(shape[-2])).astype(np.float32)

    return {"embed": matrix(groups * GROUP, SIZE, scale=0.15 * np.sqrt(groups * GROUP)), "query": matrix(SIZE, SIZE),
            "key": matrix(SIZE, SIZE), "value": matrix(SIZE, SIZE, scale=0.5), "distance": np.zeros(2 * STRIDE, np.float32),
            "wide": matrix(SIZE, HIDDEN), "wide_bias": np.zeros(HIDDEN, np.float32), "narrow": matrix(HIDDEN, SIZE, scale=0.5),
            "group": matrix(SIZE, groups, scale=0.3), "group_bias": np.zeros(groups, np.float32),
            "member": matrix(groups, SIZE, GROUP, scale=0.3), "member_bias": np.zeros((groups, GROUP), np.float32)}


class Windows(NamedTuple):
    """Texts as windows: the ids before each place, the ids to predict, which places are real, and each window's text."""

    before: np.ndarray
    ids: np.ndarray
    real: np.ndarray
    text: np.ndarray

    def part(self, at: slice | np.ndarray) -> Windows:
        return Windows(*(a[at] for a in self))


def windows_of(ids: np.ndarray, ends: np.ndarray) -> Windows:
    """Windows of texts whose ids are ids[ends[i-1]:ends[i]].  Each text's last id ends it, and stands before its first one."""
    sizes = np.diff(ends, prepend=0)
    counts = -(-sizes // STRIDE)
    last = np.cumsum(counts)
    firsts = (last - counts) * STRIDE
    places = np.arange(len(ids)) + np.repeat(firsts - (ends - sizes), sizes)
    after = np.zeros(last[-1] * STRIDE if len(last) else 0, np.int32)
    after[places] = ids
    real = np.zeros(len(after), bool)
    real[places] = True
    before = np.concatenate(([0], after[:-1])).astype(np.int32)[:len(after)]
    before[firsts] = ids[ends - 1]
    return Windows(before.reshape(-1, STRIDE), after.reshape(-1, STRIDE), real.reshape(-1, STRIDE), np.repeat(np.arange(len(ends)), counts))


# How far each place of a context lies before each place of a window: of the window before it, and of the window itself.
_EARLIER = np.arange(STRIDE)[:, None] + STRIDE - np.arange(STRIDE)
_OWN = _EARLIER - STRIDE
_VISIBLE = _OWN >= 0


class _Room:
    """Memory for the arrays of one batch, used again by the next: fresh memory would cost a third of the time."""

    def __init__(self) -> None:
        self._parts: dict[str, np.ndarray] = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if len(self._parts.get(name, ())) < size:
            self._parts[name] = np.empty(size, np.float32)
        return self._parts[name][:size].reshape(shape)


_ROOM = _Room()


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which is kept; a matrix product adds up faster than sum()."""
    return (values.reshape(-1, values.shape[-1]) @ np.ones((values.shape[-1], 1), values.dtype)).reshape(*values.shape[:-1], 1)


def _column_sums(values: np.ndarray) -> np.ndarray:
    return np.ones(len(values), values.dtype) @ values


class Pass(NamedTuple):
    """What a batch of windows yields on its way through the model, until the next batch.  Exponentials come with their sums.

    Members stand in the order of their groups: row i belongs to place order[i].
    """

    x: np.ndarray
    q: np.ndarray
    k: np.ndarray
    v: np.ndarray
    earlier: np.ndarray
    own: np.ndarray
    seen_sum: np.ndarray
    mixed: np.ndarray
    wide: np.ndarray
    out: np.ndarray
    groups: np.ndarray
    groups_sum: np.ndarray
    members: np.ndarray
    members_sum: np.ndarray
    order: np.ndarray
    bounds: np.ndarray


def forward(w: Weights, part: Windows) -> Pass:
    windows, places = len(part.before), part.before.size
    x = np.take(w["embed"], part.before, axis=0, mode="clip", out=_ROOM("x", windows, STRIDE, SIZE))
    # One product for all places is faster than one for each window.
    q, k, v = (np.matmul(x.reshape(-1, SIZE), matrix, out=_ROOM(name, places, SIZE)).reshape(x.shape) for name, matrix in (
        ("q", w["query"] / np.float32(np.sqrt(SIZE))), ("key", w["key"]), ("value", w["value"])))
    earlier, own = (_ROOM(name, windows, STRIDE, STRIDE) for name in ("earlier", "own"))
    np.matmul(q[1:], k[:-1].transpose(0, 2, 1), out=earlier[1:])
    np.matmul(q, k.transpose(0, 2, 1), out=own)
    earlier[:1] = 0
    earlier += w["distance"][_EARLIER]
    own += np.where(_VISIBLE, w["distance"][np.maximum(_OWN, 0)], _FAR)
    for seen in (earlier, own):
        np.exp(np.minimum(seen, HIGHEST, out=seen), out=seen)
    # A text's first window has no context.
    earlier[np.diff(part.text, prepend=-1) != 0] = 0
    seen_sum = _row_sums(earlier) + _row_sums(own)
    mixed, context = np.matmul(own, v, out=_ROOM("mixed", *x.shape)), _ROOM("context", *x.shape)
    mixed[1:] += np.matmul(earlier[1:], v[:-1], out=context[1:])
    mixed /= seen_sum
    mixed += x
    mixed = mixed.reshape(-1, SIZE)
    wide = np.matmul(mixed, w["wide"], out=_ROOM("wide", places, HIDDEN))
    wide += w["wide_bias"]
    np.maximum(wide, 0, out=wide)
    out = np.matmul(wide, w["narrow"], out=_ROOM("out", places, SIZE))
    out += mixed
    groups = np.matmul(out, w["group"], out=_ROOM("groups", places, len(w["group_bias"])))
    groups += w["group_bias"]
    np.exp(np.minimum(groups, HIGHEST, out=groups), out=groups)
    group_of = (part.ids.ravel() // GROUP).astype(np.uint16)
    order = np.argsort(group_of, kind="stable")
    bounds = np.searchsorted(group_of[order], np.arange(len(w["group_bias"]) + 1))
    sorted_out, members = np.take(out, order, axis=0, mode="clip", out=_ROOM("sorted", *out.shape)), _ROOM("members", places, GROUP)
    for g in np.flatnonzero(np.diff(bounds)):
        rows = slice(bounds[g], bounds[g + 1])
        np.matmul(sorted_out[rows], w["member"][g], out=members[rows])
        members[rows] += w["member_bias"][g]
    np.exp(np.minimum(members, HIGHEST, out=members), out=members)
    return Pass(x, q, k, v, earlier, own, seen_sum, mixed, wide, out, groups, _row_sums(groups), members, _row_sums(members), order, bounds)


def log_probabilities(w: Weights, part: Windows, first_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """For each real place, in order: the natural logarithm of its id's probability, and that of an id of the first groups."""
    f, target = forward(w, part), part.ids.ravel()
    rows = np.arange(len(target))
    member = np.empty(len(target), np.float32)
    member[f.order] = f.members[rows, target[f.order] % GROUP] / f.members_sum[:, 0]
    found = np.log(f.groups[rows, target // GROUP] / f.groups_sum[:, 0]) + np.log(member)
    first = np.log(f.groups[:, :first_groups].sum(axis=1) / f.groups_sum[:, 0])
    real = part.real.ravel()
    return found[real].astype(np.float64), first[real].astype(np.float64)


def gradient(w: Weights, part: Windows) -> Weights:
    """Gradient of the mean negative log probability of the windows' ids."""
    f, target = forward(w, part), part.ids.ravel()
    rows, share = np.arange(len(target)), (part.real.ravel() / max(1, part.real.sum())).astype(np.float32)[:, None]
    groups, members, earlier, own = f.groups, f.members, f.earlier, f.own
    for values, total in ((groups, f.groups_sum), (members, f.members_sum), (earlier, f.seen_sum), (own, f.seen_sum)):
        values /= total
    out = f.out[f.order]
    groups[rows, target // GROUP] -= 1
    members[rows, target[f.order] % GROUP] -= 1
    groups *= share
    members *= share[f.order]
    g: Weights = {"group": f.out.T @ groups, "group_bias": _column_sums(groups), "member": np.zeros_like(w["member"]),
                  "member_bias": np.zeros_like(w["member_bias"])}
    from_members = np.empty_like(out)
    for i in np.flatnonzero(np.diff(f.bounds)):
        chosen = slice(f.bounds[i], f.bounds[i + 1])
        g["member"][i] = out[chosen].T @ members[chosen]
        g["member_bias"][i] = _column_sums(members[chosen])
        np.matmul(members[chosen], w["member"][i].T, out=from_members[chosen])
    d_out = groups @ w["group"].T
    d_out[f.order] += from_members
    g["narrow"] = f.wide.T @ d_out
    d_wide = (d_out @ w["narrow"].T) * (f.wide > 0)
    g["wide"], g["wide_bias"] = f.mixed.T @ d_wide, _column_sums(d_wide)
    d_mixed = (d_out + d_wide @ w["wide"].T).reshape(f.x.shape)
    d_v = own.transpose(0, 2, 1) @ d_mixed
    d_v[:-1] += earlier[1:].transpose(0, 2, 1) @ d_mixed[1:]
    d_own, d_earlier = (_ROOM(name, *own.shape) for name in ("d_own", "d_earlier"))
    np.matmul(d_mixed, f.v.transpose(0, 2, 1), out=d_own)
    d_earlier[:1] = 0
    np.matmul(d_mixed[1:], f.v[:-1].transpose(0, 2, 1), out=d_earlier[1:])
    mean = sum(np.einsum("wij,wij->wi", d, seen)[..., None] for d, seen in ((d_own, own), (d_earlier, earlier)))
    for d, seen in ((d_own, own), (d_earlier, earlier)):
        d -= mean
        d *= seen
    g["distance"] = np.bincount(np.concatenate((_EARLIER, np.maximum(_OWN, 0))).ravel(),
                                np.concatenate((d_earlier.sum(axis=0), d_own.sum(axis=0))).ravel(), 2 * STRIDE).astype(np.float32)
    d_q = d_own @ f.k
    d_q[1:] += d_earlier[1:] @ f.k[:-1]
    d_q /= np.float32(np.sqrt(SIZE))
    d_k = d_own.transpose(0, 2, 1) @ f.q
    d_k[:-1] += d_earlier[1:].transpose(0, 2, 1) @ f.q[1:]
    x, d_x = f.x.reshape(-1, SIZE), d_mixed.reshape(-1, SIZE)
    for name, d in (("query", d_q), ("key", d_k), ("value", d_v)):
        d = d.reshape(-1, SIZE)
        g[name] = x.T @ d
        d_x = d_x + d @ w[name].T
    ids = part.before.ravel().astype(np.uint16)
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[order].astype(np.int64), prepend=-1))
    g["embed"] = np.zeros_like(w["embed"])
    g["embed"][ids[order][first]] = np.add.reduceat(d_x[order], first)
    return g


class Learner:
    """Adam over batches of windows."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.rate, self.steps = rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, part: Windows, share: float = 1.0) -> None:
        """One step, with the given share of the learning rate."""
        self.steps += 1
        fast, slow = 1 - 0.9**self.steps, 1 - 0.99**self.steps
        for name, d in gradient(self.weights, part).items():
            self.mean[name] += np.float32(0.1) * (d - self.mean[name])
            self.square[name] += np.float32(0.01) * (d * d - self.square[name])
            change = self.mean[name] / (np.sqrt(self.square[name] / np.float32(slow)) + np.float32(1e-8))
            self.weights[name] -= np.float32(self.rate * share / fast) * change

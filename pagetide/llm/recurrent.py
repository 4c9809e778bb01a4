"""A gated recurrent network over word numbers, in numpy.

The output softmax is factored: words of neighbouring frequency ranks form
classes, and a word's probability is its class's times its own within the class.
Classes grow with the square root of the rank, which keeps frequent words cheap.
One more class stands for all words outside the vocabulary.
Documents run back to back in parallel lanes; the state starts at zero with each
document and is carried across windows, so a text is scored as a whole however
long it is.  Learning cuts the same run of words into equal lanes, so that one
long document doesn't leave the other lanes idle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
CLASS = 2.5  # class k starts at this rank times k squared
LANES = 512  # at most; fewer in scoring if a long document would keep the others waiting
SCORED = 65_536  # words scored at a time
STEPS = 12  # words that a gradient looks back
BLOCK = 32_768  # weights changed at a time
ROWS = 512  # states whose odds are computed at a time
UPDATES = 200  # windows to learn from at least; few words come in narrower ones
LOG2_E = math.log2(math.e)  # turns powers of e into those of two, which are quicker

Weights = dict[str, np.ndarray]


def class_starts(size: int) -> np.ndarray:
    """First word of each class in a vocabulary of ``size`` words."""
    starts = (CLASS * np.arange(int((size / CLASS) ** 0.5) + 2) ** 2).astype(np.int64)
    return starts[starts < size]


def initial(counts: np.ndarray, rare: float, seed: int = 0) -> Weights:
    """Weights that predict every word by its frequency; ``counts`` by word number.

    The last column of the output weights is what a word or class gets in any state.
    """
    draw = np.random.default_rng(seed)
    counts, starts = counts + 1.0, class_starts(len(counts))
    by_class = np.add.reduceat(counts, starts)
    totals = np.append(by_class, rare + 1)
    weights = {
        "word_in": draw.normal(0, 0.3, (len(counts) + 1, 3 * HIDDEN)).astype(np.float32),
        "state": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
        "class_out": np.zeros((len(totals), HIDDEN + 1), np.float32),
        "word_out": np.zeros((len(counts), HIDDEN + 1), np.float32),
    }
    weights["class_out"][:, HIDDEN] = np.log(totals / totals.sum())
    weights["word_out"][:, HIDDEN] = np.log(counts / np.repeat(by_class, np.diff(starts, append=len(counts))))
    return weights


def windows(words: np.ndarray, lengths: np.ndarray, steps: int | None = None) -> Iterator[tuple[np.ndarray, int]]:
    """Positions in ``words`` as (steps, lanes) arrays with the number of lanes, most at first.

    ``lengths`` are those of the documents.  By default lanes hold whole
    documents and windows about ``SCORED`` words.  With ``steps`` windows have
    that many steps, and lanes are equally long.  The longest lanes come first,
    and the last window of a lane may be shorter.
    """
    if steps:
        lanes = max(32, min(LANES, len(words) // (steps * UPDATES)))
        starts = np.unique(np.arange(lanes) * len(words) // lanes)
    else:
        lanes = max(32, min(LANES, len(words) // max(lengths.max(initial=1), 1)))
        begin = np.cumsum(lengths) - lengths
        lane = begin * lanes // max(len(words), 1)
        starts = begin[np.flatnonzero(np.diff(lane, prepend=-1))]
    sizes = np.diff(np.append(starts, len(words)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    at = 0
    while len(sizes) and sizes[0] > at:
        active = int(np.searchsorted(-sizes, -at))  # lanes longer than ``at``
        end = min(at + (steps or -(-SCORED // active)), int(sizes[active - 1]))
        yield starts[:active] + np.arange(at, end)[:, None], active
        at = end


def by_gate(values: np.ndarray, scale: tuple[float, float, float] = (1, 1, 1)) -> np.ndarray:
    """(..., rows, 3 * HIDDEN) as (..., 3, rows, HIDDEN), so that each gate's numbers lie together, times its scale."""
    gates = values.reshape(*values.shape[:-1], 3, HIDDEN).swapaxes(-2, -3)
    return np.multiply(gates, np.array(scale, values.dtype)[:, None, None], out=np.empty(gates.shape, values.dtype))


def run(w: Weights, words: np.ndarray, state: np.ndarray, end: int, kept: list[tuple] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States before each of the (steps, lanes) words and the state after them; ``kept`` receives what learning needs."""
    before = np.ones((*words.shape, HIDDEN + 1), w["state"].dtype)
    scale = (-LOG2_E, -LOG2_E, 1)  # two gates are 1 / (1 + 2 ** x)
    through = by_gate(w["state"], scale)
    all_going = (words != end).astype(before.dtype)[..., None]
    for t, going in enumerate(all_going):
        before[t, :, :HIDDEN] = state
        past, given = state @ through, by_gate(w["word_in"].take(words[t], axis=0), scale)
        gates = given[:2]
        gates += past[:2]
        np.exp2(gates, out=gates)
        gates += 1
        keep, reset = np.reciprocal(gates, out=gates)
        new = reset * past[2]
        new += given[2]
        np.tanh(new, out=new)
        apart = state - new
        if kept is not None:
            kept.append((keep, reset, new, past[2], apart, going))
        state = apart * keep
        state += new
        state *= going
    return before, state


def softmax(states: np.ndarray, weights: np.ndarray, slopes: np.ndarray | None, cuts: np.ndarray | None = None,
            starts: np.ndarray | None = None, limit: float | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log of the summed odds of all rows of ``weights`` in each state; with ``slopes``, sets its gradients and returns that of the states.

    With ``cuts`` and ``starts``, the states from ``cuts[c]`` to the next cut meet only the weights from ``starts[c]``
    to the next start, and slopes of weights without states stay.  It goes block by block, so that a block's odds stay in
    the processor's cache.  Odds that overflow are computed again up to a ``limit``, a power of two.
    """
    if cuts is None or starts is None:
        cuts, starts = np.array([0, len(states)]), np.array([0, len(weights)])
    binary, ones = states * LOG2_E, np.ones(len(weights), states.dtype)
    total, back = np.ones(len(states), states.dtype), None if slopes is None else np.empty_like(states)
    for c in np.flatnonzero(np.diff(cuts)):
        begin, stop, members = int(cuts[c]), int(cuts[c + 1]), slice(starts[c], starts[c + 1])
        own, one = weights[members], ones[members]
        across = own.T.copy()
        for at in range(begin, stop, ROWS):
            here = slice(at, min(at + ROWS, stop))
            odds = binary[here] @ across
            if limit is not None:
                np.minimum(odds, limit, out=odds)
            np.exp2(odds, out=odds)
            sums = np.matmul(odds, one, out=total[here])
            if slopes is not None:
                shares = states[here] / sums[:, None]
                if at > begin:
                    slopes[members] += odds.T @ shares
                else:
                    np.matmul(odds.T, shares, out=slopes[members])
                np.matmul(odds, own, out=back[here])
    if limit is None and not np.isfinite(total).all():
        return softmax(states, weights, slopes, cuts, starts, 80 * LOG2_E)
    if slopes is not None:
        back /= total[:, None]
    return np.log(total), back


def sums_of_runs(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the runs of ``rows`` that start at ``first``; most runs are single rows, which are only copied."""
    found, sizes = rows.take(first, axis=0), np.diff(first, append=len(rows))
    several = sizes > 1
    if several.any():
        ends = np.cumsum(sizes[several])
        found[several] = np.add.reduceat(rows[np.repeat(several, sizes)], ends - sizes[several])
    return found


def predict(w: Weights, words: np.ndarray, states: np.ndarray, slopes: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each word given the state before it; with ``slopes``, sets gradients and returns that of the states.

    ``words`` are in order, so those of a class lie together.
    """
    size = len(w["word_out"])
    starts = np.append(class_starts(size), size)
    cuts = np.searchsorted(words, starts.astype(words.dtype))
    sizes = np.diff(cuts, append=len(words))
    known = cuts[-1]  # the words from here on are outside the vocabulary
    own = np.repeat(w["class_out"], sizes, axis=0)
    own[:known] += w["word_out"].take(words[:known], axis=0)
    found = np.einsum("ij,ij->i", states, own)
    by_class, by_word = (None, None) if slopes is None else (slopes["class_out"], slopes["word_out"])
    logs, back = softmax(states, w["class_out"], by_class)
    found -= logs
    logs, more = softmax(states[:known], w["word_out"], by_word, cuts, starts)
    found[:known] -= logs
    if slopes is not None:
        back[:known] += more
        back -= own
        filled = np.flatnonzero(sizes)
        by_class[filled] -= np.add.reduceat(states, cuts[filled])
        if known:
            first = np.flatnonzero(np.diff(words[:known].astype(np.int64), prepend=-1))
            by_word[words[first]] -= sums_of_runs(states[:known], first)
    return found, back


def visited(w: Weights, words: np.ndarray, lengths: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``words`` and the states before them, about ``SCORED`` at a time, since some windows are short."""
    held, size, state = [], 0, np.zeros((LANES, HIDDEN), np.float32)
    for at, lanes in windows(words, lengths):
        states, state = run(w, words[at], state[:lanes], end)
        held.append((at.ravel(), states.reshape(-1, HIDDEN + 1)))
        size += at.size
        if size >= SCORED:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


@np.errstate(over="ignore")
def score(w: Weights, words: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """Natural log probability of each document; ``words`` are all documents' words, each document closed by ``end``."""
    found, words = np.zeros(len(words)), compact(words, w)
    for at, states in visited(w, words, lengths, end):
        order = np.argsort(words[at], kind="stable")
        at = at[order]
        found[at] = predict(w, words[at], states.take(order, axis=0))[0]
    return np.add.reduceat(found, np.cumsum(lengths) - lengths) if len(lengths) else np.zeros(0)


def compact(words: np.ndarray, w: Weights) -> np.ndarray:
    """Word numbers in as few bytes as the vocabulary allows, which sort faster."""
    return words.astype(np.min_scalar_type(len(w["word_out"])))


def gradients(w: Weights, words: np.ndarray, state: np.ndarray, end: int) -> tuple[float, np.ndarray, Weights]:
    """Summed loss of a window, the state after it, and gradients by truncated backpropagation.

    Those of ``word_in`` are for the window's distinct words alone, in order.
    """
    slopes = {"class_out": np.empty_like(w["class_out"]), "word_out": np.zeros_like(w["word_out"])}
    kept = []
    states, after = run(w, words, state, end, kept)
    order = np.argsort(words, axis=None, kind="stable")
    ordered = words.ravel()[order]
    logs, sorted_back = predict(w, ordered, states.reshape(-1, HIDDEN + 1).take(order, axis=0), slopes)
    back = np.empty((*words.shape, HIDDEN), sorted_back.dtype)
    back.reshape(-1, HIDDEN)[order] = sorted_back[:, :HIDDEN]
    # by gate: what goes back through the new state's own past, then keep, reset and new as the words meet them
    sent = np.empty((4, *back.shape), back.dtype)
    later, backward = np.zeros_like(back[0]), by_gate(w["state"])[[2, 0, 1]].swapaxes(1, 2)
    for t in range(len(words) - 1, -1, -1):
        keep, reset, new, past, apart, going = kept[t]
        later *= going
        through_new, to_keep, to_reset, to_new = sent[:, t]
        held = later * keep
        np.subtract(later, held, out=to_new)
        np.multiply(apart, held, out=to_keep)
        to_keep *= 1 - keep
        to_new *= 1 - new * new
        np.multiply(to_new, reset, out=through_new)
        np.multiply(through_new, past, out=to_reset)
        to_reset *= 1 - reset
        later = np.matmul(sent[:3, t], backward).sum(axis=0)
        later += held
        later += back[t]
    sent = sent.reshape(4, -1, HIDDEN)
    slopes["state"] = np.hstack([states.reshape(-1, HIDDEN + 1)[:, :HIDDEN].T @ sent[gate] for gate in (1, 2, 0)])
    first = np.flatnonzero(np.diff(ordered.astype(np.int64), prepend=-1))
    slopes["word_in"] = np.hstack([sums_of_runs(gate.take(order, axis=0), first) for gate in sent[1:]])
    return -float(logs.sum()), after, slopes


def adam(weights: np.ndarray, slopes: np.ndarray, mean: np.ndarray, square: np.ndarray, size: int, rate: float) -> None:
    """One step of Adam in place, for gradients summed over ``size`` words; uses up ``slopes``.

    It goes block by block, so that a block's numbers stay in the processor's cache.
    """
    arrays = [x.reshape(-1) for x in (weights, slopes, mean, square)]
    for at in range(0, weights.size, BLOCK):
        w, slope, m, v = (x[at:at + BLOCK] for x in arrays)
        slope *= 0.1 / size
        m *= 0.9
        m += slope
        slope *= slope
        v *= 0.99
        v += slope
        np.sqrt(v, out=slope)
        slope += 1e-6
        np.divide(m, slope, out=slope)
        slope *= rate
        w -= slope


@np.errstate(over="ignore", invalid="ignore")
def learn(w: Weights, words: np.ndarray, lengths: np.ndarray, end: int, rate: float) -> Weights:
    """Weights after one pass of Adam over the documents; a word's input weights move only in windows that hold it."""
    w, words = {k: v.copy() for k, v in w.items()}, compact(words, w)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    state = np.zeros((LANES, HIDDEN), np.float32)
    for step, (at, lanes) in enumerate(windows(words, lengths, STEPS), 1):
        _, state, slopes = gradients(w, words[at], state[:lanes], end)
        now = float(rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step))
        rows = np.flatnonzero(np.bincount(words[at].ravel()))
        own = [x["word_in"].take(rows, axis=0) for x in (w, mean, square)]  # copies
        adam(own[0], slopes.pop("word_in"), *own[1:], at.size, now)
        for x, values in zip((w, mean, square), own, strict=True):
            x["word_in"][rows] = values
        for k, slope in slopes.items():
            adam(w[k], slope, mean[k], square[k], at.size, now)
    return w

"""A small causal self-attention language model over subword ids, in numpy.

The model reads ids and predicts classes of ids, first one of 16 groups and
then one of its 16 classes: an output for every id would cost several hundred
times as much.  Classes have about equal frequency, so frequent ids have one of
their own, and an id's share of its class comes from its count in the corpus.
An id's embedding is that of its class plus its own, which stays zero for ids
that the weights are not fitted to.

Attention is linear: an earlier id weighs the product of its key and the query,
less with every id between them.  Whole blocks of earlier ids then count by one
small matrix each, which is several times cheaper than a softmax over them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 16
#: Blocks before its own that an id attends to.
PAST = 3
#: How much less an id weighs with every id that follows it.
DECAY = 0.9
GROUPS = 16
CLASSES = GROUPS * GROUPS
WIDTH = 16
#: Blocks whose mean slope makes one step of fitting, and the steps that few texts are read several times for.
STEP_BLOCKS = 256
LEAST_STEPS = 500

#: Rows of ``WIDTH`` weights; one row for each id, and one for a text's start, follow them.
_SHAPES = {
    "embed": (CLASSES + 1, WIDTH), "mixed": (WIDTH, 3 * WIDTH), "hidden": (WIDTH, 2 * WIDTH), "back": (2 * WIDTH, WIDTH),
    "group": (WIDTH, GROUPS), "group_bias": (GROUPS,), "gate": (GROUPS, WIDTH), "member": (WIDTH, GROUPS), "member_bias": (GROUPS, GROUPS),
}
_ENDS = np.cumsum([np.prod(s) // WIDTH for s in _SHAPES.values()]).tolist()
SHARED_ROWS = _ENDS[-1]
_EARLIER = np.tril(np.ones((BLOCK, BLOCK), np.float32))
#: Factors of queries, keys and values by their place in a block; a query times a key then holds the decay between them.
_FADE = np.repeat(np.stack([DECAY ** np.arange(BLOCK), DECAY ** -np.arange(BLOCK, dtype=float), np.ones(BLOCK)], axis=1), WIDTH, axis=1).astype(np.float32)


def _views(rows: np.ndarray) -> dict[str, np.ndarray]:
    """The shared weights by name, as views of their rows."""
    return {k: rows[a:b].reshape(s) for (k, s), a, b in zip(_SHAPES.items(), [0, *_ENDS], _ENDS, strict=False)}


def _flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def _softmax(x: np.ndarray) -> np.ndarray:
    """Turns each row of ``x`` into shares, in place."""
    if max(x.max(), -x.min()) > 60:  # rare, and the largest of each row takes long to find
        x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x @ np.ones((x.shape[-1], 1), np.float32)
    return x


def cut_blocks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks of texts of ``counts`` ids that follow one another.

    Returns the position of each block's first id, its number of ids, and its
    number in its text.  Every id lies in exactly one block.
    """
    blocks = -(-counts // BLOCK)
    text = np.repeat(np.arange(len(counts)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return (np.cumsum(counts) - counts)[text] + number * BLOCK, np.minimum(counts[text] - number * BLOCK, BLOCK), number


class AttentionModel:
    """One causal self-attention layer and one hidden layer."""

    def __init__(self, id_counts: np.ndarray, seed: int = 0):
        smooth = id_counts + 0.1
        order = np.argsort(-smooth, kind="stable")
        mass = np.cumsum(smooth[order]) / smooth.sum()
        self.class_of = np.empty(len(smooth), np.int16)
        self.class_of[order] = np.minimum((mass - smooth[order] / smooth.sum() / 2) * CLASSES, CLASSES - 1)
        in_class = np.bincount(self.class_of, smooth, CLASSES)
        self.log_share = (np.log(smooth) - np.log(in_class[self.class_of])).astype(np.float32)
        self.input_class = np.append(self.class_of, CLASSES)  # the last input stands for a text's start
        self.rows = np.zeros((SHARED_ROWS + len(self.input_class), WIDTH), np.float32)
        random = np.random.default_rng(seed)
        for name, part in _views(self.rows).items():
            if "bias" not in name:
                part[:] = random.normal(0, 0.3, part.shape)
            if name == "gate":
                part += 1

    def _read(self, ids: np.ndarray, blocks: tuple[np.ndarray, ...], a: int, b: int) -> tuple[np.ndarray, ...]:
        """Inputs of blocks ``a`` to ``b`` and of those they attend to; the ids to predict, which of them are real, and the blocks' numbers."""
        start, size, number = (x[np.maximum(np.arange(a - PAST, b), 0)] for x in blocks)
        at = start[:, None] + np.arange(BLOCK)
        np.minimum(at, len(ids) - 1, out=at)
        inputs = ids.take(at - 1, mode="wrap").astype(np.int64)
        inputs[number == 0, 0] = len(self.class_of)
        return inputs, ids.take(at[PAST:]).ravel(), (np.arange(BLOCK) < size[PAST:, None]).ravel(), number[PAST:]

    def _forward(self, w: dict[str, np.ndarray], x: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, ...]:
        """Outputs of all blocks but the first ones, from the embeddings ``x``, and what the slopes need."""
        mixed = (_flat(x) @ w["mixed"]).reshape(len(x), BLOCK, 3 * WIDTH)
        mixed *= _FADE
        q, k, v = mixed[PAST:, :, :WIDTH], mixed[:, :, WIDTH : 2 * WIDTH], mixed[:, :, 2 * WIDTH :]
        s = q @ k[PAST:].transpose(0, 2, 1)
        s *= _EARLIER
        # What a block adds to all later ones, less by the blocks between.
        sums = k.transpose(0, 2, 1) @ v
        weight = [(number >= i).astype(np.float32)[:, None, None] * np.float32(DECAY ** (BLOCK * i)) for i in range(1, PAST + 1)]
        past = sum(sums[PAST - i : len(x) - i] * f for i, f in enumerate(weight, 1))
        h = s @ v[PAST:]
        h += q @ past
        h += x[PAST:]
        h = _flat(h)
        z = h @ w["hidden"]
        z += np.abs(z)  # twice the positive part
        y = z @ w["back"]
        y += h
        return y, q, k, v, s, weight, past, h, z

    def _slopes(self, ids: np.ndarray, blocks: tuple[np.ndarray, ...], a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of weights that blocks ``a`` to ``b`` concern, and the gradient of the blocks' mean loss there."""
        w = _views(self.rows)
        inputs, truth, real, number = self._read(ids, blocks, a, b)
        x = w["embed"].take(self.input_class.take(inputs), 0)
        x += self.rows.take(SHARED_ROWS + inputs, 0)
        y, q, k, v, s, weight, past, h, z = self._forward(w, x, number)
        right = self.class_of.take(truth)
        group, member = right // GROUPS, right % GROUPS
        each, share = np.arange(len(y)), (real / np.float32(real.sum())).astype(np.float32)[:, None]
        in_group = np.eye(GROUPS, dtype=np.float32).take(group, 0)
        gate = w["gate"].take(group, 0)
        gated = y * gate
        dg = y @ w["group"]
        dg += w["group_bias"]
        dm = gated @ w["member"]
        dm += w["member_bias"].take(group, 0)
        dg, dm = _softmax(dg), _softmax(dm)
        dg -= in_group
        dm[each, member] -= 1
        dg *= share
        dm *= share
        slopes = np.empty((SHARED_ROWS, WIDTH), np.float32)
        out = _views(slopes)
        out["group"][:], out["group_bias"][:] = y.T @ dg, dg.sum(axis=0)
        out["member"][:], out["member_bias"][:] = gated.T @ dm, in_group.T @ dm
        dgated = dm @ w["member"].T
        dy = dg @ w["group"].T
        dy += dgated * gate
        dgated *= y
        out["gate"][:] = in_group.T @ dgated
        dz = dy @ w["back"].T
        dz *= 2 * (z > 0).view(np.int8)
        out["back"][:], out["hidden"][:] = z.T @ dy, h.T @ dz
        dy += dz @ w["hidden"].T
        dh = dy.reshape(-1, BLOCK, WIDTH)
        ds = dh @ v[PAST:].transpose(0, 2, 1)
        ds *= _EARLIER
        dpast, dsums = q.transpose(0, 2, 1) @ dh, np.zeros((len(x), WIDTH, WIDTH), np.float32)
        for i, f in enumerate(weight, 1):
            dsums[PAST - i : len(x) - i] += dpast * f
        dmixed = np.zeros((len(x), BLOCK, 3 * WIDTH), np.float32)
        dmixed[PAST:, :, :WIDTH] = ds @ k[PAST:] + dh @ past.transpose(0, 2, 1)
        dmixed[:, :, WIDTH : 2 * WIDTH] = v @ dsums.transpose(0, 2, 1)
        dmixed[:, :, 2 * WIDTH :] = k @ dsums
        dmixed[PAST:, :, WIDTH : 2 * WIDTH] += ds.transpose(0, 2, 1) @ q
        dmixed[PAST:, :, 2 * WIDTH :] += s.transpose(0, 2, 1) @ dh
        dmixed *= _FADE
        out["mixed"][:] = _flat(x).T @ _flat(dmixed)
        dx = (_flat(dmixed) @ w["mixed"].T).reshape(x.shape)
        dx[PAST:] += dh
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        found = inputs.ravel().take(order)
        fresh = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        own = np.add.reduceat(_flat(dx).take(order, 0), fresh, axis=0)
        out["embed"][:] = 0
        np.add.at(out["embed"], self.input_class[found[fresh]], own)
        return np.append(np.arange(SHARED_ROWS), SHARED_ROWS + found[fresh]), np.concatenate([slopes, own])

    def train(self, ids: np.ndarray, counts: np.ndarray, passes: int | None = None, size: int = STEP_BLOCKS, rate: float = 0.02, seed: int = 0) -> np.ndarray:
        """Fit the weights to every id of the texts with Adam; returns how many steps concerned each row of weights.

        Without ``passes``, few texts are read often enough for ``LEAST_STEPS``.
        """
        blocks = cut_blocks(counts)
        used = np.zeros(len(self.rows), np.int64)
        random = np.random.default_rng(seed)
        starts = range(0, len(blocks[0]), size)
        order = [a for _ in range(passes or -(-LEAST_STEPS // max(1, len(starts)))) for a in random.permutation(starts).tolist()]
        mean, square = np.zeros_like(self.rows), np.zeros_like(self.rows)
        for step, a in enumerate(order, 1):
            at, slope = self._slopes(ids, blocks, a, min(a + size, len(blocks[0])))
            used[at] += 1
            m, v = mean.take(at, 0), square.take(at, 0)
            m += np.float32(0.1) * (slope - m)
            slope *= slope
            v += np.float32(0.01) * (slope - v)
            mean[at], square[at] = m, v
            now = rate * (1 - step / (len(order) + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            np.sqrt(v, out=v)
            v += np.float32(1e-7)
            m /= v
            m *= np.float32(now)
            self.rows[at] -= m
        return used

    def log10_probabilities(self, ids: np.ndarray, counts: np.ndarray, size: int = 128) -> np.ndarray:
        """The log10 probability of each text, given the ids of all texts in a row."""
        w = _views(self.rows)
        embed = w["embed"][self.input_class] + self.rows[SHARED_ROWS:]
        blocks = cut_blocks(counts)
        each = self.log_share[ids].astype(float)
        done = 0
        for a in range(0, len(blocks[0]), size):
            inputs, truth, real, number = self._read(ids, blocks, a, min(a + size, len(blocks[0])))
            y = self._forward(w, embed.take(inputs, 0), number)[0]
            right = self.class_of.take(truth)
            group, member = right // GROUPS, right % GROUPS
            shares = y @ w["group"]
            shares += w["group_bias"]
            found = _softmax(shares)[np.arange(len(y)), group]
            y *= w["gate"].take(group, 0)
            shares = y @ w["member"]
            shares += w["member_bias"].take(group, 0)
            found = np.log(np.maximum(found, 1e-30)) + np.log(np.maximum(_softmax(shares)[np.arange(len(y)), member], 1e-30))
            found = found[real]
            each[done : done + len(found)] += found
            done += len(found)
        total = np.concatenate([[0.0], np.cumsum(each)])
        ends = np.cumsum(counts)
        return (total[ends] - total[ends - counts]) / np.log(10)

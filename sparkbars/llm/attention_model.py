"""A small causal self-attention language model over subword ids, trained and run in numpy.

Subwords fall into classes: frequent ones have a class of their own, the others
are grouped by the company they keep.  The model predicts a group of classes and
then the class inside it, both from the last subword and from attention over the
window before it; inside a class, a subword has its share of the class's uses.  So
every text has a proper probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

CLASSES, OWN_CLASS, WIDTH = 256, 176, 32
GROUPS = 16
MEMBERS = CLASSES // GROUPS
# A window has CONTEXT subwords to look back on and then SCORED ones that it scores; windows overlap by the context.
CONTEXT, SCORED = 32, 32
END = CLASSES - 1
PADDING = -1
# Windows in one training step, and the fewest steps over all.
BATCH, LEAST_STEPS = 64, 500

# Given a row and a column for each subword and, last, the end of a text, adds up how often one follows
# another: the first's row, the second's column.  Negative rows and columns are left out.
Tally = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Keys behind the context (rows) that each scored place (columns) may see; all see the context.
_MASK = np.triu(np.ones((SCORED, SCORED), dtype="f4"))
# Attention scores and logits are kept within these bounds, so their exponentials need no shift.
_STEEPEST = np.float32(60)
# Short rows are added up faster as products with ones.
_ONES = np.ones((CONTEXT + SCORED, CONTEXT + SCORED), dtype="f4")
# Each class's group, and its place in the group, as rows with a single 1.
_GROUP_OF = np.repeat(np.eye(GROUPS, dtype="f4"), MEMBERS, axis=0)
_PLACE_OF = np.tile(np.eye(MEMBERS, dtype="f4"), (GROUPS, 1))


@dataclass
class AttentionModel:
    """Weights, and each subword's class and share of it."""

    class_of: np.ndarray
    share: np.ndarray
    weights: dict[str, np.ndarray]

    @cached_property
    def odds_after(self) -> tuple[np.ndarray, np.ndarray]:
        """Odds of groups after each class, and of a group's members after each class and group; training leaves them alone."""
        return np.exp(self.weights["after_group"]), np.exp(self.weights["after"]).reshape(-1, MEMBERS)

    def attend(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Attention over windows of input classes; the last SCORED places of each see what came before them.

        ``attention`` has a row for each key and a column for each place, and is to be divided by the place's ``total``.
        """
        w = self.weights
        query = w["query"].take(inputs[:, CONTEXT:], axis=0)
        query += w["query_at"]
        key, value = w["key"].take(inputs, axis=0), w["value"].take(inputs, axis=0)
        key += w["key_at"]
        # A copy, since products with a transposed right side take three times as long.
        attention = key @ query.transpose(0, 2, 1).copy()
        exponentials(attention)
        attention[:, CONTEXT:] *= _MASK
        total = (_ONES[:1] @ attention).reshape(-1, SCORED, 1)
        seen = attention.transpose(0, 2, 1) @ value
        seen /= total
        return {"query": query, "key": key, "value": value, "attention": attention, "total": total, "seen": seen}

    def odds(self, seen: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Odds of all groups after the ``last`` class, and of the members of each ``wanted`` class's group.

        Each comes with its sums over a row, repeated along the row.  ``wanted`` must be in order.
        """
        groups, members = seen @ self.weights["out_group"], np.empty((len(seen), MEMBERS), dtype="f4")
        for places, classes in by_group(wanted):
            np.matmul(seen[places], self.weights["out"][:, classes], out=members[places])
        for logits, after, row in zip((groups, members), self.odds_after, (last, last * GROUPS + wanted // MEMBERS), strict=True):
            # exp(a + b) is exp(a), which is the same for all texts, times exp(b).
            exponentials(logits)
            logits *= after.take(row, axis=0)
        return [(odds, odds @ _ONES[:size, :size]) for odds, size in ((groups, GROUPS), (members, MEMBERS))]

    def score(self, texts: list[np.ndarray], at_once: int = 128) -> np.ndarray:
        """The log10 probability of each text, given as an array of subword ids; its end counts as a subword."""
        windows = [windows_of(self.class_of[ids]) for ids in texts]
        inputs, targets = (np.concatenate(each) for each in zip(*windows, strict=True))
        owner = np.repeat(np.arange(len(texts)), [len(each) * SCORED for each, _ in windows])
        total = np.array([np.log(self.share[ids]).sum() for ids in texts])
        for first in range(0, len(inputs), at_once):
            part = inputs[first:first + at_once]
            places, last, wanted = in_order(part, targets[first:first + at_once])
            seen, every = self.attend(part)["seen"].reshape(-1, WIDTH).take(places, axis=0), np.arange(len(places))
            logs = sum(np.log(odds[every, right]) - np.log(sums[:, 0]) for (odds, sums), right
                       in zip(self.odds(seen, last, wanted), np.divmod(wanted, MEMBERS), strict=True))
            total += np.bincount(owner[first * SCORED + places], logs, len(texts))
        return total / np.log(10)


def windows_of(classes: np.ndarray, end: int = END) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of input classes and the classes to predict, each of which is in one window only.

    Ends of text fill the context before a text.  With their own ``end``, subword ids can take the place of classes.
    """
    count = len(classes) // SCORED + 1
    inputs = np.full(CONTEXT + count * SCORED, end, dtype=np.int64)
    inputs[CONTEXT + 1:CONTEXT + 1 + len(classes)] = classes
    targets = np.full(count * SCORED, PADDING, dtype=np.int64)
    targets[:len(classes)], targets[len(classes)] = classes, end
    views = np.lib.stride_tricks.sliding_window_view(inputs, CONTEXT + SCORED)[::SCORED]
    return views, targets.reshape(count, SCORED)


def exponentials(logits: np.ndarray) -> None:
    """Replace logits by their exponentials."""
    if max(logits.max(initial=0), -logits.min(initial=0)) > _STEEPEST:
        np.clip(logits, -_STEEPEST, _STEEPEST, out=logits)
    np.exp(logits, out=logits)


def in_order(inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of some windows that have a target, ordered by it, with the class before each and the target."""
    wanted = targets.ravel()
    places = np.argsort(wanted.astype(np.int16), kind="stable")[np.count_nonzero(wanted == PADDING):]
    return places, inputs[:, CONTEXT:].ravel()[places], wanted[places]


def by_group(classes: np.ndarray) -> list[tuple[slice, slice]]:
    """Where each group's members stand in ``classes``, which are in order, and among all classes."""
    bounds = np.searchsorted(classes, np.arange(0, CLASSES + 1, MEMBERS)).tolist()
    return [(slice(*bounds[group:group + 2]), slice(group * MEMBERS, (group + 1) * MEMBERS)) for group in range(GROUPS)]


def summed_by_class(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The sum of the ``rows`` of each class."""
    order = np.argsort(classes.astype(np.int16), kind="stable")
    rows, classes = rows.take(order, axis=0), classes[order]
    member = _PLACE_OF.take(classes, axis=0)
    return np.concatenate([member[places].T @ rows[places] for places, _ in by_group(classes)])


def successions(texts: list[np.ndarray], vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of successive subwords and how often each occurs; ``vocabulary`` stands for the end before and after a text."""
    end = np.array([vocabulary])
    ids = np.concatenate([end, *(part for text in texts for part in (text.astype(np.int64), end))])
    pairs, uses = np.unique(ids[:-1] * (vocabulary + 1) + ids[1:], return_counts=True)
    return *np.divmod(pairs, vocabulary + 1), uses


def tally_of(texts: list[np.ndarray], vocabulary: int) -> Tally:
    """Sums over the successive subwords of ``texts``."""
    first, second, uses = successions(texts, vocabulary)

    def tally(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        table = np.zeros((rows.max() + 1, columns.max() + 1))
        both = (rows[first] >= 0) & (columns[second] >= 0)
        np.add.at(table, (rows[first[both]], columns[second[both]]), uses[both])
        return table

    return tally


def subword_classes(tally: Tally, vocabulary: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A class for every subword, and its smoothed share of the class's uses."""
    counts = tally(np.zeros(vocabulary + 1, np.int64), np.arange(vocabulary + 1))[0, :vocabulary]
    ranked = np.argsort(-counts, kind="stable")
    own = ranked[:OWN_CLASS]
    class_of = np.full(vocabulary, OWN_CLASS)
    class_of[own] = np.arange(OWN_CLASS)
    others = ranked[OWN_CLASS:][counts[ranked[OWN_CLASS:]] > 0]
    if len(others) > END - OWN_CLASS:
        # Group by the frequent neighbours on either side, in a few principal directions.
        place, frequent = np.full(vocabulary + 1, -1), np.full(vocabulary + 1, -1)
        place[others], frequent[own] = np.arange(len(others)), np.arange(OWN_CLASS)
        company = np.concatenate([tally(frequent, place).T, tally(place, frequent)], axis=1)
        company = np.sqrt(company / np.maximum(1, company.sum(axis=1, keepdims=True)))
        _, vectors = np.linalg.eigh(company.T @ company)
        points = company @ vectors[:, -16:]
        centres = points[rng.choice(len(points), END - OWN_CLASS - 1, replace=False)]
        for _ in range(12):
            nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            sizes = np.bincount(nearest, minlength=len(centres))
            sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centres)
        class_of[others] = OWN_CLASS + 1 + nearest
    smoothed = counts + 0.02
    return class_of, smoothed / np.bincount(class_of, smoothed, CLASSES)[class_of]


def untrained(tally: Tally, vocabulary: int, seed: int = 7) -> AttentionModel:
    """A model that knows the classes, their shares and what follows the last subword, but has random attention."""
    rng = np.random.default_rng(seed)
    class_of, share = subword_classes(tally, vocabulary, rng)
    with_end = np.append(class_of, END)
    pairs = tally(with_end, with_end)
    pairs = np.pad(pairs, [(0, CLASSES - size) for size in pairs.shape])
    alone = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    after = (pairs + 20 * alone) / (pairs.sum(axis=1, keepdims=True) + 20)
    groups = after.reshape(CLASSES, GROUPS, MEMBERS).sum(axis=2)
    sizes = {"query": (CLASSES, WIDTH), "key": (CLASSES, WIDTH), "value": (CLASSES, WIDTH), "out": (WIDTH, CLASSES),
             "out_group": (WIDTH, GROUPS), "query_at": (SCORED, WIDTH), "key_at": (CONTEXT + SCORED, WIDTH)}
    weights = {name: rng.normal(0, 0.05, size).astype("f4") for name, size in sizes.items()}
    weights["after"] = np.log(after / np.repeat(groups, MEMBERS, axis=1)).astype("f4")
    weights["after_group"] = np.log(groups).astype("f4")
    return AttentionModel(class_of, share, weights)


def learn(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray, steps: int, begun: float = 0, done: float = 1) -> None:
    """Improve the attention weights by Adam on windows, all of which are used before one is used again.

    The rate falls towards the end of the training, of which this call covers the part from ``begun`` to ``done``.
    """
    rng, waiting = np.random.default_rng(len(inputs)), np.empty(0, np.int64)
    # The weights become parts of one array, so that a step changes all of them at once.
    names = [name for name in model.weights if not name.startswith("after")]
    weights = np.concatenate([model.weights[name].ravel() for name in names])
    ends = np.cumsum([model.weights[name].size for name in names])[:-1]
    model.weights |= {name: part.reshape(model.weights[name].shape) for name, part in zip(names, np.split(weights, ends), strict=True)}
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        while len(waiting) < BATCH:
            waiting = np.append(waiting, rng.permutation(len(inputs)))
        drawn, waiting = waiting[:BATCH], waiting[BATCH:]
        rate = 0.01 * min(1, step / 20, 2 * (1 - begun - (done - begun) * step / (steps + 1)))
        slopes = gradients(model, inputs[drawn].astype(np.int64), targets[drawn].astype(np.int64))
        slope = np.concatenate([slopes[name].ravel() for name in names])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= rate / (1 - 0.9**step) * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)


def train(texts: list[np.ndarray], vocabulary: int, steps: int | None = None) -> AttentionModel:
    """Fit a model to texts of subword ids that fit into memory, by all of their windows."""
    model = untrained(tally_of(texts, vocabulary), vocabulary)
    windows = [windows_of(model.class_of[ids]) for ids in texts] or [windows_of(np.empty(0, np.int64))]
    inputs, targets = (np.concatenate(each) for each in zip(*windows, strict=True))
    learn(model, inputs, targets, steps or max(LEAST_STEPS, len(inputs) // BATCH))
    return model


def gradients(model: AttentionModel, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss over the scored places of some windows."""
    w, run = model.weights, model.attend(inputs)
    places, last, wanted = in_order(inputs, targets)
    seen = run["seen"].reshape(-1, WIDTH).take(places, axis=0)
    (of_group, group_sums), (of_member, member_sums) = model.odds(seen, last, wanted)
    for error, sums, right in ((of_group, group_sums, _GROUP_OF), (of_member, member_sums, _PLACE_OF)):
        error /= sums
        error -= right.take(wanted, axis=0)
        error /= np.float32(max(1, len(places)))
    of_seen, of_out = of_group @ w["out_group"].T, np.empty_like(w["out"])
    for part, classes in by_group(wanted):
        of_seen[part] += of_member[part] @ w["out"][:, classes].T
        of_out[:, classes] = seen[part].T @ of_member[part]

    slopes = np.zeros((targets.size, WIDTH), dtype="f4")
    slopes[places] = of_seen
    slopes = slopes.reshape(run["seen"].shape)
    slopes /= run["total"]
    scores = run["value"] @ slopes.transpose(0, 2, 1).copy()
    scores -= np.einsum("ijk,ijk->ij", slopes, run["seen"])[:, None]
    scores *= run["attention"]
    of_query = scores.transpose(0, 2, 1) @ run["key"]
    of_inputs = np.empty((*inputs.shape, 2 * WIDTH), dtype="f4")
    np.matmul(scores, run["query"], out=of_inputs[..., :WIDTH])
    np.matmul(run["attention"], slopes, out=of_inputs[..., WIDTH:])
    of_keys, of_values = np.split(summed_by_class(of_inputs.reshape(-1, 2 * WIDTH), inputs.ravel()), 2, axis=1)
    return {
        "out": of_out, "out_group": seen.T @ of_group, "key": of_keys, "value": of_values,
        "query": summed_by_class(of_query.reshape(-1, WIDTH), inputs[:, CONTEXT:].ravel()),
        "query_at": of_query.sum(axis=0), "key_at": of_inputs.sum(axis=0)[:, :WIDTH],
    }

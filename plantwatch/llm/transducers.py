"""Weighted acyclic automata that count sequences of words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ARC = np.dtype([("parent", "<i4"), ("label", "<i4"), ("weight", "<i8")])


@dataclass
class Counts:
    """Each path from the root spells a sequence, and the state it reaches holds the sequence's count.

    ``levels`` has one array of arcs for each depth, sorted by the state that an
    arc leaves (``parent``) and its ``label``, a place in ``words``.  The arc's
    own place is the number of the state it leads to.
    """

    words: pa.Array
    levels: list[np.ndarray]

    @classmethod
    def of(cls, words: pa.Array, rows: np.ndarray, weights: np.ndarray) -> Counts:
        """Count the sequences in ``rows``: places in ``words``, with -1 after the last one.

        Equal sequences share one path, and their weights are summed.
        """
        at, state, levels, size = np.arange(len(rows)), np.zeros(len(rows), np.int64), [], int(rows.max(initial=0)) + 1
        for depth in range(rows.shape[1]):
            live = rows[at, depth] >= 0
            at, state = at[live], state[live]
            if not len(at):
                break
            keys, state = np.unique(state * size + rows[at, depth], return_inverse=True)
            ends = rows[at, depth + 1] < 0 if depth + 1 < rows.shape[1] else np.ones(len(at), bool)
            arcs = np.empty(len(keys), _ARC)
            arcs["parent"], arcs["label"] = np.divmod(keys, size)
            arcs["weight"] = np.bincount(state[ends], weights[at[ends]], len(keys))  # exact below 2**53
            levels.append(arcs)
        return cls(words, levels)

    def sequences(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """``rows`` and ``weights``, as for ``of``, with room for ``depth`` words."""
        rows, weights, before = [], [], np.zeros((1, 0), np.int32)
        for arcs in self.levels:
            before = np.column_stack([before[arcs["parent"]], arcs["label"]])
            counted = arcs["weight"] > 0
            full = np.full((counted.sum(), depth), -1, np.int32)
            full[:, : before.shape[1]] = before[counted]
            rows.append(full)
            weights.append(arcs["weight"][counted])
        if not rows:
            return np.zeros((0, depth), np.int32), np.zeros(0, np.int64)
        return np.concatenate(rows), np.concatenate(weights)

    @classmethod
    def union(cls, parts: list[Counts], depth: int) -> Counts:
        """One automaton with the summed counts of all."""
        joined = pa.chunked_array([part.words for part in parts], pa.string()).combine_chunks().dictionary_encode()
        if isinstance(joined, pa.ChunkedArray):
            joined = joined.combine_chunks()
        place, rows, weights, done = joined.indices.to_numpy(), [], [], 0
        for part in parts:
            row, weight = part.sequences(depth)
            own = np.append(place[done : done + len(part.words)], -1)
            rows.append(own[row])
            weights.append(weight)
            done += len(part.words)
        return cls.of(joined.dictionary, np.concatenate(rows), np.concatenate(weights))

    def compose(self, words: pa.Array, rows: np.ndarray) -> np.ndarray:
        """The counts of the sequences in ``rows`` (places in ``words``), 0 for unknown ones."""
        own = np.append(pc.fill_null(pc.index_in(words, self.words), -2).to_numpy(), -1)
        rows, size = own[rows], max(1, len(self.words))
        state, found = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        for depth, arcs in enumerate(self.levels[: rows.shape[1]]):
            walking = walking[rows[walking, depth] != -1]
            keys = arcs["parent"].astype(np.int64) * size + arcs["label"]
            wanted = state[walking] * size + rows[walking, depth]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = (keys[at] == wanted) & (rows[walking, depth] >= 0)
            found[walking] = np.where(known, arcs["weight"][at], 0)
            state[walking] = at
            walking = walking[known]
        if len(self.levels) < rows.shape[1]:
            found[walking[rows[walking, len(self.levels)] != -1]] = 0
        return found

    def split(self) -> list[Counts]:
        """The automaton behind each arc of the root; these lie side by side on every level."""
        tops = len(self.levels[0]) if self.levels else 0
        cuts = [np.arange(tops + 1)]
        for arcs in self.levels[1:]:
            cuts.append(np.searchsorted(arcs["parent"], cuts[-1]))
        out = []
        for top in range(tops):
            levels = []
            for depth in range(1, len(self.levels)):
                arcs = self.levels[depth][cuts[depth][top] : cuts[depth][top + 1]].copy()
                if not len(arcs):
                    break
                arcs["parent"] -= cuts[depth - 1][top]
                levels.append(arcs)
            labels = [arcs["label"] for arcs in levels] or [np.zeros(0, np.int64)]
            used, labels = np.unique(np.concatenate(labels), return_inverse=True)
            done = 0
            for arcs in levels:
                arcs["label"] = labels[done : done + len(arcs)]
                done += len(arcs)
            out.append(Counts(self.words.take(pa.array(used)), levels))
        return out


def to_table(automata: list[Counts]) -> pa.Table:
    """One row for each automaton: its words, the size of each level, and all arcs."""
    ends = np.append(0, np.cumsum([len(x.words) for x in automata])).astype(np.int32)
    words = pa.concat_arrays([x.words for x in automata] or [pa.array([], pa.string())])
    sizes = [np.array([len(arcs) for arcs in x.levels], "<i8").tobytes() for x in automata]
    arcs = [b"".join(arcs.tobytes() for arcs in x.levels) for x in automata]
    return pa.table({"words": pa.ListArray.from_arrays(pa.array(ends), words),
                     "sizes": pa.array(sizes, pa.binary()), "arcs": pa.array(arcs, pa.binary())})


def from_table(table: pa.Table) -> list[Counts]:
    """The automata in the rows of ``to_table``."""
    out = []
    for words, sizes, arcs in zip(table["words"], table["sizes"].to_pylist(), table["arcs"].to_pylist()):
        cuts = np.cumsum(np.frombuffer(sizes, "<i8"))
        levels = np.split(np.frombuffer(arcs, _ARC), cuts[:-1]) if len(cuts) else []
        out.append(Counts(words.values.cast(pa.string()), levels))
    return out

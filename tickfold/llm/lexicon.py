"""A word-to-token-id lexicon stored as a minimal acyclic transducer (Mihov and Maurel, 2000).

Each arc consumes one byte and emits the token ids common to all words that pass through it. Ids
are emitted as early as possible, which lets words with a common suffix share states.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from tickfold.llm.arcs import ArcIndex
from tickfold.llm.arrays import string_buffers, counts_to_offsets, concat_ranges

# End-of-word sentinel that never occurs in UTF-8. It lets all words share a single final state.
_END = 0xFF


@dataclass(frozen=True)
class Lexicon:
    """A transducer with its arcs stored in flat arrays. The last state is the start state."""

    arcs: ArcIndex
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[str, list[int]]) -> Self:
        """Build the transducer bottom-up, deduplicating equivalent states."""
        state_ids: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                children = list(group)
                prefix = commonprefix([ids for _, ids in children])
                target = (
                    0
                    if label == _END
                    else build_state(children, depth + 1, len(prefix))
                )
                arcs.append((label, target, prefix[num_emitted:]))
            return state_ids.setdefault(tuple(arcs), len(state_ids))

        encoded = (
            (word.encode() + bytes([_END]), tuple(ids))
            for word, ids in ids_by_word.items()
        )
        build_state(sorted(encoded), 0, 0)

        arcs = [
            (source, *arc) for outgoing, source in state_ids.items() for arc in outgoing
        ]
        sources, labels, targets = (
            np.array([arc[n] for arc in arcs], np.int64) for n in range(3)
        )
        outputs = [arc[3] for arc in arcs]
        return cls(
            ArcIndex.of(sources, labels, len(state_ids)),
            targets,
            counts_to_offsets([len(ids) for ids in outputs]),
            np.fromiter(chain.from_iterable(outputs), np.int32),
        )

    @property
    def states(self) -> int:
        return len(self.arcs.masks) // 4

    def to_bytes(self) -> bytes:
        """Serialise the lexicon to the Arrow IPC file format read by `memory_map`."""
        arrays = (*self.arcs, self.targets, self.output_offsets, self.outputs)
        batch = pa.record_batch(
            {str(n): pa.array([values]) for n, values in enumerate(arrays)}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def memory_map(cls, path: str) -> Self:
        """Memory-map a local lexicon file, so tasks on the same machine share its pages."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        masks, arcs_before, *rest = (
            column.values.to_numpy() for column in batch.columns
        )
        return cls(ArcIndex(masks, arcs_before), *rest)

    def transduce(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of `words`. Return a known-word mask, token ids and each id's word index.

        Each word's ids are in order, but are interleaved with those of other words.
        """
        content, offsets = string_buffers(words)
        content = np.insert(content, offsets[1:], _END)
        active = np.arange(len(words))
        positions = offsets[:-1] + active
        states = np.full(len(words), self.states - 1)
        is_known = np.zeros(len(words), bool)
        word_trace = [active[:0]]
        arc_trace = [active[:0]]
        while len(active):
            matched, arcs = self.arcs.follow(states, content[positions])
            active = active[matched]
            positions = positions[matched] + 1
            states = self.targets[arcs]
            word_trace.append(active)
            arc_trace.append(arcs)
            is_known[active[states == 0]] = True
            non_final = np.flatnonzero(states)
            active = active[non_final]
            positions = positions[non_final]
            states = states[non_final]

        word_indices = np.concatenate(word_trace)
        arcs = np.concatenate(arc_trace)
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        starts = self.output_offsets[arcs]
        counts = self.output_offsets[arcs + 1] - starts
        return (
            is_known,
            self.outputs[concat_ranges(starts, counts)],
            np.repeat(word_indices, counts),
        )

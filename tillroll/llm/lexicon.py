"""A minimal acyclic finite-state transducer (FST) from words to token ids that processes can memory-map and share.

Each id is emitted on the first arc that determines it. Words with a common suffix can then share states, which
are stored once (Mihov and Maurel, 2001).
"""

from array import array
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillroll.llm.texts import Texts, sizes_to_offsets, concat_lists, split_into_lists

# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, ids) ``entries``, which must be in ascending order, into an FST serialized as an Arrow file.

    The file holds the arcs, ordered by state and label with the start state last, and their rank index. Only the
    states along the most recent word are pending at any time; the others are already minimized.
    """
    state_ids: dict[str, int] = {}
    keys = array("q")
    targets = array("q")
    output_sizes = array("i")
    output_ids = array("i")
    pending_states: list[list[tuple]] = [[]]
    previous_word = b""

    def register_state(arcs: list[tuple]) -> int:
        if (signature := repr(arcs)) not in state_ids:
            state_ids[signature] = len(state_ids) + 1
            for label, output, target in sorted(arcs):
                keys.append(len(state_ids) * _NUM_LABELS + label)
                targets.append(target)
                output_sizes.append(len(output))
                output_ids.extend(output)
        return state_ids[signature]

    def minimize_states_beyond(depth: int) -> None:
        """Minimize states deeper than ``depth``, pushing each state's common output prefix to its incoming arc."""
        for label in reversed(previous_word[depth:]):
            arcs = pending_states.pop()
            output_prefix = (
                commonprefix([output for _, output, _ in arcs])
                if arcs[1:]
                else arcs[0][1]
            )
            state = register_state(
                [
                    (label, output[len(output_prefix) :], target)
                    for label, output, target in arcs
                ]
            )
            pending_states[-1].append((label, output_prefix, state))

    # Prepend the empty word so that even an empty lexicon has an arc.
    for word, ids in chain([(b"", ())], entries):
        minimize_states_beyond(depth := len(commonprefix([previous_word, word])))
        pending_states += [[] for _ in word[depth:]]
        pending_states[-1].append((_END_LABEL, tuple(ids), 0))
        previous_word = word
    minimize_states_beyond(0)
    register_state(pending_states[0])

    outputs = split_into_lists(np.asarray(output_ids), np.asarray(output_sizes))
    columns = {
        "keys": np.asarray(keys),
        "outputs": outputs,
        "targets": np.asarray(targets, np.int32),
    }
    columns["index"] = _build_rank_index(
        columns["keys"], (len(state_ids) + 1) * _NUM_LABELS
    )
    table = pa.table(
        {
            name: split_into_lists(values, [len(values)])
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _build_rank_index(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Build one entry per 32 possible keys: a presence bitmap (low bits) and the count of earlier arcs (high bits)."""
    bitmaps = np.zeros((key_count >> 5) + 1, np.int64)
    np.add.at(bitmaps, keys >> 5, 1 << (keys & 31))
    return sizes_to_offsets(np.bitwise_count(bitmaps))[:-1] << 32 | bitmaps


@dataclass(frozen=True)
class Lexicon:
    """The arcs of a compiled lexicon. The arrays are views of the memory-mapped file."""

    keys: np.ndarray
    outputs: pa.ListArray
    targets: np.ndarray
    index: np.ndarray

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        keys, targets, index = (
            batch[name].values.to_numpy() for name in ("keys", "targets", "index")
        )
        return cls(keys, batch["outputs"].values, targets, index)

    @property
    def state_count(self) -> int:
        return self.keys[-1] // _NUM_LABELS + 1

    def look_up(self, words: Texts) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known ``words`` and their token ids. Traversal is vectorized across all words."""
        labels = np.insert(words.data.astype(np.int16), words.bounds[1:], _END_LABEL)
        sizes = np.diff(words.bounds) + 1
        offsets = sizes_to_offsets(sizes)
        path = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.state_count - 1)
        while len(positions):
            lookup_keys = states.astype(np.int64) * _NUM_LABELS + labels.take(positions)
            entries = self.index.take(lookup_keys >> 5)
            # Shift the lookup key's bit into the highest position, discarding the bits of later keys.
            bitmaps = entries.astype(np.uint32) << (~lookup_keys.astype(np.uint32) & 31)
            arcs = (
                np.where(
                    bitmaps >= 1 << 31, (entries >> 32) + np.bitwise_count(bitmaps), 0
                )
                - 1
            )
            path[positions], states = arcs, self.targets.take(arcs)
            active_indices = np.flatnonzero((arcs >= 0) & (states > 0))
            positions = positions.take(active_indices) + 1
            states = states.take(active_indices)

        is_known = path[offsets[1:] - 1] >= 0
        return is_known, concat_lists(
            self.outputs.take(path[np.repeat(is_known, sizes)]),
            sizes_to_offsets(sizes[is_known]),
        )

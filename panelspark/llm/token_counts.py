"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Implements LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). Each node of the
vocabulary trie stores the number of pieces that longest-match-first would emit for its prefix, and
a failure link to the node for the remainder, so matching never backtracks.
"""

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Collection
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, struct
from sentencepiece import SentencePieceProcessor

from panelspark.llm.arrays import list_parts, make_struct_array, segment_sums
from panelspark.llm.frames import share
from panelspark.llm.texts import TextBatch, apply_text_udf

# Root nodes: start of a word, continuation after a completed piece, and unmatchable word.
_START, _INSIDE, _UNKNOWN = 0, 1, 2
_NUM_ROOT_NODES = 3
# Matches a punctuation mark, which counts as a separate word, or non-ASCII whitespace.
_WORD_BREAK_PATTERN = r"([!-/:-@\[-`{-~\pP])|[\pZ\x{85}]"
# With this many active words or fewer, a scalar loop is cheaper than vectorized steps.
_SMALL_WORD_COUNT = 8


class Vocabulary(NamedTuple):
    """The word-initial pieces (``first``) and continuation pieces (``later``) of a tokenizer."""

    first: Collection[str]
    later: Collection[str]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a SentencePiece ``.model``, a WordPiece ``.json`` or a file with one piece per line.

        SentencePiece can start a word with any single character, so those pieces go in both sets.
        """
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            special_checks = (model.is_control, model.is_unknown, model.is_byte)
            ids = (
                n
                for n in range(len(model))
                if not any(check(n) for check in special_checks)
            )
            pieces = [model.id_to_piece(n) for n in ids]
            continuation = {piece for piece in pieces if not piece.startswith("▁")}
            initial = {piece[1:] for piece in pieces if piece.startswith("▁")} - {""}
            return cls(
                initial | {piece for piece in continuation if len(piece) == 1},
                continuation,
            )
        text = Path(path).read_text("utf-8")
        pieces = (
            json.loads(text)["model"]["vocab"]
            if path.endswith(".json")
            else text.split()
        )
        continuation = {piece[2:] for piece in pieces if piece.startswith("##")}
        return cls(
            {piece for piece in pieces if not piece.startswith("##")}, continuation
        )


@dataclass(frozen=True)
class WordPieceAutomaton:
    """A LinMaxMatch automaton stored as flat arrays.

    ``edges`` holds the sorted keys ``256 * node + byte``, and edge ``i`` leads to node ``i + 3``.
    If a node has no edge for a byte, ``popped`` pieces are emitted and matching resumes from its
    ``failure`` node. ``final`` is the number of pieces still to emit when a word ends at the node,
    or -1 if the word cannot be matched.
    """

    edges: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Self:
        """Build the automaton breadth-first, so each node's failure node is built before it."""
        transitions: dict[int, int] = {}
        failure = [_UNKNOWN] * _NUM_ROOT_NODES
        popped = [0] * _NUM_ROOT_NODES
        final = [0, 0, -1]
        queue = deque(zip((_START, _INSIDE), map(_build_trie, vocabulary)))
        while queue:
            parent, children = queue.popleft()
            for byte in sorted(children.keys() - {None}):
                if None in children[byte]:
                    fallback, num_pieces = _INSIDE, 1
                else:
                    fallback = failure[parent]
                    num_pieces = popped[parent]
                    while (
                        fallback != _UNKNOWN
                        and 256 * fallback + byte not in transitions
                    ):
                        fallback, num_pieces = (
                            failure[fallback],
                            num_pieces + popped[fallback],
                        )
                    fallback = transitions.get(256 * fallback + byte, _UNKNOWN)
                transitions[256 * parent + byte] = len(failure)
                queue.append((len(failure), children[byte]))
                failure.append(fallback)
                popped.append(num_pieces)
                final.append(
                    -1 if final[fallback] < 0 else num_pieces + final[fallback]
                )
        # The last edge is a sentinel that keeps every binary search in bounds.
        return cls(
            *map(np.array, ([*transitions, 256 * len(failure)], failure, popped, final))
        )

    def count(self, words: TextBatch) -> np.ndarray:
        """Return each word's piece count, or -1 if it cannot be matched. Vectorized over words."""
        positions = words.offsets[:-1].copy()
        ends = words.offsets[1:]
        nodes = np.full(len(words), _START)
        piece_counts = np.zeros(len(words), np.int64)
        active = np.flatnonzero(positions < ends)
        while len(active) > _SMALL_WORD_COUNT:
            current_nodes = nodes[active]
            keys = 256 * current_nodes + words.data[positions[active]]
            edges = np.searchsorted(self.edges, keys)
            found = self.edges[edges] == keys
            nodes[active] = next_nodes = np.where(
                found, edges + _NUM_ROOT_NODES, self.failure[current_nodes]
            )
            piece_counts[active] += np.where(found, 0, self.popped[current_nodes])
            positions[active] += found
            active = active[
                (positions[active] < ends[active]) & (next_nodes != _UNKNOWN)
            ]
        for word in active:
            nodes[word], num_pieces = self._walk(
                nodes[word], words.data[positions[word] : ends[word]]
            )
            piece_counts[word] += num_pieces
        return np.where(self.final[nodes] < 0, -1, piece_counts + self.final[nodes])

    def _walk(self, node: int, data: np.ndarray) -> tuple[int, int]:
        edges, failure, popped = map(
            memoryview, (self.edges, self.failure, self.popped)
        )
        node, num_pieces = int(node), 0
        for byte in data.tobytes():
            while (
                edges[edge := bisect_left(edges, 256 * node + byte)]
                != 256 * node + byte
            ):
                node, num_pieces = failure[node], num_pieces + popped[node]
                if node == _UNKNOWN:
                    return node, num_pieces
            node = edge + _NUM_ROOT_NODES
        return node, num_pieces


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full ``text`` in a single scan.

    Words are split on whitespace, and each punctuation mark counts as a separate word. Case is
    preserved. Words of any length are tokenized greedily, longest match first; a word that cannot
    be matched counts as one unknown token. Null or empty texts get zero for all three counts. Rows
    are counted independently and are not deduplicated. Existing columns with these names are
    overwritten, and all other columns pass through.
    """
    automaton = share(docs.sparkSession, WordPieceAutomaton.of(vocabulary))

    def count_batch(texts: TextBatch) -> pa.Array:
        chunks, text_offsets = list_parts(
            pc.ascii_split_whitespace(texts.to_arrow().view(pa.string()))
        )
        dict_encoded = chunks.dictionary_encode()
        spaced = pc.replace_substring_regex(
            dict_encoded.dictionary, _WORD_BREAK_PATTERN, r" \1 "
        )
        words, chunk_offsets = list_parts(pc.ascii_split_whitespace(spaced))
        piece_counts = automaton.value.count(TextBatch.of(words))
        dict_indices = dict_encoded.indices.to_numpy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return segment_sums(
                segment_sums(values, chunk_offsets)[dict_indices], text_offsets
            )

        return make_struct_array(
            n_words=sum_per_text(piece_counts != 0),
            n_tokens=sum_per_text(abs(piece_counts)),
            n_unknown=sum_per_text(piece_counts < 0),
        )

    count_columns = ("n_words", "n_tokens", "n_unknown")
    counts = apply_text_udf(
        count_batch,
        ", ".join(f"{name} long" for name in count_columns),
        make_valid_utf8("text"),
    )
    with_counts = docs.drop(*count_columns).select(
        struct("*").alias("row"), counts.alias("counts")
    )
    return with_counts.select("row.*", "counts.*")


def _build_trie(pieces: Collection[str]) -> dict:
    """Build a trie of nested dicts keyed by byte, where a ``None`` key marks the end of a piece."""
    root: dict = {}
    for piece in pieces:
        node = root
        for byte in piece.encode():
            node = node.setdefault(byte, {})
        node[None] = {}
    return root

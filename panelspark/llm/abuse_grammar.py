"""A weighted grammar for detecting abusive language, composed of five finite-state transducers.

The first three tag each word as reported speech, negated or targeted at someone. The last two match
and score threats and insults in the tagged words. As a result, "you are an idiot" scores higher
than "an idiot mistake", while "you are not an idiot" and "she said that you are an idiot" score
low or zero.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from panelspark.llm.arrays import HashSet, mix64, find_run_starts
from panelspark.llm.texts import TextBatch, WordBatch
from panelspark.llm.transducers import Arc, ArcTable, Transducer, compose

TokenKind = IntEnum(
    "Kind",
    "WORD TARGET NEGATION REPORT INTENT QUOTE PAUSE STOP LINE VIOLENCE INSULT",
    start=0,
)

# English words by token kind. Contractions are split at the apostrophe, so "t" comes from "n't"
# and "ll" from the contracted "will".
ENGLISH_LEXICON = {
    TokenKind.TARGET: "you your yours yourself yourselves u ur he him she her they them",
    TokenKind.NEGATION: "not no never neither nor nobody hardly t cannot dont wont isnt arent",
    TokenKind.REPORT: "said says wrote writes called calls told tells claimed claims alleged shouted"
    " yelled posted quoted reported threatened accused",
    TokenKind.INTENT: "will ll shall gonna going should must want wanna deserve deserves hope",
    TokenKind.STOP: "but however although whereas",
    TokenKind.VIOLENCE: "kill killed murder murdered shoot shot stab stabbed strangle strangled hang"
    " hanged lynch lynched burn beat beaten punch hurt torture tortured",
}
# Punctuation by token kind.
_PUNCTUATION_BY_KIND = {
    TokenKind.QUOTE: b'"',
    TokenKind.PAUSE: b",:",
    TokenKind.STOP: b".!?;",
    TokenKind.LINE: b"\n",
}
# Typographic punctuation mapped to its ASCII equivalent.
_PUNCTUATION_REPLACEMENTS = {
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "‘": "'",
    "’": "'",
    "…": ".",
    "—": ",",
}

# An insult's weight is its strength: the term's rounded log-odds for toxic versus other texts.
MAX_STRENGTH = 9
_AIMED, _THREAT, _BARE_THREAT = 4.0, 10.0, 5.0
_REPORTED_SHARE, _FURTHER_INSULT_SHARE = 0.2, 0.75
# The negation scope, and the maximum distance from an offensive term to a later target, in words.
_NEGATED_WORDS, _TARGET_DISTANCE = 4, 3
# Prefix lengths used as stems, so an insult also matches its inflected forms.
_STEM_BYTES = (4, 5, 6, 7)


class Token(NamedTuple):
    """The input and output symbol of the transducers."""

    kind: TokenKind
    strength: int = 0
    reported: bool = False
    negated: bool = False
    aimed: bool = False
    threat: bool = False

    @property
    def ends_clause(self) -> bool:
        """Whether this token is a clause boundary, which resets pattern matching."""
        return self.kind in (TokenKind.STOP, TokenKind.LINE)

    def weighed(self, weight: float) -> float:
        """Return the weight, discounted if the token is in reported speech."""
        return weight * (_REPORTED_SHARE if self.reported else 1)


def _tag_reported_speech(state: tuple[bool, bool], token: Token) -> Arc:
    """Tag tokens in quotations and indirect speech as reported.

    A quotation ends at the closing quote or end of line; indirect speech ends with the clause.
    """
    in_quote, in_report = state
    in_quote = token.kind != TokenKind.LINE and in_quote != (
        token.kind == TokenKind.QUOTE
    )
    in_report = not token.ends_clause and (in_report or token.kind == TokenKind.REPORT)
    return Arc((in_quote, in_report), token._replace(reported=in_quote or in_report))


def _tag_negation(words_left: int, token: Token) -> Arc:
    """Tag the next few words after a negation as negated.

    A pause, a clause boundary or a second negation ends the scope early.
    """
    if token.kind == TokenKind.NEGATION:
        return Arc(0 if words_left else _NEGATED_WORDS, token)
    if token.ends_clause or token.kind == TokenKind.PAUSE:
        return Arc(0, token)
    return Arc(max(words_left - 1, 0), token._replace(negated=words_left > 0))


def _tag_target(state: tuple[bool, int], token: Token) -> Arc:
    """Set ``aimed`` on offensive terms and targets that occur together in a clause.

    An offensive term is tagged if a target precedes it; a target is tagged if it closely follows an
    offensive term.
    """
    has_target, words_left = state
    if token.ends_clause:
        return Arc((False, 0), token)
    if token.kind == TokenKind.TARGET:
        return Arc((True, 0), token._replace(aimed=words_left > 0))
    if token.kind >= TokenKind.VIOLENCE and not token.negated:
        return Arc((has_target, _TARGET_DISTANCE), token._replace(aimed=has_target))
    return Arc((has_target, max(words_left - 1, 0)), token)


def _match_threat(state: tuple[bool, bool], token: Token) -> Arc:
    """Match threats like "will kill you", "you should be shot" and, at lower weight, "kill them"."""
    has_intent, has_violence = state
    if token.ends_clause:
        return Arc((False, False), token)
    if token.kind == TokenKind.INTENT:
        return Arc((not token.negated, has_violence), token)
    if token.kind == TokenKind.VIOLENCE and not token.negated:
        if not (has_intent and token.aimed):
            return Arc((has_intent, True), token)
    elif not (has_violence and token.kind == TokenKind.TARGET and token.aimed):
        return Arc(state, token)
    weight = token.weighed(_THREAT if has_intent else _BARE_THREAT)
    return Arc((False, False), token._replace(threat=True), weight)


def _match_insult(state: tuple[bool, bool], token: Token) -> Arc:
    """Score insults, discounting all but the first in a clause and adding the target bonus once."""
    has_insult, has_target = state
    if token.ends_clause:
        return Arc((False, False), token)
    weight = 0.0
    if token.kind == TokenKind.INSULT and not token.negated:
        weight = token.strength * (_FURTHER_INSULT_SHARE if has_insult else 1)
        has_insult = True
    if has_insult and token.aimed and not has_target:
        weight, has_target = weight + _AIMED, True
    return Arc((has_insult, has_target), token, token.weighed(weight))


TRANSDUCER_CASCADE = (
    Transducer((False, False), _tag_reported_speech),
    Transducer(0, _tag_negation),
    Transducer((False, 0), _tag_target),
    Transducer((False, False), _match_threat),
    Transducer((False, False), _match_insult),
)
# Symbols index into this tuple: a token kind, or ``TokenKind.VIOLENCE`` plus an insult's strength.
ALPHABET = (
    *(Token(kind) for kind in TokenKind if kind != TokenKind.INSULT),
    *(Token(TokenKind.INSULT, strength) for strength in range(1, MAX_STRENGTH + 1)),
)


class Clauses(NamedTuple):
    """Matched clauses as parallel arrays: ``text`` index, byte range in it, weight and flags."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    weight: np.ndarray
    threat: np.ndarray
    aimed: np.ndarray
    reported: np.ndarray


@dataclass(frozen=True, eq=False)
class Grammar:
    """A lexicon mapping ``terms`` to ``symbols``, and the composed transducer that reads them."""

    terms: HashSet
    symbols: np.ndarray
    machine: ArcTable
    marks: np.ndarray

    @classmethod
    def of(
        cls,
        insult_strengths: Mapping[int, int],
        words_by_kind: Mapping[TokenKind, str] = ENGLISH_LEXICON,
    ) -> Self:
        """Compile a grammar. ``insult_strengths`` maps each word or stem hash to its strength."""
        lexicon = {
            term: TokenKind.VIOLENCE + strength
            for term, strength in insult_strengths.items()
        }
        for kind, words in words_by_kind.items():
            lexicon |= dict.fromkeys(hash_whole_words(words.split()), kind)
        terms = np.sort(np.array(list(lexicon), np.int64).view(np.uint64))
        symbols = np.array(
            [lexicon[term] for term in terms.view(np.int64).tolist()], np.uint8
        )
        cascade = compose(*TRANSDUCER_CASCADE, Transducer(None, _emit_output_flags))
        machine = ArcTable.of(cascade, ALPHABET)
        return cls(HashSet(terms), symbols, machine, np.array(machine.outputs))

    def match(self, texts: TextBatch) -> tuple[Clauses, np.ndarray]:
        """Return the clauses with a positive weight, and the word count of each text."""
        texts = normalize_texts(texts)
        words = WordBatch.of(texts)
        positions, symbols = self._symbols(texts, words)
        is_end = (symbols == TokenKind.STOP) | (symbols == TokenKind.LINE)
        clause_ids = np.cumsum(is_end) - is_end
        # Clauses with no offensive term score zero, so skip them. Keep their quotes and line
        # breaks, which affect the state of later clauses.
        is_offensive = np.zeros(np.count_nonzero(is_end), bool)
        is_offensive[clause_ids[symbols >= TokenKind.VIOLENCE]] = True
        keep_mask = (
            is_offensive[clause_ids]
            | (symbols == TokenKind.QUOTE)
            | (symbols == TokenKind.LINE)
        )

        arcs = self.machine.path(symbols[keep_mask])
        positions = positions[keep_mask]
        first_indices = find_run_starts(clause_ids[keep_mask])
        weights = self.machine.weights[arcs]
        flags = np.logical_or.reduceat(
            self.marks[arcs] & (weights > 0)[:, None], first_indices
        )
        weights = np.add.reduceat(weights, first_indices)
        last_indices = np.append(first_indices[1:], len(arcs)) - 1
        start = positions[first_indices[weights > 0]]
        end = positions[last_indices[weights > 0]]
        text_indices = np.searchsorted(texts.offsets, start, "right") - 1
        spans = (start - texts.offsets[text_indices], end - texts.offsets[text_indices])
        clauses = Clauses(
            text_indices, *spans, weights[weights > 0], *flags[weights > 0].T
        )
        return clauses, np.diff(words.offsets)

    def _symbols(
        self, texts: TextBatch, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and symbol of every word and punctuation mark.

        The end of each text is treated as a line break.
        """
        terms, word_indices = hash_words_and_stems(words)
        term_indices, lexicon_indices = self.terms.find(terms)
        word_symbols = np.zeros(len(words.starts), np.uint8)
        np.maximum.at(
            word_symbols, word_indices[term_indices], self.symbols[lexicon_indices]
        )
        byte_kinds = np.frombuffer(
            texts.data.tobytes().translate(_BYTE_TO_KIND), np.uint8
        )
        punct_positions = np.flatnonzero(byte_kinds)
        positions = np.concatenate([texts.offsets[1:], punct_positions, words.starts])
        symbols = np.concatenate(
            [
                np.full(len(texts), TokenKind.LINE),
                byte_kinds[punct_positions],
                word_symbols,
            ]
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], symbols[order]


def normalize_texts(texts: TextBatch) -> TextBatch:
    """Convert punctuation to ASCII and lowercase Latin-1 capitals, preserving byte offsets."""
    data = texts.data.tobytes()
    for char, replacement in _PUNCTUATION_REPLACEMENTS.items():
        if char.encode()[:1] in data:
            data = data.replace(
                char.encode(), replacement.encode().ljust(len(char.encode()))
            )
    data = np.frombuffer(data, np.uint8).copy()
    continuation_indices = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[continuation_indices[data[continuation_indices] < 0x9F]] |= 0x20
    return TextBatch(data, texts.offsets)


def hash_words_and_stems(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes followed by the stem hashes, and the source word index of each."""
    terms = [words.hashes()]
    word_indices = [np.arange(len(words.starts))]
    prefixes = words.beginnings(max(_STEM_BYTES))
    for size in _STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts > size))
        terms.append(
            mix64(~(prefixes[word_indices[-1]] & np.uint64(2 ** (8 * size) - 1)))
        )
    return np.concatenate(terms), np.concatenate(word_indices)


def hash_whole_words(words: Iterable[str]) -> list[int]:
    """Hash whole words to signed 64-bit integers, as stored in Spark."""
    texts = normalize_texts(TextBatch.of(pa.array([" ".join(words)])))
    return WordBatch.of(texts).hashes().view(np.int64).tolist()


def _emit_output_flags(state: None, token: Token) -> Arc:
    return Arc(state, (token.threat, token.aimed, token.reported))


_BYTE_TO_KIND = bytes(
    next((kind for kind, chars in _PUNCTUATION_BY_KIND.items() if byte in chars), 0)
    for byte in range(256)
)

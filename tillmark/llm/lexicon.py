"""A weighted lexicon of abusive terms, matched against normalized text with Aho-Corasick."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick

from tillmark.llm.folding import fold

# Common abusive English terms, grouped by weight. A trailing * matches any suffix.
_SEED_TERMS = {
    8.0: "kill yourself, go die, fuck*, motherfuck*, asshole*, bitch*, bastard*, piece of shit",
    5.0: "cretin*, dumbass*, idiot*, imbecile*, moron*, scum, scumbag*, shut up, i hate you",
    2.5: "clown, disgusting, dumb, garbage, jerk, loser*, pathetic, stupid*, trash, worthless",
}
# Allowlist of harmless phrases. Term matches inside these are ignored.
_SEED_EXCEPTIONS = (
    "bastard file, circus clown, clown fish, dumb terminal, garbage can, garbage collect*, "
    "garbage truck, idiot proof, jerk chicken, knee jerk, pathetic fallacy, pond scum, soap scum, "
    "take out the trash, trash bag*, trash bin*, trash can*"
)

_REFERENCE_WORD_COUNT = 100
_MIN_WORD_COUNT = 25


class Lexicon(NamedTuple):
    """Term weights, given as the log-odds one match adds to `bias` in a 100-word text."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


SEED_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _SEED_TERMS.items()
        for term in terms.split(", ")
    },
    _SEED_EXCEPTIONS.split(", "),
)


def term_rates(
    texts: Iterable[str], terms: Sequence[str], exceptions: Sequence[str]
) -> Iterator[dict[int, float]]:
    """Yield a mapping from matched term index to length-normalized count for each text.

    Counts are divided by the square root of the text length in hundreds of words, so an isolated
    match in a long text scores low while sustained abuse scores higher as the text grows.
    """
    automaton = ahocorasick.Automaton()
    for index, entry in enumerate([*terms, *exceptions]):
        if (pattern := _entry_to_pattern(entry)).strip():
            automaton.add_word(pattern, (index, len(pattern)))
    automaton.make_automaton()
    for text in map(fold, texts):
        matches = list(automaton.iter(text)) if len(automaton) else []
        exception_positions = {
            position
            for end, (index, length) in matches
            if index >= len(terms)
            for position in range(end - length + 1, end)
        }
        counts = Counter(
            index
            for end, (index, length) in matches
            if not (
                end - length + 1 in exception_positions
                and end - 1 in exception_positions
            )
        )
        scale = (
            _REFERENCE_WORD_COUNT / max(text.count(" ") - 1, _MIN_WORD_COUNT)
        ) ** 0.5
        yield {index: count * scale for index, count in counts.items()}


def _entry_to_pattern(entry: str) -> str:
    """Convert an entry to a search pattern. The spaces added by `fold` act as word boundaries."""
    return fold(entry).rstrip() if entry.endswith("*") else fold(entry)

"""Licence detection by word-level template matching.

A template consists of required text and two kinds of regions, in SPDX licence template markup:

* ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole. These regions can be nested.
* ``<<var;name="holder";match=".+">>`` is replaceable. A ``match`` that lists literal alternatives,
  such as ``is|are``, accepts only those. Any other accepts up to ``free_words`` arbitrary words.

Each template is compiled into a word-level automaton, which accepts a span only if it contains all
of the required text, exactly and in order. Scanning takes a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, col, sort_array, zeroifnull

from storyhour.llm.batches import map_values
from storyhour.llm.documents import packed, unpack_rows
from storyhour.llm.license_templates import TEMPLATES, Template

# Number of matched template words that gives a score of 0.5.
HALF_SCORE_WORDS = 4

_MATCH_SCHEMA = (
    "label string, kind string, first_word bigint, last_word bigint, fixed_words int"
)
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ALTERNATIVES_PATTERN = re.compile(r'match="(\w[\w .,|/-]*)"')
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_ANY_WORD = b""


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class Automaton:
    """An NFA compiled from a template, with one state per template word and start state 0."""

    def __init__(self, markup: str, free_words: int) -> None:
        self.moves: list[dict[bytes, list[int]]] = [{}]
        end_states, optional_stack = {0}, []
        for i, part in enumerate(_TAG_PATTERN.split(markup)):
            if i % 2 == 0:
                end_states = self._chain(end_states, _words(part.encode()))
            elif part.startswith("var;"):
                end_states = self._replaceable(end_states, part, free_words)
            elif part.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            else:
                raise ValueError(f"unexpected <<{part}>> in a licence template")
        if optional_stack or 0 in end_states:
            raise ValueError(
                "a licence template needs mandatory wording and closed regions"
            )
        self.accepting = end_states

    def longest_match(
        self, words: Sequence[bytes], start: int
    ) -> tuple[int, int] | None:
        """Return (last word index, literal word count) for the longest match at ``start``."""
        match, active_states = None, {0: 0}
        for position in range(start, len(words)):
            next_states: dict[int, int] = {}
            for state, count in active_states.items():
                for word, increment in ((words[position], 1), (_ANY_WORD, 0)):
                    for target in self.moves[state].get(word, ()):
                        next_states[target] = max(
                            next_states.get(target, 0), count + increment
                        )
            if not next_states:
                break
            if accepted := self.accepting.intersection(next_states):
                match = position, max(next_states[state] for state in accepted)
            active_states = next_states
        return match

    def _chain(self, end_states: set[int], words: Iterable[bytes]) -> set[int]:
        for word in words:
            for state in end_states:
                self.moves[state].setdefault(word, []).append(len(self.moves))
            end_states = {len(self.moves)}
            self.moves.append({})
        return end_states

    def _replaceable(self, end_states: set[int], tag: str, free_words: int) -> set[int]:
        if match := _ALTERNATIVES_PATTERN.search(tag):
            alternatives = match[1].encode().split(b"|")
            return set().union(
                *(self._chain(end_states, _words(alt)) for alt in alternatives)
            )
        # A match must begin with template text, so the start state has no wildcard transitions.
        frontier = end_states - {0}
        for _ in range(free_words):
            frontier = self._chain(frontier, [_ANY_WORD])
            end_states = end_states | frontier
        return end_states


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, free_words: int = 20
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``matches``, sorted ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. One match is
    reported per matching template and start position, so matches may overlap. The score grows from
    0 towards 1 with the number of template words in the best match. A null text is treated as empty
    and has no matches. All input rows are preserved, including duplicates.
    """
    automata_by_first_word: dict[bytes, list[tuple[Template, Automaton]]] = {}
    for template in templates:
        automaton = Automaton(template.markup, free_words)
        for word in automaton.moves[0]:
            automata_by_first_word.setdefault(word, []).append((template, automaton))

    def scan_text(text: bytes | None) -> tuple[int, list[tuple]]:
        words = _words(text or b"")
        return len(words), [
            (template.label, template.kind, start, *match)
            for start, word in enumerate(words)
            if word in automata_by_first_word
            for template, automaton in automata_by_first_word[word]
            if (match := automaton.longest_match(words, start))
        ]

    result_schema = f"n_words bigint, matches array<struct<{_MATCH_SCHEMA}>>"
    max_fixed_words = zeroifnull(array_max("scan.matches.fixed_words"))
    return unpack_rows(
        packed(
            docs, scan=map_values(col("text").cast("binary"), result_schema, scan_text)
        ),
        n_words=col("scan.n_words"),
        matches=col("scan.matches"),
        labels=sort_array(array_distinct("scan.matches.label")),
        score=max_fixed_words / (max_fixed_words + HALF_SCORE_WORDS),
    )

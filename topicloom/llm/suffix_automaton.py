"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Parallel lists holding each state's transitions, suffix link, longest substring length and first document id."""

    edges: list[dict]
    links: list[int]
    lengths: list[int]
    owners: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, words)`` pairs, which must be sorted by ascending ``doc_id``."""
        edges = [{}]
        links = [-1]
        lengths = [0]
        first_doc_ids = [0]
        last = 0
        for doc_id, words in passages:
            # The None separator never occurs in a text, so matches cannot cross passage boundaries.
            for word in (*words, None):
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(edges)
                edges.append(edges[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = links[state]
        return cls(edges, links, lengths, first_doc_ids)

    def matching_statistics(
        self, words: Sequence[bytes], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word, among documents before ``before_doc_id``."""
        edges, links, lengths, first_doc_ids = self
        state = match_length = 0
        statistics = []
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_doc_ids[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            statistics.append(match_length)
        return statistics

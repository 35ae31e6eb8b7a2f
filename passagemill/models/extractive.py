"""An extractive baseline model that produces readable answers without trained weights."""

from dataclasses import dataclass, field

from passagemill.functions.prompts import (
    EXCHANGE_TEMPLATE,
    PASSAGE_TEMPLATE,
    PROMPT_TEMPLATE,
)
from passagemill.models.words import spaced

NO_ANSWER = "I do not know."

_QUESTION_PREFIX = PROMPT_TEMPLATE.partition("{context}")[2].partition("{question}")[0]
_STATEMENT_PREFIX = PASSAGE_TEMPLATE.partition("{")[0]
_USER_PREFIX = EXCHANGE_TEMPLATE.partition("{")[0]

# Bound the cache, since a word set uses many times the memory of its source text.
_MAX_CACHED_CHARS = 2_000_000


class _WordSetCache(dict):
    """Caches word sets by text, since every prompt in a session repeats the earlier statements."""

    n_chars = 0

    def __missing__(self, text: str) -> frozenset:
        if self.n_chars + len(text) > _MAX_CACHED_CHARS:
            self.clear()
            self.n_chars = 0
        self.n_chars += len(text)
        self[text] = frozenset(spaced(text).split())
        return self[text]


@dataclass(frozen=True)
class ExtractiveModel:
    """Answers with the context statement that has the highest word overlap with the question.

    Words are weighted by length, and ties go to the most recent statement. The model uses only the
    prompt's context and supports only the default prompt template.
    """

    batch_size: int = 64
    name: str = "extractive"
    _words: _WordSetCache = field(
        default_factory=_WordSetCache, init=False, repr=False, compare=False
    )

    def generate(self, prompts: list[str]) -> list[str]:
        return [self._quote(prompt) for prompt in prompts]

    def _quote(self, prompt: str) -> str:
        context, _, question = prompt.rpartition(_QUESTION_PREFIX)
        question_words = self._words[question]
        latest_first = context.split(_STATEMENT_PREFIX)[:0:-1]

        def score_overlap(statement: str) -> int:
            return sum(map(len, question_words & self._words[statement]))

        statements = (segment.partition(_USER_PREFIX)[0] for segment in latest_first)
        best_match = max(
            dict.fromkeys(statements), key=score_overlap, default=NO_ANSWER
        )
        return best_match if score_overlap(best_match) else NO_ANSWER

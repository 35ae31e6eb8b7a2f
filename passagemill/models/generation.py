"""The language model interface and a lightweight local stub."""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice
from typing import Protocol


class LanguageModel(Protocol):
    """A batch text generator.

    It is pickled into each task, so it should load weights or connect lazily. Each call receives
    at most ``batch_size`` prompts.
    """

    name: str
    batch_size: int

    def generate(self, prompts: list[str]) -> list[str]:
        """Return one answer per prompt, in input order."""


@dataclass(frozen=True)
class DigestModel:
    """Answers with the prompt's MD5, so any error in a context propagates to every later answer."""

    batch_size: int = 64
    name: str = "prompt-digest"

    def generate(self, prompts: list[str]) -> list[str]:
        return [
            hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
            for text in prompts
        ]


def generate_answers(model: LanguageModel, prompts: Iterable[str]) -> list[str]:
    """Send prompts in batches of ``model.batch_size`` and validate that each returns one string."""
    prompt_iter, answers = iter(prompts), []
    while batch := list(islice(prompt_iter, model.batch_size)):
        replies = list(model.generate(batch))
        if len(replies) != len(batch):
            raise ValueError(
                f"{model.name} gave {len(replies)} answers to {len(batch)} prompts"
            )
        if not all(isinstance(reply, str) for reply in replies):
            raise ValueError(f"{model.name} gave an answer that is not text")
        answers += replies
    return answers

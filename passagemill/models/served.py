"""Pretrained models behind the ``/embeddings`` and ``/chat/completions`` HTTP routes.

Most model servers offer these two. Requests are made inside the tasks, so a ``localhost`` address
reaches a server on each executor's own machine.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from passagemill.sources.endpoint import Endpoint


@dataclass(frozen=True)
class ServedEmbedder:
    """A served embedding model. Some are trained to see a prefix before questions or passages."""

    endpoint: Endpoint
    name: str
    dim: int
    batch_size: int = 64
    document_prefix: str = ""
    query_prefix: str = ""

    def embed_documents(self, texts: list[str]) -> list[list[float]]:
        return self._embed(texts, self.document_prefix)

    def embed_queries(self, texts: list[str]) -> list[list[float]]:
        return self._embed(texts, self.query_prefix)

    def _embed(self, texts: list[str], prefix: str) -> list[list[float]]:
        # Servers refuse empty input. It gets the zero vector, which no search ever ranks.
        inputs = [prefix + text for text in texts if text]
        request = {"model": self.name, "input": inputs}
        items = self.endpoint.post("embeddings", request)["data"] if inputs else []
        if len(items) != len(inputs):
            raise ValueError(
                f"{self.name} gave {len(items)} vectors for {len(inputs)} texts"
            )
        vectors = (
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        )
        return [next(vectors) if text else [0.0] * self.dim for text in texts]


@dataclass(frozen=True)
class ServedLanguageModel:
    """A served language model. A task has up to ``batch_size`` requests in flight."""

    endpoint: Endpoint
    name: str
    batch_size: int = 8
    temperature: float = 0.0

    def generate(self, prompts: list[str]) -> list[str]:
        with ThreadPoolExecutor(self.batch_size) as pool:
            return list(pool.map(self._complete, prompts))

    def _complete(self, prompt: str) -> str:
        request = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            "temperature": self.temperature,
        }
        return self.endpoint.post("chat/completions", request)["choices"][0]["message"][
            "content"
        ]

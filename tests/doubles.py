"""Model test doubles for fault injection."""

from dataclasses import dataclass

from passagemill.models.embedding import HashingEmbedder
from passagemill.models.generation import DigestModel


@dataclass(frozen=True)
class FailingEmbedder(HashingEmbedder):
    """Embedder that raises if any text contains ``refuses``. The default matches every text."""

    refuses: str = ""

    def embed_documents(self, texts):
        if any(self.refuses in text for text in texts):
            raise RuntimeError("the model was called")
        return HashingEmbedder.embed_documents(self, texts)


@dataclass(frozen=True)
class FailingModel(DigestModel):
    """Model that raises if any prompt's question equals ``refuses``."""

    refuses: str = ""

    def generate(self, prompts):
        if any(
            prompt.endswith(f"Please answer {self.refuses}\n\n") for prompt in prompts
        ):
            raise RuntimeError("the model was called")
        return DigestModel.generate(self, prompts)

"""Load models from the Spark configuration, so a single ``--conf`` applies to every job.

``spark.passagemill.embedder``: ``.url``, ``.name`` and ``.dim`` for a served model, with optional
``.queryPrefix`` and ``.documentPrefix``; or ``.path`` for a model trained on the corpus.
``spark.passagemill.languageModel`` and ``spark.passagemill.grader``: ``.url`` and ``.name``.
Each served model also accepts ``.authVariable``.
"""

from pyspark.sql import SparkSession

from passagemill.models.embedding import Embedder
from passagemill.models.generation import LanguageModel
from passagemill.models.served import ServedEmbedder, ServedLanguageModel
from passagemill.operators.text_model import load_embedder
from passagemill.sources.endpoint import Endpoint

EMBEDDER_CONF_KEY = "spark.passagemill.embedder"
LANGUAGE_MODEL_CONF_KEY = "spark.passagemill.languageModel"
GRADER_CONF_KEY = "spark.passagemill.grader"


def load_configured_embedder(spark: SparkSession) -> Embedder | None:
    """Return the embedding model configured for the session, if any."""
    if path := spark.conf.get(f"{EMBEDDER_CONF_KEY}.path", None):
        return load_embedder(spark, path)
    if endpoint := _endpoint(spark, EMBEDDER_CONF_KEY):
        return ServedEmbedder(
            endpoint,
            spark.conf.get(f"{EMBEDDER_CONF_KEY}.name"),
            int(spark.conf.get(f"{EMBEDDER_CONF_KEY}.dim")),
            document_prefix=spark.conf.get(f"{EMBEDDER_CONF_KEY}.documentPrefix", ""),
            query_prefix=spark.conf.get(f"{EMBEDDER_CONF_KEY}.queryPrefix", ""),
        )
    return None


def load_configured_language_model(
    spark: SparkSession, conf_key: str = LANGUAGE_MODEL_CONF_KEY
) -> LanguageModel | None:
    """Return the configured answering model, if any. Pass `GRADER_CONF_KEY` for the grader."""
    endpoint = _endpoint(spark, conf_key)
    return endpoint and ServedLanguageModel(
        endpoint, spark.conf.get(f"{conf_key}.name")
    )


def _endpoint(spark: SparkSession, conf_key: str) -> Endpoint | None:
    url = spark.conf.get(f"{conf_key}.url", None)
    return (
        Endpoint(url, spark.conf.get(f"{conf_key}.authVariable", None)) if url else None
    )

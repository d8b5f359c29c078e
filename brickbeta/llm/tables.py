"""Schemas and readers for the input tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@dataclass(frozen=True)
class Corpus:
    """A directory with one ``<name>.parquet`` file or subdirectory per table. Explicit schemas avoid a footer scan."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents to preprocess."""
        return self._read("documents", DOCUMENTS_SCHEMA)

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents; a ``quality`` of 1 is good and 0 is bad."""
        return self._read("labels", LABELS_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training data."""
        return self._read("benchmark", BENCHMARK_SCHEMA)

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors; only those with the same ``label`` are compared."""
        return self._read("embeddings", EMBEDDINGS_SCHEMA)

    @property
    def conversations(self) -> DataFrame:
        """Chat conversations, one row per turn."""
        return self._read("conversations", CONVERSATIONS_SCHEMA)

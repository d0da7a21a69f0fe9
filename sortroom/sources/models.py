"""Classifier persistence: the forest in MLlib format, alongside its vocabulary and classes."""

from pyspark.sql import SparkSession

from sortroom.common import filesystem
from sortroom.common.frames import create_local_dataframe
from sortroom.common.mllib import Forest
from sortroom.operators.classifier import CLASS_SCHEMA, TextClassifier, TrainedClass
from sortroom.operators.features import TextFeatures
from sortroom.run import Run
from sortroom.sources.versions import SNAPSHOT, VersionedFolder

_DESCRIPTION_SCHEMA = (
    "stop_words array<string>, vocabulary array<string>, idf array<double>, "
    f"classes array<struct<{CLASS_SCHEMA}>>"
)
_PARTS = ("description", "forest/metadata", "forest/treesMetadata", "forest/data")


class ModelNotFoundError(FileNotFoundError):
    """Raised when the saved model is missing or incomplete."""


class ModelStore:
    """Versioned model storage. A new model becomes current only after all artifacts are written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self._loaded: tuple[str, TextClassifier] | None = None

    def exists(self) -> bool:
        """Return whether a model has been saved."""
        return bool(self.versions.current())

    def is_written_by(self, run: Run) -> bool:
        """Return whether the run has already saved its model."""
        return self.versions.written_by(run) is not None

    def save(self, model: TextClassifier, run: Run) -> None:
        """Save the model and commit it as the current version."""
        features = model.features
        metadata = (
            features.stop_words,
            features.vocabulary,
            features.idf,
            model.classes,
        )

        def write_artifacts(folder: str) -> tuple[str, int]:
            model.forest.save(f"{folder}/forest")
            create_local_dataframe(
                self.spark, [metadata], _DESCRIPTION_SCHEMA
            ).write.parquet(f"{folder}/description")
            return SNAPSHOT, 1

        self.versions.commit(write_artifacts, run)

    def load(self) -> TextClassifier:
        """Load the current model. It is cached by version, so services can call this every cycle."""
        current_versions = self.versions.current()
        if not current_versions:
            raise ModelNotFoundError(
                f"No model in {self.versions.path}; train one first"
            )
        folder = current_versions[-1].path
        if self._loaded is None or self._loaded[0] != folder:
            self._loaded = (folder, self._read(folder))
        return self._loaded[1]

    def _read(self, folder: str) -> TextClassifier:
        missing_parts = [
            part
            for part in _PARTS
            if not filesystem.exists(self.spark, f"{folder}/{part}")
        ]
        if missing_parts:
            raise ModelNotFoundError(
                f"The model in {folder} lacks {', '.join(missing_parts)}"
            )
        folder = filesystem.escape_glob(folder)
        (metadata,) = (
            self.spark.read.schema(_DESCRIPTION_SCHEMA)
            .parquet(f"{folder}/description")
            .collect()
        )
        return TextClassifier(
            TextFeatures(metadata.stop_words, metadata.vocabulary, metadata.idf),
            [TrainedClass(*class_row) for class_row in metadata.classes],
            Forest.load(f"{folder}/forest"),
        )

"""Model storage and a registry of named, versioned models."""

from __future__ import annotations

import re
import uuid
from dataclasses import fields

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from vanewatch.models.classifier import Classifier
from vanewatch.sources.storage import Folder


class ModelRegistry:
    """File-based model registry. Entries are immutable, so a version always produces the same scores."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = Folder(spark, root)

    def save(self, model: Classifier) -> str:
        """Save a model with its signature, input example, hyperparameters and metrics, and return its ID."""
        if model.fitted is None:
            raise ValueError(
                "a model that was fitted for its scores only cannot be saved"
            )
        model_id = uuid.uuid4().hex
        model.fitted.save(f"{self.folder.path}/saved/{model_id}/fitted")
        model_card = {
            field.name: getattr(model, field.name)
            for field in fields(model)
            if field.name != "fitted"
        }
        self.folder.write_json(f"saved/{model_id}/card.json", model_card)
        return model_id

    def register(self, name: str, model_id: str) -> int:
        """Register a saved model as the next version of ``name`` and return the version number."""
        while True:
            version = max(self.versions(name), default=0) + 1
            try:
                self.folder.write_json(
                    f"{_entry(name)}/{version}.json", {"model_id": model_id}
                )
            except FileExistsError:
                # A concurrent job registered this version first; retry with the next one.
                continue
            return version

    def publish(self, name: str, model: Classifier) -> int:
        """Save a model and register it in one step."""
        return self.register(name, self.save(model))

    def versions(self, name: str) -> list[int]:
        """Return the registered versions of ``name`` in ascending order."""
        return sorted(
            int(filename.removesuffix(".json"))
            for filename in self.folder.names(inside=_entry(name))
        )

    def load(self, name: str, version: int | None = None) -> Classifier:
        """Load the given version of ``name``, defaulting to the latest."""
        versions = self.versions(name)
        resolved_version = max(versions, default=None) if version is None else version
        if resolved_version not in versions:
            raise LookupError(
                f"model {name} has no version {version or 'yet'}; it has {versions}"
            )
        model_dir = f"saved/{self.folder.read_json(f'{_entry(name)}/{resolved_version}.json')['model_id']}"
        pipeline_model = PipelineModel.load(f"{self.folder.path}/{model_dir}/fitted")
        return Classifier(
            pipeline_model, **self.folder.read_json(f"{model_dir}/card.json")
        )


def _entry(name: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"{name!r} is not a valid model name")
    return f"registered/{name}"

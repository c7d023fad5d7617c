"""Save and load trained models. Like a table, a model is replaced only once the new version is committed."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from pitmetry.sources.store import Store


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save ``model`` as the current version of ``name``."""
    store.publish(f"models/{name}", model.save)


def load_model(store: Store, name: str) -> PipelineModel | None:
    """Load the current version of the model ``name``, or return None if it was never saved."""
    write = store.last_write(f"models/{name}")
    return PipelineModel.load(store.path(f"models/{name}", write)) if write else None

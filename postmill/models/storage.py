"""Model persistence. Retraining adds a generation, so jobs using the old one are unaffected."""

from pyspark.ml import PipelineModel

from postmill.folders import Folder


def save_model(model: PipelineModel, folder: Folder) -> None:
    """Save the model as a new generation, visible to readers only once it is fully written."""
    with folder.staging() as staged:
        model.save(staged.path)
        staged.rename_to(folder.next_generation())


def load_model(folder: Folder) -> PipelineModel | None:
    """Load the latest model, or return None if none was saved (there was no training data)."""
    generation = folder.last_generation()
    return (
        PipelineModel.load(folder.generation(generation).path) if generation else None
    )

"""Training job for the forest model that scores incoming messages."""

from pyspark.sql import DataFrame

from marketlens.operators.cleaning import complete_rows
from marketlens.operators.forest import ForestSettings, fit_forest
from marketlens.schemas import METRICS


def train_and_save(
    history: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> None:
    """Train the forest on all complete rows and save it to `model_path`.

    The path must not already be in use. Saved models are never overwritten, so a stream configured
    with this path scores with the same model after every restart.
    """
    fit_forest(complete_rows(history, METRICS), settings=settings, save_to=model_path)

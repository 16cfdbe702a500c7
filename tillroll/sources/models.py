"""Saving and loading fitted models in the shared work folder.

Models are saved with MLlib's own writers (Parquet node and coefficient
tables), so any executor or later job can load them.  ``load_or_fit`` keys a
model by its name and a digest of its inputs and settings: a later job over
the same inputs reuses the saved model instead of training again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from tillroll.sources.saved import _exists
from tillroll.sources.tables import work_root


def model_path(spark: SparkSession, name: str, *key_parts: Any) -> str:
    digest = hashlib.sha1(repr(key_parts).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "models", f"{name}-{digest}")


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], Any], loader: Callable[[str], Any]):
    """Load the model saved at ``path``, or fit it, save it there and return it."""
    if _exists(spark, os.path.join(path, "metadata")):
        return loader(path)
    model = fit()
    model.write().overwrite().save(path)
    return model

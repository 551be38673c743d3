"""File-based storage of a training run's models, fold scores and thresholds for later scoring."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import starmap

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from actigrade.functions.ordinal import Thresholds
from actigrade.learning.dataset import FeatureSpace
from actigrade.learning.models import MODEL_CLASSES, Model
from actigrade.operators.cuts import CUT_COLUMNS
from actigrade.runtime import in_parallel
from actigrade.sources import files
from actigrade.sources.side_files import THRESHOLDS_FILE, FOLD_SCORES_FILE
from actigrade.study import DEFAULT_THRESHOLDS, FOLDS

log = logging.getLogger(__name__)

MODEL_FILE = "model.json"
BASE_MODEL_FOLDER = "models"
THRESHOLD_ORIGINS_FILE = "cut_origins.json"

_CORRUPT_MODEL_ERRORS = (
    KeyError,
    TypeError,
    ValueError,
    Py4JJavaError,
    PySparkException,
)


class ModelUnavailableError(RuntimeError):
    """Raised when a required model is missing, unusable or stale."""


@dataclass(frozen=True)
class SavedModel:
    """A model with the feature space and metadata needed to reuse it."""

    model: Model
    space: FeatureSpace
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FoldModels:
    """Loaded fold models, keyed by model name and fold, and the reasons any others were skipped."""

    loaded: dict[str, dict[int, SavedModel]]
    skipped: dict[str, str]

    def require(self, names: Sequence[str]) -> FoldModels:
        """Raise unless each named model has at least one loaded fold."""
        if missing := [name for name in names if name not in self.loaded]:
            raise ModelUnavailableError(
                f"No usable fold of {missing}: {list(self.skipped.values())}"
            )
        return self


def fold_slot(name: str, fold: int) -> str:
    """Return the path of a base model's fold, relative to the store root."""
    return f"{BASE_MODEL_FOLDER}/{name}/fold_{fold}"


def get_meta_model_slot(name: str) -> str:
    """Return the path of a meta (level-2) model, relative to the store root."""
    return f"meta_models/{name}"


@dataclass(frozen=True)
class ModelStore:
    """A store of models keyed by slot (relative path), plus the sidecar files `cv_scores.json` and `cuts.json`.

    Each save writes to a new attempt directory, then commits by atomically replacing the slot's `model.json` manifest.
    An interruption at any point therefore leaves the previous model, scores and thresholds in effect. A slot without a
    readable manifest is incomplete, regardless of its other contents.
    """

    spark: SparkSession
    folder: str
    _trials: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _encoding: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def save(
        self, slot: str, saved_model: SavedModel, held_out_df: DataFrame | None = None
    ) -> str:
        """Save a model and, optionally, its held-out scores. Return the path of the held-out scores."""
        attempt = f"attempt-{uuid.uuid4().hex}"
        attempt_dir = f"{self.folder}/{slot}/{attempt}"
        metadata = saved_model.model.export(attempt_dir)
        if held_out_df is not None:
            held_out_df.write.parquet(f"{attempt_dir}/held_out")
        manifest = {
            "attempt": attempt,
            "notes": saved_model.notes,
            "space": asdict(saved_model.space),
            "model": metadata,
        }
        files.write_json(
            self.spark, f"{self.folder}/{slot}/{MODEL_FILE}", manifest, indent=None
        )
        return f"{attempt_dir}/held_out"

    def finished_scores(self, slot: str, notes: Mapping) -> str | None:
        """Return the path of a slot's held-out scores if it has a committed model with identical `notes`, else None."""
        manifest = self._side_file(f"{slot}/{MODEL_FILE}")
        if manifest.get("notes") != notes:
            return None
        path = f"{self.folder}/{slot}/{manifest['attempt']}/held_out"
        return path if files.exists(self.spark, path) else None

    def load(self, slot: str) -> SavedModel:
        """Load the model in a slot and validate that it returns a finite score for a dummy row."""
        manifest = self._side_file(f"{slot}/{MODEL_FILE}")
        if not manifest:
            raise ModelUnavailableError(f"No finished model at {self.folder}/{slot}")
        try:
            metadata = manifest["model"]
            attempt_dir = f"{self.folder}/{slot}/{manifest['attempt']}"
            model = MODEL_CLASSES[metadata["kind"]].restore(metadata, attempt_dir)
            saved_model = SavedModel(
                model, FeatureSpace(**manifest["space"]), manifest["notes"]
            )
            dummy_score = (
                model.score(self._trial_row(saved_model.space), "score")
                .select("score")
                .first()
                .score
            )
        except _CORRUPT_MODEL_ERRORS as error:
            raise ModelUnavailableError(
                f"Damaged model at {self.folder}/{slot}"
            ) from error
        if not np.isfinite(np.array(dummy_score, float)).all():
            raise ModelUnavailableError(
                f"Damaged model at {self.folder}/{slot}: it scores {dummy_score}"
            )
        return saved_model

    def load_folds(self, names: Sequence[str] = ()) -> FoldModels:
        """Load the usable folds of the named base models (default: all). Models with no usable fold are omitted."""
        names = names or sorted(
            files.iter_child_names(self.spark, f"{self.folder}/{BASE_MODEL_FOLDER}")
        )
        skipped = {}

        def try_load(slot: str) -> SavedModel | None:
            try:
                return self.load(slot)
            except ModelUnavailableError as error:
                log.warning("Skipping a fold: %s", error)
                skipped[slot] = str(error)
                return None

        fold_keys = [(name, fold) for name in names for fold in FOLDS]
        loaded: dict[str, dict[int, SavedModel]] = {}
        for (name, fold), saved_model in zip(
            fold_keys, in_parallel(self.spark, try_load, starmap(fold_slot, fold_keys))
        ):
            if saved_model is not None:
                loaded.setdefault(name, {})[fold] = saved_model
        return FoldModels(loaded, dict(sorted(skipped.items())))

    def fold_scores(self) -> dict[str, list[float | None]]:
        """Return each model's validation kappa per fold, or an empty dict if the file is missing.

        A corrupt file raises an error, since it would skew every blend.
        """
        path = f"{self.folder}/{FOLD_SCORES_FILE}"
        scores = (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )
        if not isinstance(scores, dict):
            raise ModelUnavailableError(
                f"The fold scores in {path} are damaged; resume the training to renew them"
            )
        return scores

    def cuts(self) -> dict[str, list[float]]:
        """Return each model's thresholds, or an empty dict if the file is missing or unreadable."""
        return self._side_file(THRESHOLDS_FILE)

    def cuts_for(self, name: str) -> Thresholds:
        """Return a base model's saved thresholds, or the defaults if they are missing or predate a retraining."""
        if (lineage := self._origin_of_cuts(name)) and self.retrained_since(
            lineage["level1"]
        ):
            log.warning(
                "The cuts of %s in %s belong to an earlier training; using the defaults",
                name,
                self.folder,
            )
            return DEFAULT_THRESHOLDS
        return self.cuts().get(name) or DEFAULT_THRESHOLDS

    def fingerprints(self, names: Sequence[str]) -> dict[str, str]:
        """Return a hash of the training settings and data for each committed fold of the named base models."""
        slots = (fold_slot(name, fold) for name in names for fold in FOLDS)
        return {slot: digest for slot in slots if (digest := self._fingerprint(slot))}

    def retrained_since(self, fingerprints: Mapping[str, str]) -> list[str]:
        """Return the slots whose model was retrained with different settings or data. Missing models are ignored."""
        return [
            slot
            for slot, digest in fingerprints.items()
            if self._fingerprint(slot) not in (digest, None)
        ]

    def save_fold_scores(self, fold_metrics_df: DataFrame) -> None:
        """Save `qwk` from a DataFrame with one row per model and fold. Folds without a score are written as null."""
        kappas = {(row.model, row.fold): row.qwk for row in fold_metrics_df.collect()}
        scores_by_model = {
            model: [kappas.get((model, fold)) for fold in FOLDS]
            for model, _ in sorted(kappas)
        }
        self._update_side_file(FOLD_SCORES_FILE, scores_by_model)

    def save_cuts(self, thresholds_df: DataFrame) -> None:
        """Save the thresholds (one row per model) and the fingerprints of the fold models they were fitted for.

        The lineage of the previous thresholds is also kept, in case the run is interrupted between the two writes.
        """
        by_model = {
            model: values
            for model, *values in sorted(
                thresholds_df.select("model", *CUT_COLUMNS).collect()
            )
        }
        lineage = {
            model: {
                "cuts": values,
                "level1": self.fingerprints([model]),
                "earlier": self._origin_of_cuts(model),
            }
            for model, values in by_model.items()
        }
        self._update_side_file(THRESHOLD_ORIGINS_FILE, lineage)
        self._update_side_file(THRESHOLDS_FILE, by_model)

    def _trial_row(self, space: FeatureSpace) -> DataFrame:
        """Return an encoded dummy row of zeros, cached per feature space because building an encoder is slow."""
        with self._encoding:
            if (key := repr(space)) not in self._trials:
                self._trials[key] = space.encode(
                    self.spark.range(0, 1, numPartitions=1)
                )
            return self._trials[key]

    def _origin_of_cuts(self, name: str) -> dict | None:
        thresholds = self.cuts().get(name)
        latest = self._side_file(THRESHOLD_ORIGINS_FILE).get(name, {})
        matches = (
            lineage
            for lineage in (latest, latest.get("earlier"))
            if lineage and lineage["cuts"] == thresholds
        )
        return next(
            ({"cuts": thresholds, "level1": lineage["level1"]} for lineage in matches),
            None,
        )

    def _fingerprint(self, slot: str) -> str | None:
        notes = self._side_file(f"{slot}/{MODEL_FILE}").get("notes")
        return (
            None
            if notes is None
            else hashlib.sha256(json.dumps(notes, sort_keys=True).encode()).hexdigest()
        )

    def _side_file(self, name: str) -> dict:
        """Read a JSON object from a file in the store, or return an empty dict if it is missing or corrupt."""
        document = files.read_json(self.spark, f"{self.folder}/{name}")
        return document if isinstance(document, dict) else {}

    def _update_side_file(self, name: str, entries: Mapping) -> None:
        files.write_json(
            self.spark, f"{self.folder}/{name}", {**self._side_file(name), **entries}
        )

"""Persist a fitted model, with its feature names and category levels, for later scoring."""

from __future__ import annotations

from tallyhall.models.forest import Forest, ForestModel
from tallyhall.models.large_forest import LargeForest
from tallyhall.models.logistic import LogisticModel
from tallyhall.operators.encoding import Encoding
from tallyhall.sources.folders import Folder
from tallyhall.sources.stored import SNAPSHOT, VersionedFolder

_MODEL_SUBDIRS = {
    LogisticModel: "weights",
    ForestModel: "trees",
    LargeForest: "tree_table",
}


class ModelStore(VersionedFolder):
    """Versioned model storage. An interrupted save leaves the previous model in place."""

    def save(self, model: LogisticModel | Forest) -> None:
        pending_write = self._begin(SNAPSHOT, None)
        path = self._path(pending_write)
        model.write(self.spark, f"{path}/{_MODEL_SUBDIRS[type(model)]}")
        model.encoding.to_table().write.parquet(f"{path}/encoding")
        self._finish(pending_write)

    def load(self) -> LogisticModel | Forest:
        model_dir = Folder(self.spark, self.newest_path())
        encoding = Encoding.from_table(
            self.spark.read.parquet(f"{model_dir.path}/encoding")
        )
        model_cls = next(
            model_cls
            for model_cls, name in _MODEL_SUBDIRS.items()
            if model_dir.has(name)
        )
        return model_cls.read(
            self.spark, f"{model_dir.path}/{_MODEL_SUBDIRS[model_cls]}", encoding
        )

"""Versioned model storage, with one model per directory."""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablelearn.sources.files import SUCCESS_MARKER, VersionedFolder, join_path

_METADATA_FILE = "model.json"

# Number of versions saved by one instance that are retained for in-flight readers.
_KEPT_FOR_READERS = 8


class SavedModel(NamedTuple):
    """A loaded model: small parameters in a dict, and large ones as distributed DataFrames."""

    parameters: dict
    tables: dict[str, DataFrame]


class ModelFolder:
    """A versioned directory for one kind of model.

    A new version becomes current only once it is fully written, so a scorer never loads a
    partially saved model.
    """

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self._spark = spark
        self._kind = kind
        self._versions = VersionedFolder(spark, path, prefix=kind)

    def check_target(self) -> None:
        """Raise if the path contains anything other than models of this kind, e.g. input files."""
        path = self._versions.path
        if self._versions.is_file():
            raise FileExistsError(f"{path} is a file, not a model folder")
        if unexpected_entries := self._versions.strangers():
            raise FileExistsError(
                f"{path} holds {unexpected_entries[0]}, which is no {self._kind} model"
            )

    def save(self, parameters: Mapping, **tables: DataFrame) -> str:
        """Save a model as the current version and return the version name."""
        self.check_target()
        version = self._versions.reserve()
        schemas = {name: table.schema.toDDL() for name, table in tables.items()}
        metadata_json = json.dumps(
            {"parameters": parameters, "tables": schemas}, allow_nan=False
        )
        self._versions.write_text(join_path(version, _METADATA_FILE), metadata_json)
        for name, table in tables.items():
            table.write.parquet(join_path(self._versions.path, version, name))
        self._versions.write_text(join_path(version, SUCCESS_MARKER))
        self._versions.written(version)
        self._versions.prune(_KEPT_FOR_READERS)
        return version

    def load(self) -> SavedModel:
        """Load the current model version."""
        version = self._versions.current()
        if version is None:
            raise FileNotFoundError(
                f"{self._versions.path} holds no complete {self._kind} model"
            )
        metadata = json.loads(
            self._versions.read_text(join_path(version, _METADATA_FILE))
        )
        tables = {
            name: self._spark.read.schema(schema).parquet(
                join_path(self._versions.path, version, name)
            )
            for name, schema in metadata["tables"].items()
        }
        return SavedModel(metadata["parameters"], tables)

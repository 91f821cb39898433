"""Model registry that stores demand model versions and tracks the current one."""

from functools import cached_property

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import collect_sorted_list
from shelfcast.functions.dates import utc_now
from shelfcast.functions.markdown import format_markdown_table
from shelfcast.ml import boosting
from shelfcast.ml.forest import TreeEnsemble
from shelfcast.operators.privacy import PII_COLUMNS
from shelfcast.sources.files import (
    CommitLog,
    OwnedFolder,
    exists,
    read_json,
    list_subfolders,
    write_text,
)
from shelfcast.sources.table import Table

MAX_RETAINED_VERSIONS = 5

_ERROR_METRICS = ("mape", "smape", "rmse")
_MODEL_CARD_FIELDS = {
    "model_version": "string",
    "trained_at": "timestamp",
    "target": "string",
    "feature_names": "array<string>",
    "categories": "array<string>",
    "first_date": "date",
    "last_date": "date",
    "n_observations": "bigint",
    **dict.fromkeys(_ERROR_METRICS, "double"),
    "category_metrics": "array<struct<category: string, mape: double, smape: double, rmse: double>>",
}


class NoModelError(FileNotFoundError):
    pass


class SavedModel:
    """Artifacts of one model version: regressor, category codes, holdout metrics, training data and model card."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = path.rpartition("/")[2]
        self.regressor_path = f"{path}/regressor"
        self.card_path = f"{path}/card.json"
        self.categories = Table(spark, f"{path}/categories")
        self.metrics = Table(spark, f"{path}/metrics")
        self.training_frame = Table(spark, f"{path}/training_frame")
        self.feature_importance = Table(spark, f"{path}/feature_importance")

    @cached_property
    def card(self) -> dict:
        """The model card: settings, feature names, training period and overall metrics. It is written last."""
        return read_json(self.spark, self.card_path)

    def card_row(self) -> DataFrame:
        """Return the model card as a single row, including the model's categories and their holdout metrics."""
        category_metrics = collect_sorted_list(
            F.struct("category", *_ERROR_METRICS), ["category"], "scope = 'category'"
        )
        values = {**self.card, "model_version": self.version}
        values |= {
            "categories": category_metrics["category"],
            "category_metrics": category_metrics,
        }
        return self.metrics.read().select(
            *(
                F.lit(values[name]).cast(data_type).alias(name)
                for name, data_type in _MODEL_CARD_FIELDS.items()
            )
        )

    def publish_card(self) -> DataFrame:
        """Write a human-readable model card to `card.md` in the version's folder and return the card row."""
        card_df = self.card_row()
        (card_fields,) = card_df.toArrow().to_pylist()
        category_metrics = card_fields.pop("category_metrics")
        sections = [
            f"# Demand model {self.version}",
            "Boosted trees that predict the units sold per category and day. Errors are those of held-out days.",
            format_markdown_table(
                ["figure", "value"],
                [*card_fields.items(), *self.card["settings"].items()],
            ),
            "## Errors by category",
            format_markdown_table(
                ["category", *_ERROR_METRICS],
                (list(metrics.values()) for metrics in category_metrics),
            ),
            "## Personal data",
            f"The model sees only daily totals. These columns are refused: {', '.join(sorted(PII_COLUMNS))}.",
        ]
        write_text(self.spark, f"{self.path}/card.md", "\n\n".join(sections) + "\n")
        return card_df

    @cached_property
    def regressor(self) -> GBTRegressionModel:
        return GBTRegressionModel.load(self.regressor_path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Score a feature DataFrame that was built with this model's `categories`."""
        return boosting.score(self.regressor, features_df, self.card["n_categories"])

    @cached_property
    def forest(self) -> TreeEnsemble:
        """The trees as flat arrays. Their size is bounded by the hyperparameters, not the data volume."""
        nodes = (
            self.spark.read.parquet(f"{self.regressor_path}/data")
            .selectExpr("treeID", "nodeData.*", "nodeData.split.*")
            .drop("impurityStats", "split")
            .toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
            .to_pandas()
        )
        node_index = np.arange(len(nodes))
        root_index = node_index - nodes["id"].to_numpy()
        is_leaf = nodes["leftChild"].to_numpy() < 0
        category_feature = self.card["feature_names"].index("category_code")
        splits = nodes["leftCategoriesOrThreshold"]
        left_codes = np.zeros((len(nodes), self.card["n_categories"]), dtype=bool)
        for node in np.flatnonzero(nodes["featureIndex"] == category_feature):
            left_codes[node, splits[node].astype(int)] = True
        return TreeEnsemble(
            roots=np.unique(root_index),
            depth=self.card["settings"]["depth"],
            feature=nodes["featureIndex"].to_numpy(),
            threshold=np.array([split[0] if len(split) else 0.0 for split in splits]),
            category_feature=category_feature,
            left_codes=left_codes,
            left=np.where(is_leaf, node_index, root_index + nodes["leftChild"]),
            right=np.where(is_leaf, node_index, root_index + nodes["rightChild"]),
            value=nodes["prediction"].to_numpy()
            * np.array(self.card["tree_weights"])[nodes["treeID"]],
            cover=nodes["rawCount"].to_numpy(),
        )


class ModelRegistry:
    """A file-based model registry. A version is used only after its promotion is recorded in the commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.retrain_log = Table(spark, f"{folder}/retrain_log")
        self._versions = f"{folder}/versions"
        self._journal = CommitLog(spark, f"{folder}/_current")

    def new_version(self) -> OwnedFolder:
        """Return a folder for a candidate model. Version names sort by creation time."""
        return OwnedFolder(self.spark, self._versions, f"{utc_now():%Y%m%dT%H%M%S.%f}")

    def promote(self, version: str) -> None:
        """Atomically make a version current, with its categories and metrics. Retain it and the latest five."""
        if not exists(
            self.spark, SavedModel(self.spark, f"{self._versions}/{version}").card_path
        ):
            raise NoModelError(f"{self.folder} holds no version {version}")
        latest_versions = sorted({*self.kept_versions(), version})[
            -MAX_RETAINED_VERSIONS:
        ]
        self._journal.record(
            {"current": version, "kept": sorted({*latest_versions, version})}
        )

    def has_current(self) -> bool:
        return self._journal.latest() is not None

    def current(self) -> SavedModel:
        state = self._journal.latest()
        if state is None:
            raise NoModelError(f"{self.folder} has no current model; train one first")
        return SavedModel(self.spark, f"{self._versions}/{state['current']}")

    def verified(self, version: str) -> SavedModel:
        """Return a retained version after verifying that its card, regressor, categories and metrics all load."""
        if version not in self.kept_versions():
            raise NoModelError(f"{self.folder} keeps no version {version}")
        model = SavedModel(self.spark, f"{self._versions}/{version}")
        try:
            n_categories = model.card["n_categories"]
            n_trees = len(model.card["tree_weights"])
            actual_counts = (
                model.regressor.getNumTrees,
                model.categories.read().count(),
                model.metrics.read().count(),
            )
        except Exception as error:
            raise NoModelError(
                f"Version {version} in {self.folder} does not load"
            ) from error
        if actual_counts != (n_trees, n_categories, n_categories + 1):
            raise NoModelError(
                f"Version {version} in {self.folder} does not load as it was saved"
            )
        return model

    def kept_versions(self) -> list[str]:
        return (self._journal.latest() or {"kept": []})["kept"]

    def retired_folders(self) -> list[str]:
        """List the folders of versions no longer retained. They are safe to delete when no training is running."""
        retained_versions = self.kept_versions()
        return [
            f"{self._versions}/{name}"
            for name in list_subfolders(self.spark, self._versions)
            if name not in retained_versions
        ]

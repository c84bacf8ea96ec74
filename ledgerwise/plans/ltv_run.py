"""The whole training run: clean ledger to saved predictions, importances and models.

Every output is a step of its own that is built when first asked for and kept below the
run's folder: the feature table, one learning-rate search with its tuned model per target,
the predictions, and one importance table per model. Asking for the spend search therefore
doesn't train the purchase model; what needs both trains them side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.sorted_tables import SortedTable, write_sorted
from ledgerwise.operators.features import backtest_feature_tables, feature_table
from ledgerwise.plans import models as M
from ledgerwise.plans.boosting import BoostedTrees
from ledgerwise.plans.storage import ModelStore
from ledgerwise.plans.workspace import published, settings_key
from ledgerwise.schemas import LEDGER, feature_table_columns
from ledgerwise.sources.purchases import complete_rows

MODELS = ("spend", "purchase")


def validate_ledger(ledger: DataFrame) -> DataFrame:
    """Check the ledger has the clean-ledger columns and drop rows missing a field."""
    missing = [f.name for f in LEDGER.fields if f.name not in ledger.columns and f.name != "loaded_at"]
    if missing:
        raise ValueError(f"ledger lacks columns {missing}")
    return ledger.where(complete_rows(ledger) & F.col("customer_id").isNotNull())


class LtvRun:
    """A training run over one ledger, kept below ``root``; other settings are another run.

    ``origin`` is how many horizons before the latest date the targets end.
    """

    def __init__(
        self,
        ledger: DataFrame,
        root: str,
        rates=M.RATES,
        k: int = 5,
        settings: M.TreeSettings = M.TreeSettings(),
        horizon: int = 90,
        origin: int = 0,
    ):
        self.ledger = ledger
        self.spark = ledger.sparkSession
        self.horizon = horizon
        self.origin = origin
        self.rates, self.k, self.settings = tuple(map(float, rates)), k, settings
        self.root = f"{root}/run-{settings_key(self.rates, k, settings, horizon, origin)}"

    @property
    def customers(self) -> SortedTable:
        """The feature table of the ledger, stored in customer_id order."""

        def build(folder: str) -> None:
            write_sorted(self._features(), [F.col("customer_id")], folder)

        return SortedTable(self.spark, published(self.spark, f"{self.root}/features", build))

    @property
    def features(self) -> DataFrame:
        """The feature table of the ledger."""
        return self.customers.rows

    def _features(self) -> DataFrame:
        ledger = validate_ledger(self.ledger)
        if not self.origin:
            return feature_table(ledger, self.horizon)
        tables = backtest_feature_tables(ledger, self.origin + 1, self.horizon)
        return tables.where(F.col("origin") == self.origin).select(feature_table_columns(self.horizon))

    def _table(self, name: str, build) -> DataFrame:
        folder = published(self.spark, f"{self.root}/{name}", lambda to: build().write.parquet(to))
        return self.spark.read.parquet(folder)

    def training_rows(self, name: str) -> DataFrame:
        """The feature rows with the fold in which each is held out from the ``name`` model."""
        return self._table(
            f"training_{name}", lambda: M.with_folds(name, self.customers, self.k, self.horizon).hint("rebalance")
        )

    def _search_folder(self, name: str) -> str:
        def search(folder: str) -> None:
            tune = M.tune_spend_model if name == "spend" else M.tune_purchase_model
            tuned = tune(self.training_rows(name), self.rates, self.k, self.settings, self.horizon)
            ModelStore(folder).save("model", tuned.model)
            tuned.summary.write.parquet(f"{folder}/summary")
            tuned.fold_scores.write.parquet(f"{folder}/fold_scores")

        return published(self.spark, f"{self.root}/search_{name}", search)

    def _both_searches(self) -> list[str]:
        """The folders of both searches, which run at the same time if they haven't yet."""
        self.features
        with ThreadPoolExecutor(len(MODELS)) as pool:
            return list(pool.map(self._search_folder, MODELS))

    def search(self, name: str) -> DataFrame:
        """Mean and spread of the scores per learning rate, and which rate won."""
        return self.spark.read.parquet(f"{self._search_folder(name)}/summary")

    @property
    def fold_scores(self) -> DataFrame:
        """Every fold score of both searches."""
        spend, purchase = (self.spark.read.parquet(f"{folder}/fold_scores") for folder in self._both_searches())
        return spend.unionByName(purchase)

    def model(self, name: str) -> BoostedTrees:
        """The tuned model, fitted on all rows."""
        return ModelStore(self._search_folder(name)).load("model")

    def importance(self, name: str) -> DataFrame:
        """Gain importance of the tuned model's features."""
        path = f"{self._search_folder(name)}/model"
        return self._table(f"importance_{name}", lambda: M.feature_importance(self.spark, path, name))

    @property
    def predictions(self) -> DataFrame:
        """Both scores of every feature row."""
        return self._table(
            "predictions", lambda: self.scored(self.features)
        )

    def scored(self, features: DataFrame) -> DataFrame:
        """Both scores of any feature table with this run's horizon."""
        self._both_searches()
        return M.predictions_table(features, self.model("spend"), self.model("purchase"), self.horizon)

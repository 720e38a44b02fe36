"""The command line: ``python -m riskloom <job> --input ... --output ...``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit.neighbors import NEIGHBOR_PREFIX, NEIGHBORS
from riskloom.credit.schema import ID_COL
from riskloom.models.boosting import BoostedTrees
from riskloom.models.neural import EpochTraining
from riskloom.operators.neighbors import OverlapSearch
from riskloom.plans import (
    boosted_scoring,
    early_stopping,
    incremental,
    neural_scoring,
    saved_chain,
)
from riskloom.plans.dense_table import DenseOptions, build_dense_table
from riskloom.plans.descent_search import DESCENT_SEARCH, search_descent_settings
from riskloom.plans.drift_report import report_drift
from riskloom.plans.feature_table import (
    ALL_STAGES,
    FeatureOptions,
    build_feature_table,
    export_as_csv,
)
from riskloom.plans.full_run import lines_to_submissions
from riskloom.plans.ingest import (
    CLERK_NOTE,
    ORIGIN,
    RECORD_ORIGIN,
    ingest_applications,
    ingest_files,
)
from riskloom.plans.neighbor_tables import save_neighbor_features
from riskloom.plans.rate_search import RateSearch, search_learning_rate
from riskloom.plans.screening import (
    NUM_SELECTED_FEATURES,
    rank_by_knn_mutual_information,
    screen_features,
)
from riskloom.plans.sparse_scoring import score_many_levels
from riskloom.plans.subset_search import search_neighbor_subsets
from riskloom.queries import all_queries
from riskloom.runtime import build_session
from riskloom.sources.change_log import ChangeLog
from riskloom.sources.csv_lines import read_lines
from riskloom.sources.side_tables import read_side_tables
from riskloom.sources.tables import SPLIT_COL, read_csv, require_table, save_table
from riskloom.sources.versions import latest_version
from riskloom.streaming import (
    applicant_history,
    applicant_matches,
    category_encodings,
    ingest,
    risk_scoring,
)
from riskloom.streaming.feed import read_feed

NEURAL_CONFIGS = {"narrow": neural_scoring.NARROW, "wide": neural_scoring.WIDE}
STREAM_NAMES = ("ingest", "history", "encodings", "matches", "scores")

CLI_OPTIONS = {
    "--applications": {"help": "the table of stored applications"},
    "--feed": {"help": "a table of deliveries"},
    "--crlf": {
        "action": "store_true",
        "help": "lines end with a carriage return and a line feed",
    },
    "--side-features": {
        "help": "a folder of CSV side files, or their rows as a .parquet table"
    },
    "--template": {"help": "a table of the ids that the submission must list"},
    "--all-stages": {
        "action": "store_true",
        "help": "add nonlinear, interaction and fresh neighbour features",
    },
    "--sizes": {
        "type": int,
        "nargs": "+",
        "default": [NEIGHBORS],
        "help": "neighbourhood sizes",
    },
    "--max-trees": {
        "type": int,
        "default": BoostedTrees.max_trees,
        "help": "the most trees per model",
    },
    "--patience": {
        "type": int,
        "default": BoostedTrees.patience,
        "help": "stop after so many trees without gain",
    },
    "--trees-per-leg": {
        "type": int,
        "default": BoostedTrees.trees_per_leg,
        "help": "trees that share their passes",
    },
    "--max-epochs": {
        "type": int,
        "default": EpochTraining.max_epochs,
        "help": "the most epochs",
    },
    "--epoch-patience": {
        "type": int,
        "default": EpochTraining.patience,
        "help": "stop after so many without gain",
    },
    "--chain": {"help": "the folder 'chain' that fit-chain wrote"},
    "--select": {
        "type": int,
        "default": NUM_SELECTED_FEATURES,
        "help": "how many features to select",
    },
    "--categories": {
        "nargs": "+",
        "help": "the text columns to encode; by default all",
    },
    "--drop": {
        "nargs": "*",
        "default": DenseOptions.dropped,
        "help": "features too sparse to fill",
    },
    "--approximate": {
        "action": "store_true",
        "help": "search in one pass, which may miss a few neighbours",
    },
    "--batch-size": {
        "type": int,
        "default": DenseOptions.batch_size,
        "help": "rows per imputation batch",
    },
    "--ranges": {
        "choices": NEURAL_CONFIGS,
        "default": "narrow",
        "help": "the layer widths to search",
    },
    "--trials": {"type": int, "help": "the search budget; by default the full one"},
    "--trial-table": {"help": "the trials of a saved search log"},
    "--report-table": {"help": "the fold results of a saved search log"},
    "--table": {"choices": STREAM_NAMES, "help": "the table to keep current"},
    "--interval": {
        "help": "run a batch this often, such as '1 minute'; by default catch up and stop"
    },
    "--name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that one of the jobs saved, CSV if the path ends so, or else Parquet; without bookkeeping columns."""
    version = latest_version(spark, path)
    if version and "keys" in version.notes:
        table = incremental.read_current_rows(
            ChangeLog(spark, path, version.notes["keys"])
        )
    elif version:
        table = require_table(spark, path).rows
    else:
        table = (
            read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
        )
    return table.drop(SPLIT_COL, "origin", *ORIGIN, *RECORD_ORIGIN, CLERK_NOTE)


class Jobs:
    """One method per job; its docstring is the job's help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def ingest(self) -> None:
        """Validate a folder of CSV files and stack them into one application table."""
        ingest_applications(self._lines(), self.args.output)

    def ingest_multiline(self) -> None:
        """Ingest a folder of CSV files whose quoted fields may hold line breaks."""
        ingest_files(
            self.spark,
            self.args.input,
            self.args.output,
            "\r\n" if self.args.crlf else "\n",
        )

    def neighbors(self) -> None:
        """Save the default rate of each application's nearest neighbours as side tables."""
        search = OverlapSearch() if self.args.approximate else None
        save_neighbor_features(self._input(), self.args.output, self.args.sizes, search)

    def features(self) -> None:
        """Build the train and test feature tables from applications."""
        options = ALL_STAGES if self.args.all_stages else FeatureOptions()
        options = replace(options, categories=self.args.categories)
        build_feature_table(
            self._input(), self.args.output, self._side_features(), options
        )

    def screen(self) -> None:
        """Clean the numeric columns of applications and all side files, and select the most informative."""
        screen_features(
            self._input(),
            self._side_features(prefix=""),
            self.args.output,
            self.args.select,
        )

    def rank_features(self) -> None:
        """Rank the columns of a feature table by their mutual information with the label, without binning them."""
        rank_by_knn_mutual_information(
            self._input(), self.args.output, self.args.select
        )

    def drift(self) -> None:
        """Report how far unlabelled and newly delivered applications have shifted from the labelled ones."""
        feed = load_table(self.spark, self.args.feed) if self.args.feed else None
        report_drift(self._input(), feed, self.args.output)

    def export(self) -> None:
        """Save a feature table as train and test CSV tables."""
        export_as_csv(self._input(), self.args.output)

    def score(self) -> None:
        """Go from applications to a submission with boosted trees."""
        boosted_scoring.score_applications(
            self._input(),
            self.args.output,
            self._side_features(),
            self._template(),
            self._trees(),
        )

    def score_saved(self) -> None:
        """Go from a saved feature table to a submission with boosted trees."""
        boosted_scoring.score_saved_features(
            self._input(), self.args.output, self._trees()
        )

    def score_sparse(self) -> None:
        """Go from applications with very many category levels to a submission with a sparse linear model."""
        score_many_levels(self._input(), self.args.output, self.args.categories)

    def rounds(self) -> None:
        """Log each fold's losses round by round, stop with patience, and submit from the best rounds."""
        early_stopping.boost_until_best(self._input(), self.args.output, self._trees())

    def fit_chain(self) -> None:
        """Fit all features and the fold models on applications, and save them for score-new."""
        saved_chain.fit_chain(self._input(), self.args.output, self._trees())

    def score_new(self) -> None:
        """Score the new applications of a feed from a saved chain."""
        saved_chain.score_feed(self._input(), self.args.chain, self.args.output)

    def subsets(self) -> None:
        """Find the best combination of saved neighbour features and submit with it."""
        search_neighbor_subsets(
            self._input(),
            self._side_features(),
            self.args.output,
            self._template(),
            self._trees(),
        )

    def dense(self) -> None:
        """Turn a feature table into complete, scaled train and test tables."""
        build_dense_table(
            self._input(),
            self.args.output,
            DenseOptions(self.args.drop, self.args.batch_size),
        )

    def neural(self) -> None:
        """Go from a feature table to a submission with a tuned neural network."""
        neural_scoring.score_with_search(
            self._input(), self.args.output, self._neural_plan()
        )

    def epochs(self) -> None:
        """Log a network's AUC epoch by epoch, stop with patience, and submit from the best epoch."""
        settings = EpochTraining(
            patience=self.args.epoch_patience, max_epochs=self.args.max_epochs
        )
        early_stopping.train_until_best(self._input(), self.args.output, settings)

    def tune_training(self) -> None:
        """Search how to train the network, with every fit stopped early, and submit with the best settings."""
        plan = self._with_budget(early_stopping.TRAINING_SEARCH)
        early_stopping.search_training_settings(self._input(), self.args.output, plan)

    def tune_rate(self) -> None:
        """Search a network's decaying learning rate, log every epoch, and submit with the best."""
        search_learning_rate(
            self._input(),
            self.args.output,
            RateSearch(self.args.trials or RateSearch.max_trials),
        )

    def tune_descent(self) -> None:
        """Search a network's learning rate and batch size, then refit the best against a holdout and submit."""
        search = replace(
            DESCENT_SEARCH, max_trials=self.args.trials or DESCENT_SEARCH.max_trials
        )
        search_descent_settings(
            self._input(),
            self.args.output,
            search,
            self.args.epoch_patience,
            self.args.max_epochs,
        )

    def refit(self) -> None:
        """Score a feature table with the best network of a saved search log."""
        log = (
            load_table(self.spark, path)
            for path in (self.args.trial_table, self.args.report_table)
        )
        neural_scoring.refit_from_log(self._input(), *log, self.args.output)

    def full_run(self) -> None:
        """Go from a folder of CSV files to a boosted and a neural submission."""
        lines_to_submissions(
            self._lines(), self.args.output, self._trees(), self._neural_plan()
        )

    def merge(self) -> None:
        """Merge a feed into the stored application table."""
        if self.args.applications:
            incremental.store_applications(self._applications(), self.args.output)
        incremental.merge_feed(self._input(), self.args.output)

    def refresh(self) -> None:
        """Update the stored applicant features from a feed."""
        if self.args.applications:
            incremental.store_applicant_features(self._applications(), self.args.output)
        incremental.refresh_applicant_features(self._input(), self.args.output)

    def stream(self) -> None:
        """Keep a table current from a folder of Parquet deliveries."""
        feed = read_feed(self.spark, self.args.input)
        output = self.args.output
        interval = self.args.interval
        if self.args.table == "matches":
            query = applicant_matches.start(
                feed, self._applications(), output, interval
            )
        elif self.args.table == "scores":
            scorer = risk_scoring.ensure_model(
                self._applications(), f"{output}/model", self._trees()
            )
            query = risk_scoring.start(feed, scorer, output, interval)
        else:
            job = {
                "ingest": ingest,
                "history": applicant_history,
                "encodings": category_encodings,
            }[self.args.table]
            query = job.start(feed, output, interval)
        query.awaitTermination()

    def query(self) -> None:
        """Run a ready-made query over a folder of Parquet tables and save its result."""
        save_table(
            all_queries()[self.args.name](self.spark, self.args.input), self.args.output
        )

    def _input(self) -> DataFrame:
        return load_table(self.spark, self.args.input)

    def _lines(self) -> DataFrame:
        path = self.args.input
        return (
            self.spark.read.parquet(path)
            if path.endswith(".parquet")
            else read_lines(self.spark, path)
        )

    def _applications(self) -> DataFrame:
        if not self.args.applications:
            raise SystemExit("This job needs --applications.")
        return load_table(self.spark, self.args.applications)

    def _side_features(self, prefix: str = NEIGHBOR_PREFIX) -> DataFrame | None:
        path = self.args.side_features
        if path and path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        return read_side_tables(self.spark, path, ID_COL, prefix) if path else None

    def _template(self) -> DataFrame | None:
        return (
            load_table(self.spark, self.args.template) if self.args.template else None
        )

    def _trees(self) -> BoostedTrees:
        return BoostedTrees(
            self.args.max_trees,
            patience=self.args.patience,
            trees_per_leg=self.args.trees_per_leg,
        )

    def _neural_plan(self) -> neural_scoring.NeuralPlan:
        return self._with_budget(NEURAL_CONFIGS[self.args.ranges])

    def _with_budget(
        self, plan: neural_scoring.NeuralPlan
    ) -> neural_scoring.NeuralPlan:
        return plan.with_budget(self.args.trials) if self.args.trials else plan


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Score loan applications on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job, *optional: str, required: Sequence[str] = ()) -> None:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("--input", required=True, help="what the job reads")
        command.add_argument(
            "--output",
            required=True,
            help="where it writes; up-to-date stages there are reused",
        )
        for option in (*required, *optional):
            command.add_argument(
                option, required=option in required, **CLI_OPTIONS[option]
            )

    boosting = ("--max-trees", "--patience", "--trees-per-leg")
    add(Jobs.ingest)
    add(Jobs.ingest_multiline, "--crlf")
    add(Jobs.neighbors, "--sizes", "--approximate")
    add(Jobs.features, "--side-features", "--all-stages", "--categories")
    add(Jobs.screen, "--select", required=["--side-features"])
    add(Jobs.rank_features, "--select")
    add(Jobs.drift, "--feed")
    add(Jobs.export)
    add(Jobs.score, "--side-features", "--template", *boosting)
    add(Jobs.score_saved, *boosting)
    add(Jobs.score_sparse, "--categories")
    add(Jobs.rounds, *boosting)
    add(Jobs.fit_chain, *boosting)
    add(Jobs.score_new, required=["--chain"])
    add(Jobs.subsets, "--template", *boosting, required=["--side-features"])
    add(Jobs.dense, "--drop", "--batch-size")
    add(Jobs.neural, "--ranges", "--trials")
    add(Jobs.epochs, "--max-epochs", "--epoch-patience")
    add(Jobs.tune_training, "--trials")
    add(Jobs.tune_rate, "--trials")
    add(Jobs.tune_descent, "--trials", "--max-epochs", "--epoch-patience")
    add(Jobs.refit, required=["--trial-table", "--report-table"])
    add(Jobs.full_run, *boosting, "--ranges", "--trials")
    add(Jobs.merge, "--applications")
    add(Jobs.refresh, "--applications")
    add(Jobs.stream, "--applications", "--interval", *boosting, required=["--table"])
    add(Jobs.query, required=["--name"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.job(Jobs(SparkSession.getActiveSession() or build_session(), args))

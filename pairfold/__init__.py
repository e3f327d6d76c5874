"""Cross-validation data for drug-combination screens, prepared with Spark."""

from pairfold.plans.prepare import PreparedFolds, Settings, prepare_folds
from pairfold.plans.publish import Output, run_preparation
from pairfold.plans.rules import (
    SplitContext,
    at_random,
    by_analogue_families,
    by_connected_drugs,
    by_drug_pair,
    by_group,
    by_value,
)
from pairfold.roles import Roles
from pairfold.runtime.session import build_session
from pairfold.screen import FeatureTable, Screen
from pairfold.sources.fold_folder import FoldFolder, UnfinishedOutput

__all__ = [
    "FeatureTable",
    "FoldFolder",
    "Output",
    "PreparedFolds",
    "Roles",
    "Screen",
    "Settings",
    "SplitContext",
    "UnfinishedOutput",
    "at_random",
    "build_session",
    "by_analogue_families",
    "by_connected_drugs",
    "by_drug_pair",
    "by_group",
    "by_value",
    "prepare_folds",
    "run_preparation",
]

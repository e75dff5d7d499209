"""Loan lead jobs: exploratory analysis, feature engineering, and approval and interest rate models."""

from siftwork.plans.leads.approval import (
    balanced_cutoff_prediction,
    binary_coded_risk_prediction,
    lead_boosted_tree_table,
    lead_incentive_prediction,
    loan_approval_prediction,
)
from siftwork.plans.leads.exploration import (
    lead_amount_density,
    lead_box_stats,
    lead_counts_by_class,
    lead_hexbin,
    lead_holdout_splits,
    lead_joint_density,
    lead_pair_grid,
    lead_rate_histogram,
    lead_roc_curve,
    lead_source_crosstab,
    lead_variance_inflation,
)
from siftwork.plans.leads.features import build_lead_features
from siftwork.plans.leads.rates import (
    blended_rate_regression,
    rate_feature_count_search,
    rate_feature_elimination,
    rate_forest_tuning,
    rate_grid_search,
    rate_k_best_features,
    rate_partial_dependence,
    stacked_rate_regression,
)

__all__ = [
    "balanced_cutoff_prediction",
    "binary_coded_risk_prediction",
    "blended_rate_regression",
    "build_lead_features",
    "lead_amount_density",
    "lead_boosted_tree_table",
    "lead_box_stats",
    "lead_counts_by_class",
    "lead_hexbin",
    "lead_holdout_splits",
    "lead_incentive_prediction",
    "lead_joint_density",
    "lead_pair_grid",
    "lead_rate_histogram",
    "lead_roc_curve",
    "lead_source_crosstab",
    "lead_variance_inflation",
    "loan_approval_prediction",
    "rate_feature_count_search",
    "rate_feature_elimination",
    "rate_forest_tuning",
    "rate_grid_search",
    "rate_k_best_features",
    "rate_partial_dependence",
    "stacked_rate_regression",
]

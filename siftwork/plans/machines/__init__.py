"""Security telemetry jobs: wide table profiling, feature engineering and malware detection."""

from siftwork.plans.machines.detection import (
    machine_cross_validation,
    malware_detection_models,
    pruned_model_importance,
    train_detection_model,
    vote_on_detections,
)
from siftwork.plans.machines.features import (
    machine_feature_table,
    machine_scaled_features,
    machine_stratified_folds,
)
from siftwork.plans.machines.profile import (
    machine_chi_squared_features,
    machine_column_profile,
    machine_correlations,
    machine_k_best_features,
    machine_level_drift,
    machine_numeric_summary,
    machine_quartile_estimates,
)

__all__ = [
    "machine_chi_squared_features",
    "machine_column_profile",
    "machine_correlations",
    "machine_cross_validation",
    "machine_feature_table",
    "machine_k_best_features",
    "machine_level_drift",
    "machine_numeric_summary",
    "machine_quartile_estimates",
    "machine_scaled_features",
    "machine_stratified_folds",
    "malware_detection_models",
    "pruned_model_importance",
    "train_detection_model",
    "vote_on_detections",
]

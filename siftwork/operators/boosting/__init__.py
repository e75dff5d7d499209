"""Histogram-based second-order gradient boosting (Chen and Guestrin, 2016).

Unlike Spark ML's gradient-boosted trees, this supports warm starts, joint multiclass training, leaf regularization
and a learned default direction for missing values at each split. Multiple models can share passes over the data.
"""

from siftwork.operators.boosting.ensemble import Ensemble, predicted_by
from siftwork.operators.boosting.losses import Logistic, Softmax, Squared
from siftwork.operators.boosting.training import (
    BinnedRows,
    Fit,
    Patience,
    boost_on_train,
)
from siftwork.operators.boosting.trees import Boosting

__all__ = [
    "BinnedRows",
    "Boosting",
    "Ensemble",
    "Fit",
    "Logistic",
    "Patience",
    "Softmax",
    "Squared",
    "boost_on_train",
    "predicted_by",
]

"""Full-batch gradient descent with a per-step trace for auditing a fit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions.sql import aggregate, ident, project
from oddsmith.operators import kernels
from oddsmith.operators.logistic import DEFAULT_L2, normalised_class_weights
from oddsmith.runtime import create_small_df

MAX_PATTERNS = 50_000


def gradient_descent(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    *,
    learning_rate: float = 0.5,
    l2: float = DEFAULT_L2,
    balanced: bool = True,
    tolerance: float = 1e-10,
    max_steps: int = 3000,
) -> DataFrame:
    """Run gradient descent from zero until the cost changes by less than ``tolerance``.

    Returns ``step_no`` with the ``cost``, ``intercept`` and ``coef_1`` onwards after that step.

    Rows with the same inputs and label have the same gradient, so Spark first aggregates the table
    to class counts per distinct input pattern. Three decile-binned features produce at most 1,331
    patterns regardless of data size, so thousands of steps can run without another scan. Raises
    ``ValueError`` if there are more than ``MAX_PATTERNS`` patterns.
    """
    coef_cols = [f"coef_{i}" for i in range(1, len(inputs) + 1)]
    labelled_df = project(rows, label=ident(label), **dict(zip(coef_cols, inputs)))
    counts_df = aggregate(
        labelled_df,
        coef_cols,
        n_bad="count_if(label = 1)",
        n_good="count_if(label = 0)",
    )
    patterns = (
        project(counts_df, "n_bad", "n_good", *coef_cols)
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} distinct inputs: bin them, or use fit_logistic"
        )
    block = np.array(sorted(patterns), dtype=float).reshape(-1, 2 + len(coef_cols))
    class_sizes = block[:, :2].sum(axis=0)
    block[:, :2] *= normalised_class_weights(class_sizes, balanced)
    compute_loss_grad = partial(
        kernels.descent_sums, block=np.insert(block, 2, 1.0, axis=1)
    )
    ridge = np.append(0.0, np.full(len(coef_cols), l2 / sum(class_sizes)))

    params = np.zeros(len(ridge))
    loss_grad = compute_loss_grad(params)
    costs = []
    trace = []
    for step_no in range(1, max_steps + 1):
        params = params - learning_rate * (loss_grad[1:] + ridge * params)
        loss_grad = compute_loss_grad(params)
        costs.append(float(loss_grad[0] + ridge @ params**2 / 2))
        trace.append((step_no, costs[-1], *params.tolist()))
        if step_no > 1 and abs(costs[-1] - costs[-2]) < tolerance:
            break
    value_fields = ", ".join(
        f"{name} double" for name in ["cost", "intercept", *coef_cols]
    )
    return create_small_df(rows.sparkSession, trace, f"step_no int, {value_fields}")

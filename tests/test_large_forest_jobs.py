"""End-to-end tests for jobs that train random forests on binned rows."""

import numpy as np
import pytest
from creditloom.plans import training as queries
from tests import brute_force


def test_saved_matrix_and_raw_features_yield_same_probability(spark, small_data_dir):
    decisions = (
        queries.saved_matrix_to_decisions(spark, small_data_dir)
        .toPandas()
        .dropna(subset="proxy_label")
    )
    np.testing.assert_allclose(
        decisions.risk_probability, decisions.matrix_probability, rtol=0, atol=1e-9
    )
    assert brute_force.auc(decisions.proxy_label, decisions.risk_probability) >= 0.97


def test_lending_chain_predicts_cluster_label(spark, small_data_dir):
    decisions = queries.transactions_to_decisions(spark, small_data_dir).toPandas()
    assert (
        decisions.customer_id.is_unique
        and brute_force.auc(decisions.proxy_label, decisions.risk_probability) >= 0.97
    )

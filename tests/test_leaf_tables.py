import numpy as np
import pytest
from tidemark.kernels.trees import Leaf, LeafTables


@pytest.mark.parametrize(("lead", "winner"), [(1e-12, 2), (0.0, 1), (-1e-12, 1)])
def test_predict_respects_tiny_margins_and_breaks_ties_by_class_order(lead, winner):
    leaf = Leaf(
        np.array([-np.inf]), np.array([np.inf]), np.array([0.0, 0.5, 0.5 + lead])
    )
    assert set(LeafTables([[leaf]] * 200, range(3)).predict(np.zeros((100, 1)))) == {
        winner
    }

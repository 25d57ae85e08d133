"""Jobs that judge models on later ratings, and what they are built from."""

import numpy as np
import pytest

from shelfwise.operators import factors
from shelfwise.plans import ratings

SPLIT = "2024-01-01 00:00:00+00:00"


def test_interest_model_solves_its_law(spark):
    """A user's vector u must solve (V'V + V'(C - I)V + 0.1 n I) u = V'C 1 over the user's n books."""
    rng = np.random.default_rng(2)
    rows = [(u, b, int(rng.integers(1, 12))) for u in range(30) for b in rng.choice(20, 6, replace=False).tolist()]
    model = factors.train_als(spark.createDataFrame(rows, "user_id int, book_idx int, rating int"), rank=4, max_iter=60, interest=True).collect()
    books = {r.id: np.array(r.features, float) for r in model if r.side == "book"}
    every = np.stack(list(books.values()))
    for user in (r for r in model if r.side == "user"):
        own = [(books[b], n) for u, b, n in rows if u == user.id]
        left = every.T @ every + sum(n * np.outer(v, v) for v, n in own) + 0.1 * len(own) * np.eye(4)
        assert np.linalg.solve(left, sum((1 + n) * v for v, n in own)) == pytest.approx(user.features, abs=5e-3)

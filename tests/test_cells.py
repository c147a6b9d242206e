import numpy as np

from nextpick.operators import cells
from nextpick.sources.tables import create_local_df
from tests.support import rows_of


def test_distant_cells_prune_non_top_k_matches_before_merge(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(200, 4))
    k = 5
    merged_counts = []
    original_merge = cells.merge_matches
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    def merge_spy(per_cell_df, *args):
        merged_counts.append(per_cell_df.selectExpr("sum(size(matches))").first()[0])
        return original_merge(per_cell_df, *args)

    monkeypatch.setattr(cells, "merge_matches", merge_spy)
    monkeypatch.setattr(
        cells, "_centres", lambda *_: np.vstack([np.eye(4), -np.eye(4)])
    )
    monkeypatch.setattr(cells, "_visits_for_recall", lambda *_: 8)
    vectors_df = create_local_df(
        spark, list(enumerate(points.tolist())), "key long, vector array<double>"
    )
    actual = dict(
        rows_of(
            cells.find_approximate_neighbours(vectors_df, 4, k).select(
                "key", "matches.id"
            )
        )
    )
    assert actual == dict(
        enumerate(np.argsort(-points @ points.T)[:, 1 : k + 1].tolist())
    )
    assert sum(merged_counts) < 3 * k * len(points)

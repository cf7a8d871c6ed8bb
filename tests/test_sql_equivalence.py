"""Every query with a DuckDB statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import centroidal.plans as plans
from centroidal.plans import density_queries, fuzzy_queries, model_queries, prepare, text_queries
from tests.compare import assert_same_rows, duck_rows

QUERIES = {
    "prepare_event_points": prepare.prepare_event_points,
    "read_event_records": prepare.read_event_records,
    "select_event_features": prepare.select_event_features,
    "event_line_quality": prepare.event_line_quality,
    "feature_summary": prepare.feature_summary,
    "events_per_cluster_by_day": prepare.events_per_cluster_by_day,
    "cluster_top_locations": prepare.cluster_top_locations,
    "read_point_lines": text_queries.read_point_lines,
    "read_labelled_lines": text_queries.read_labelled_lines,
    "cluster_centroids": text_queries.cluster_centroids,
    "list_stored_models": model_queries.list_stored_models,
    "load_model_centres": model_queries.load_model_centres,
    "drop_noise_centres": model_queries.drop_noise_centres,
    "centre_lines_truncated": model_queries.centre_lines_truncated,
    "sample_event_points": model_queries.sample_event_points,
    "assign_nearest_centre": model_queries.assign_nearest_centre,
    "point_centre_distances": model_queries.point_centre_distances,
    "centre_pair_distances": model_queries.centre_pair_distances,
    "cluster_scatter": model_queries.cluster_scatter_query,
    "model_compactness": model_queries.model_compactness,
    "model_separation": model_queries.model_separation,
    "model_davies_bouldin": model_queries.model_davies_bouldin,
    "model_contingency": model_queries.model_contingency,
    "model_agreement_full": model_queries.model_agreement_full,
    "kmeans_cost": model_queries.kmeans_cost_query,
    "cluster_profile": model_queries.cluster_profile,
    "farthest_points_per_cluster": model_queries.farthest_points_per_cluster,
    "ambiguous_assignments": model_queries.ambiguous_assignments,
    "neighbour_pairs": density_queries.neighbour_pairs,
    "dbscan_k_distance": density_queries.dbscan_k_distance,
    "dbscan_labels": density_queries.dbscan_labels,
    "dbscan_core_only_labels": density_queries.dbscan_core_only_labels,
    "dbscan_centres": density_queries.dbscan_centres,
    "dbscan_centres_without_noise": density_queries.dbscan_centres_without_noise,
    "fuzzy_memberships": fuzzy_queries.fuzzy_memberships,
    "fuzzy_objective": fuzzy_queries.fuzzy_objective,
    "fuzzy_centre_update": fuzzy_queries.fuzzy_centre_update,
    "fuzzy_membership_delta": fuzzy_queries.fuzzy_membership_delta,
}

#: The odd tables hold models in which different centres share a cluster id; these queries need one centre per id.
REFUSES_REPEATED_IDS = {"load_model_centres", "fuzzy_centre_update"}

SQL_DIR = Path(plans.__file__).parent


def _sql_names():
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", _sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, scale):
    if name not in QUERIES:
        pytest.skip(f"{name} is tested elsewhere")
    base = f"{data_dir}/{scale}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    cols, rows = duck_rows(base, sql)
    if scale == "odd" and name in REFUSES_REPEATED_IDS:
        with pytest.raises(ValueError, match="repeats a cluster id"):
            QUERIES[name](spark, base)
        return
    df = QUERIES[name](spark, base)
    got = df.collect()
    assert_same_rows(df.columns, got, cols, rows)

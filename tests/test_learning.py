"""Tests evaluating the ML models on held-out data."""

import numpy as np
import pytest

from curbtally.learning.boroughs import classify_boroughs
from curbtally.learning.clusters import cluster_profiles, segment_trend_clusters
from curbtally.learning.forecast import forecast_last_year
from curbtally.learning.street_linker import link_streets, street_name_linker
from curbtally.plans.matching import get_known_streets
from curbtally.plans.segments import clean_segments, segment_dimension
from curbtally.plans.tickets import clean_tickets, read_clean_tagged_tickets
from curbtally.sources.tables import read_table
from tests.support import collect_sorted_rows, segment, table, ticket


def test_forecast_beats_mean_baseline_without_target_leakage(spark, sample_dir):
    tagged_df = read_clean_tagged_tickets(spark, sample_dir)
    forecast = forecast_last_year(tagged_df)
    rows = collect_sorted_rows(forecast.predictions)
    assert all(predicted >= 0 for *_, predicted in rows)
    assert forecast.model_error == pytest.approx(
        sum(abs(predicted - actual) for *_, actual, predicted in rows)
    )
    assert forecast.model_error < 0.8 * forecast.mean_error
    history_only_forecast = forecast_last_year(
        tagged_df.filter("issue_year < 2019").repartition(5)
    )
    assert collect_sorted_rows(
        history_only_forecast.predictions, "physicalid", "predicted"
    ) == [(row[0], row[3]) for row in rows]


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    clusters = collect_sorted_rows(segment_trend_clusters(spark, sample_dir))
    yearly_counts_df = (
        read_clean_tagged_tickets(spark, sample_dir)
        .groupBy("physicalid", "issue_year")
        .count()
    )
    counts = {row[:2]: row[2] for row in collect_sorted_rows(yearly_counts_df)}
    profiles = np.array(
        [
            [counts.get((row[0], year), 0) / row[1] for year in range(2015, 2020)]
            for row in clusters
        ]
    )
    cluster_ids, labels = np.unique([row[2] for row in clusters], return_inverse=True)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(cluster_ids) <= set(range(6)) and [
        row[3] for row in clusters
    ] == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= 0.45 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


def test_identical_profiles_share_a_cluster(spark):
    year_exprs = (f"id AS y{year}" for year in range(2015, 2020))
    counts_df = spark.range(3, 6).selectExpr(
        "id AS physicalid", *year_exprs, "5 * id AS tickets"
    )
    assert collect_sorted_rows(cluster_profiles(counts_df)) == [
        (4, 20, 0, 0.0),
        (5, 25, 0, 0.0),
    ]


def test_boroughs_are_predicted_for_held_out_tickets(spark, sample_dir):
    tickets_df = read_table(spark, sample_dir, "parking_tickets")
    result = classify_boroughs(tickets_df)
    rows = collect_sorted_rows(result.predictions)
    is_correct = [
        label == predicted for _, label, split, predicted in rows if split == "test"
    ]
    assert len(rows) == tickets_df.count() and result.accuracy == pytest.approx(
        np.mean(is_correct)
    )
    assert result.accuracy > 0.97


def test_held_out_labels_do_not_leak_into_borough_model(spark, as_if_large):
    rows = [
        ticket(summons_number=1, violation_county="BX"),
        *[ticket(summons_number=-5, violation_county="R")] * 9,
    ]
    rows.append(ticket(street=None, summons_number=10, violation_county="?"))
    assert set(
        collect_sorted_rows(
            classify_boroughs(table(spark, "parking_tickets", rows)).predictions
        )
    ) == {
        (-5, 5, "test", 2),
        (1, 2, "train", 2),
        (10, None, "unlabelled", 2),
    }


def test_linker_resolves_ambiguous_street_names_from_context(spark, sample_dir):
    similar_segments = [
        segment(9_000_001, name="ZEBRAWOOD ST"),
        segment(9_000_002, ("501", "599"), name="ZEBRAWOOD PL"),
    ]
    training_tickets = [
        ticket("2", "ZEBRAWOOD ST", violation_precinct="901"),
        ticket("2", "ZEBRAWOOD PL", violation_precinct="902"),
    ]
    unmatched_tickets = [
        ticket("2", "ZEB", summons_number=-6, violation_precinct="901"),
        ticket("3", "ZEBRAWOOD", summons_number=-5),
        ticket("503", "ZEBRAWOOD", summons_number=-4),
        ticket("2", "ZEBRAWO", summons_number=-3, violation_precinct="902"),
        ticket("777", "Zebrawood Street", summons_number=-2),
        ticket("3", "NOWHERE AT ALL", summons_number=-1),
    ]
    extra_tickets_df = table(
        spark, "parking_tickets", training_tickets * 30 + unmatched_tickets
    )
    tickets_df = read_table(spark, sample_dir, "parking_tickets").union(
        extra_tickets_df
    )
    segments_df = read_table(spark, sample_dir, "street_segments").union(
        table(spark, "street_segments", similar_segments)
    )
    result = link_streets(clean_tickets(tickets_df), clean_segments(segments_df))
    assert result.accuracy > 0.9
    assert collect_sorted_rows(
        result.links.filter("summons_number < 0"),
        "summons_number",
        "linked_street",
        "physicalid",
    ) == [
        (-6, "zebrawood st", 9_000_001),
        (-5, "zebrawood st", 9_000_001),
        (-4, "zebrawood pl", 9_000_002),
        (-3, "zebrawood pl", 9_000_002),
        (-2, "zebrawood st", None),
        (-1, None, None),
    ]


def test_linker_without_sampling_returns_one_row_per_unknown_street_ticket(
    spark, awkward_dir
):
    known_streets = set(
        collect_sorted_rows(
            get_known_streets(segment_dimension(spark, awkward_dir)),
            "borocode",
            "street",
        )
    )
    tickets = clean_tickets(read_table(spark, awkward_dir, "parking_tickets")).collect()
    officer_tickets = (
        row
        for row in tickets
        if {row.violation_precinct, row.issuer_code} - {None, ""} != {"0"}
    )
    unknown_streets = [
        street
        for row in officer_tickets
        if row.street and (street := (row.borocode, row.street)) not in known_streets
    ]
    links_df = street_name_linker(spark, awkward_dir, lessons_per_street=None)
    links = collect_sorted_rows(links_df, "borocode", "street", "linked_street")
    assert [row[:2] for row in links] == sorted(unknown_streets)
    assert {
        (borocode, linked_street)
        for borocode, _, linked_street in links
        if linked_street
    } <= known_streets

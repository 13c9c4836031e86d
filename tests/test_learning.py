"""Tests for model quality on held-out data and for the absence of data leakage."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from leadsieve import Months, schemas
from leadsieve.learning import incomes
from leadsieve.learning.activity_groups import build_activity_dimension
from leadsieve.learning.activity_types import predict_activity_types
from leadsieve.learning.billing_patterns import (
    forecast_last_month,
    cluster_by_seasonality,
)
from leadsieve.learning.categories import assign_categories
from leadsieve.plans import models
from leadsieve.sources.dimensions import read_activity_dimension
from leadsieve.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    read_job_metrics,
    make_df,
    collect_sorted_rows,
    get_sample_dir,
)


def make_register(spark, *establishments):
    """Build a register DataFrame from one (activity, trade name) pair per establishment."""
    key_fields = "numero_ruc bigint, numero_establecimiento bigint"
    text_fields = "actividad_economica string, nombre_fantasia_comercial string"
    return make_df(
        spark,
        f"{key_fields}, {text_fields}",
        [(ruc, 1, *row) for ruc, row in enumerate(establishments)],
    )


def compute_purity(pairs) -> float:
    """Return the fraction of (cluster, label) pairs with their cluster's most common label."""
    label_counts = defaultdict(Counter)
    for cluster, label in pairs:
        label_counts[cluster][label] += 1
    return sum(max(counts.values()) for counts in label_counts.values()) / len(pairs)


def test_activity_types_are_predicted_from_text(spark, folder):
    predictions = models.classify_activity_type(
        spark, get_sample_dir("sf0.01"), folder.path
    ).collect()
    is_correct = [
        row.tipo_predicho == row.tipo_conocido
        for row in predictions
        if row.tipo_conocido
    ]
    assert np.mean(is_correct) > 0.9
    assert read_job_metrics(folder, "actividades_clasificadas")[
        "exactitud"
    ] == pytest.approx(np.mean(is_correct))
    assert all(row.tipo_predicho and 0 <= row.confianza <= 1 for row in predictions)
    assert (folder / "actividades_propuestas").names("*.csv")


def test_activity_classification_has_no_target_leakage(spark):
    labeled_rows = [
        ("PAN DULCE", "A"),
        ("PAN BLANCO", "A"),
        ("PAN NEGRO", "A"),
        ("PAN RARO", "B"),
    ]
    register = make_register(
        spark, [" pan dulce "], ["Pan Dulce"], ["???"], [""], [None]
    )
    result = predict_activity_types(
        make_df(spark, schemas.ACTIVITIES, labeled_rows), register
    )
    predicted = dict(
        collect_sorted_rows(result, "actividad_economica", "tipo_predicho")
    )
    assert predicted == dict.fromkeys(
        [*dict(labeled_rows), " pan dulce ", "Pan Dulce", "???"], "A"
    )


def test_activity_clusters_agree_with_manual_labels(spark, folder):
    data_dir = get_sample_dir("sf0.1")
    dimension = models.group_activities(spark, data_dir, folder.path)
    loaded_df = read_activity_dimension(
        spark, (folder / "actividades_agrupadas_csv").path
    )
    assert_same_rows(loaded_df.where("valida").drop("valida"), dimension)
    labels = dict(
        collect_sorted_rows(
            Tables(spark, data_dir).activities.drop("descripcion_corta")
        )
    )
    pairs = [
        (cluster, labels[text])
        for text, cluster, _ in collect_sorted_rows(dimension)
        if text in labels
    ]
    assert (
        compute_purity(pairs) > 0.8
        and compute_purity([pair[::-1] for pair in pairs]) > 0.8
    )


def test_every_activity_text_gets_exactly_one_group(spark):
    sectors = [
        [f"{verb} DE {noun}" for verb, noun in product(verbs.split(), nouns.split())]
        for verbs, nouns in [
            ("VENTA REPARTO", "PAN QUESO"),
            ("ARREGLO CAMBIO", "MOTOR FRENO"),
        ]
    ]
    texts = [*sectors[0], *sectors[1], "Venta de pan.", "...", "SOLO"]
    register = make_register(spark, *[[text] for text in [*texts, texts[0], "", None]])
    groups = dict(
        collect_sorted_rows(
            build_activity_dimension(register), "actividad_economica", "tipo_actividad"
        )
    )
    assert sorted(groups) == sorted(texts) and all(groups.values())
    assert [len({groups[text] for text in sector}) for sector in sectors] == [1, 1]
    assert (
        groups["Venta de pan."] == groups["VENTA DE PAN"] != groups["CAMBIO DE FRENO"]
    )
    finer_groups = dict(
        collect_sorted_rows(
            build_activity_dimension(register, 50),
            "actividad_economica",
            "tipo_actividad",
        )
    )
    assert len(set(finer_groups.values())) > len(set(groups.values()))


def test_category_assignment_prefers_direct_mentions_to_indirect_evidence(spark):
    taxonomy = [("Tienda", "Jabones"), ("Tienda", "Quesos"), ("Fábrica", "Jabones")]
    taxonomy += [("Fábrica", "Sillas"), ("Fábrica", "Sillas"), ("Pendiente", None)]
    cases = {
        ("VENTA DE JABÓN.", None): ("Tienda", "Jabones", "actividad"),
        ("ENSAMBLE DE JABONES; ABARCA QUESOS", ""): ("Fábrica", "Jabones", "actividad"),
        ("acopio de jabones", "DESPENSA LUNA"): ("Tienda", "Jabones", "actividad"),
        (None, "LA SILLA"): ("Fábrica", "Sillas", "nombre"),
        ("", "Despensa Sol"): ("Tienda", "Quesos", "indicio"),
        ("MINAS", None): ("Pendiente", None, "sin_evidencia"),
    }
    examples = [("VENTA DE QUESOS", "DESPENSA")] * 5 + [
        ("ENSAMBLE DE SILLAS", "TALLER")
    ] * 5
    register = make_register(spark, *cases, *examples)
    assigned_df = assign_categories(
        register.union(register), make_df(spark, schemas.TAXONOMY, taxonomy)
    )
    result = collect_sorted_rows(assigned_df)
    assert len(result) == len(cases) + len(examples)
    assert [row[-3:] for row in result[: len(cases)]] == list(cases.values())


def test_income_predictions_beat_median_baseline(spark, folder):
    rows = collect_sorted_rows(
        models.predict_taxpayer_income(spark, get_sample_dir("sf0.01"), folder.path)
    )
    assert all(0 < predicted < math.inf for _, _, predicted in rows)
    actual, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    error = np.abs(np.log(predicted / actual)).mean()
    baseline_error = np.abs(np.log(np.median(actual) / actual)).mean()
    assert error < 0.6 * baseline_error
    assert list(
        read_job_metrics(folder, "ingresos_predichos").values()
    ) == pytest.approx([len(actual), error, baseline_error])


def test_income_prediction_has_no_target_leakage(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    features = incomes.build_taxpayer_features(
        tables.register, tables.payroll, tables.balances, tables.activities
    )
    first_ruc, *other_rucs = [
        ruc for (ruc,) in collect_sorted_rows(features, "numero_ruc")
    ]

    def predict_with_income(first_income):
        label_rows = [
            (first_ruc, first_income),
            *[(ruc, 1000.0 + ruc % 977) for ruc in other_rucs],
        ]
        labels = make_df(
            spark, "numero_ruc bigint, ingreso_conocido double", label_rows
        )
        return [
            row[-1]
            for row in collect_sorted_rows(incomes.predict_incomes(features, labels))
        ]

    low_income_preds = predict_with_income(10.0)
    high_income_preds = predict_with_income(1e12)
    assert low_income_preds[0] == pytest.approx(high_income_preds[0])
    assert low_income_preds != pytest.approx(high_income_preds)


def test_forecasts_beat_historical_mean_baseline(spark, folder):
    rows = collect_sorted_rows(
        models.forecast_monthly_billing(spark, get_sample_dir("sf0.01"), folder.path)
    )
    mean, actual, forecast = np.array([row[2:] for row in rows if row[3] is not None]).T
    error, baseline_error = (
        np.abs(np.log(predicted / actual)).mean() for predicted in (forecast, mean)
    )
    assert error < 0.85 * baseline_error
    metrics = list(read_job_metrics(folder, "pronosticos").values())
    assert metrics == pytest.approx([len(mean), error, baseline_error])


def test_forecasts_report_history_stats_and_have_no_lookahead(spark, odd_dir):
    billing = Tables(spark, odd_dir).billing
    amounts = defaultdict(dict)
    for key, month, amount in collect_sorted_rows(
        billing, "id_establecimiento", "periodo", "total_facturas"
    ):
        if key is not None and (amount or 0) > 0 and month not in ("2025/1", "2025/13"):
            amounts[key][month] = amount
    forecasts = collect_sorted_rows(forecast_last_month(billing))
    assert len(forecasts) == len(amounts)
    for key, length, mean, actual, forecast in forecasts:
        history = [
            amount
            for month, amount in amounts[key].items()
            if "2025" < month < "2026/02"
        ]
        assert (length, actual) == (len(history), amounts[key].get("2026/02"))
        assert mean == pytest.approx(np.mean(history)) and 0 < forecast < math.inf

    history_only_forecasts = forecast_last_month(
        billing.where(col("periodo") < "2026/02")
    )
    assert [row[-1] for row in collect_sorted_rows(history_only_forecasts)] == [
        row[-1] for row in forecasts
    ]


def test_forecast_for_identical_histories_is_independent_of_sample_size(spark):
    def get_distinct_forecasts(num_establishments):
        months = list(enumerate(Months("2024/12", "2026/02").labels))
        rows = [
            (1, 1, key, month, 1, 1.1**i, 1)
            for key in range(num_establishments)
            for i, month in months
        ]
        result = forecast_last_month(make_df(spark, schemas.BILLING, rows))
        return [
            amount for (amount,) in set(collect_sorted_rows(result, "monto_predicho"))
        ]

    assert (
        get_distinct_forecasts(99)
        == get_distinct_forecasts(101)
        == [pytest.approx(1.1**14)]
    )


def test_seasonal_clusters_reduce_unexplained_variance(spark, folder):
    data_dir = get_sample_dir("sf0.01")
    billing = Tables(spark, data_dir).billing.where(
        "total_facturas > 0 and periodo like '2025/%'"
    )
    monthly_totals = billing.toPandas().pivot_table(
        "total_facturas", "id_establecimiento", "periodo", "max"
    )
    monthly_totals = monthly_totals.dropna()
    profiles = monthly_totals.div(monthly_totals.sum(axis=1), axis=0).to_numpy()

    result = collect_sorted_rows(
        models.cluster_billing_seasons(spark, data_dir, folder.path)
    )
    keys, peak_months, clusters, distances = map(np.array, zip(*result))
    assert list(keys) == list(monthly_totals.index) and list(peak_months) == list(
        profiles.argmax(axis=1) + 1
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert (distances**2).sum() < 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    stored_profiles = spark.read.parquet((folder / "perfiles_estacionales").path)
    assert dict(
        collect_sorted_rows(stored_profiles, "grupo", "establecimientos")
    ) == Counter(clusters)


def test_seasonal_clustering_is_scale_invariant(spark):
    rows = [
        (1, 1, key, f"2025/{month:02d}", 1, 2**key * (9 if month == 1 + key % 2 else 1))
        for key in range(4)
        for month in range(1, 13)
    ]
    clustered_df = cluster_by_seasonality(make_df(spark, schemas.BILLING_LOADS, rows))
    first, second, third, fourth = collect_sorted_rows(
        clustered_df, "id_establecimiento", "mes_pico", "grupo"
    )
    assert first[1:] == third[1:] and second[1:] == fourth[1:] and first[2] != second[2]

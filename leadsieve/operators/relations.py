"""Taxpayer relationships inferred from names, shared representatives and phones, and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from leadsieve.operators.graphs import connected_components, compute_hop_distances
from leadsieve.operators.invoices import build_supplier_edges
from leadsieve.operators.joins import among, lookup
from leadsieve.operators.selection import is_company
from leadsieve.operators.similarity import match_names, word_set


def link_statements(balances: DataFrame, register: DataFrame) -> DataFrame:
    """Match each financial statement without a RUC to the company with the most similar name."""
    unlinked_statements = (
        balances.filter(isnull("ruc") & isnotnull("nombre"))
        .select("expediente", "nombre")
        .distinct()
        .withColumn("words", word_set(col("nombre")))
    )
    companies = register.filter(is_company()).select(
        col("numero_ruc").alias("owner"), word_set(col("razon_social")).alias("words")
    )
    return match_names(unlinked_statements, companies).select(
        "expediente",
        "nombre",
        col("owner").alias("numero_ruc"),
        col("similarity").alias("similitud"),
        col("candidates").alias("candidatos"),
    )


def group_related_taxpayers(register: DataFrame, payroll: DataFrame) -> DataFrame:
    """Group registered taxpayers into connected components by shared representative or phone.

    Taxpayers that share a value are linked to the one with the smallest RUC, so a representative
    of a million taxpayers produces a million edges rather than one per pair.
    """

    def extract_attribute(df: DataFrame, taxpayer_col: str, column: str) -> DataFrame:
        is_not_placeholder = col(column).rlike("[1-9]")
        valid = df.filter(is_not_placeholder).select(taxpayer_col, lit(column), column)
        return valid.toDF("source", "kind", "value").distinct()

    taxpayers = register.select(col("numero_ruc").alias("node")).distinct()
    representatives = extract_attribute(
        register, "numero_ruc", "identificacion_representante_legal"
    )
    phones = extract_attribute(payroll, "ruc_empleador", "telefono_sucursal")
    attributes = representatives.union(among(phones, "source", taxpayers, large=True))
    hubs = attributes.groupBy("kind", "value").agg(F.min("source").alias("target"))
    edges = lookup(attributes, hubs, ["kind", "value"], "inner")
    return connected_components(taxpayers, edges).toDF(
        "numero_ruc", "grupo", "miembros"
    )


def trace_suppliers(clean_invoices: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the given taxpayers (``nivel`` 0) and their transitive suppliers by hop distance."""
    return compute_hop_distances(keys, build_supplier_edges(clean_invoices)).toDF(
        "numero_ruc", "nivel"
    )

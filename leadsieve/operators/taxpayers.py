"""Roll establishments up to taxpayers and derive their trade names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from leadsieve import schemas
from leadsieve.functions.aggregates import deterministic_sum, sum_or_zero
from leadsieve.operators.joins import lookup
from leadsieve.operators.ranking import top_per_group
from leadsieve.rules import DEFAULT_RULES, Rules

# A trade name token: two or more uppercase Spanish letters between whitespace or string boundaries.
_NAME_WORD = r"(?U)(?<!\S)[A-ZÁÉÍÓÚÑ]{2,}+(?!\S)"

_INHERITED_COLUMNS = (
    "razon_social",
    "clase_contribuyente",
    "tipo_contribuyente",
    "actividad_economica",
    "cedula_representante_legal",
    "valor_balance_2024",
)


def with_trade_name(
    taxpayers: DataFrame,
    establishments: DataFrame,
    order_cols: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``nombre_comercial``: the most frequent words in a taxpayer's establishment names.

    Ties are broken by first occurrence, with names ordered by ``order_cols``. Word counts are
    aggregated before ranking, so a large chain's names are never shuffled to a single task.
    """
    words = regexp_extract_all("nombre_fantasia_comercial", lit(_NAME_WORD), 0)
    word_counts = (
        establishments.select(
            "numero_ruc", *order_cols, posexplode(words).alias("at", "word")
        )
        .filter(~col("word").isin(*rules.stop_words))
        .groupBy("numero_ruc", "word")
        .agg(
            count("*").alias("uses"),
            F.min(struct(*order_cols, "at")).alias("first_use"),
        )
    )
    top_words = top_per_group(
        word_counts, ["numero_ruc"], [desc("uses"), "first_use"], rules.name_words
    )
    sorted_words = sort_array(collect_list(struct("puesto", "word")))["word"]
    names = top_words.groupBy("numero_ruc").agg(
        array_join(sorted_words, " ").alias("nombre_comercial")
    )
    return taxpayers.join(names, "numero_ruc", "left").fillna({"nombre_comercial": ""})


def roll_up_to_taxpayers(
    processed: DataFrame, activities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the processed base to one row per taxpayer, with trade name and activity group.

    Descriptive attributes come from the establishment with the lowest id. Attributes missing from
    ``processed`` are omitted, so callers can join them to the smaller result instead.
    """
    inherited_cols = [name for name in _INHERITED_COLUMNS if name in processed.columns]
    totals = processed.groupBy("numero_ruc").agg(
        *[min_by(name, "id_establecimiento").alias(name) for name in inherited_cols],
        floor(avg("precision")).cast("tinyint").alias("precision"),
        sum_or_zero("numero_facturas").alias("numero_facturas"),
        deterministic_sum(col("ingreso_estimado")).alias("ingreso_estimado"),
        avg("ticket_promedio").alias("ticket_promedio"),
    )
    with_names = with_trade_name(totals, processed, ["id_establecimiento"], rules)
    enriched = lookup(with_names, activities, "actividad_economica")
    return enriched.select(
        [name for name in schemas.TAXPAYER_BASE.names if name in enriched.columns]
    )

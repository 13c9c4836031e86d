-- uses: contactable_base
SELECT *
FROM (
    SELECT count(DISTINCT numero_ruc) AS "RUCs unicos",
           count(DISTINCT [tipo_actividad]) AS "Tipos de actividad",
           count(valor_balance_2024) AS "RUCs con balance 2024"
    FROM contactable_base
) UNPIVOT (valor FOR metrica IN ("RUCs unicos", "Tipos de actividad", "RUCs con balance 2024"))

-- uses: contactable_base
WITH tiers AS (
    SELECT numero_ruc, first(categoria ORDER BY numero_establecimiento, categoria) AS categoria
    FROM registro_rucs
    WHERE categoria <> ''
    GROUP BY numero_ruc
)
SELECT numero_ruc, tipo_contribuyente, actividad_economica, ingreso_estimado_2025, categoria,
       (tipo_contribuyente = 'SOCIEDAD' OR categoria = 'NEGOCIO POPULAR') IS TRUE AS seleccionado
FROM contactable_base LEFT JOIN tiers USING (numero_ruc)

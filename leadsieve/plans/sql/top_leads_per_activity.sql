-- uses: contactable_base
SELECT tipo_actividad, tipo_contribuyente,
       row_number() OVER (
           PARTITION BY tipo_actividad, tipo_contribuyente
           ORDER BY round(ingreso_estimado_2025, 2) DESC, numero_ruc
       )::INTEGER AS puesto,
       numero_ruc, nombre_comercial, ingreso_estimado_2025
FROM contactable_base
QUALIFY puesto <= 10

-- uses: extract_billing_months, extract_general_info
SELECT *
FROM (
    SELECT numero_ruc, codigo_establecimiento, id_establecimiento, periodo, total_facturas,
           CASE WHEN numero_ruc IS NULL OR codigo_establecimiento IS NULL THEN 'clave_nula'
                WHEN numero_ruc NOT IN (SELECT numero_ruc FROM registro_rucs) THEN 'ruc_desconocido'
                WHEN [numero_ruc, codigo_establecimiento] NOT IN (
                    SELECT [numero_ruc, numero_establecimiento] FROM registro_rucs
                ) THEN 'establecimiento_desconocido'
                WHEN [numero_ruc, codigo_establecimiento] NOT IN (
                    SELECT [numero_ruc, numero_establecimiento] FROM extract_general_info
                ) THEN 'suspendido'
                WHEN id_establecimiento IS NULL THEN 'sin_id'
           END AS motivo
    FROM extract_billing_months
)
WHERE motivo IS NOT NULL

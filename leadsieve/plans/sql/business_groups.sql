WITH RECURSIVE shared AS (
    SELECT numero_ruc, 'persona ' || identificacion_representante_legal AS valor FROM registro_rucs
    UNION
    SELECT ruc_empleador, 'telefono ' || telefono_sucursal FROM afiliados
    WHERE ruc_empleador IN (SELECT numero_ruc FROM registro_rucs)
), links AS (
    SELECT DISTINCT a.numero_ruc AS desde, b.numero_ruc AS hasta
    FROM shared a JOIN shared b USING (valor)
    WHERE regexp_matches(valor, '[1-9]')
), reached(numero_ruc, origen) AS (
    SELECT numero_ruc, numero_ruc FROM registro_rucs
    UNION
    SELECT hasta, origen FROM reached JOIN links ON desde = numero_ruc WHERE origen < hasta
)
SELECT numero_ruc, min(origen) AS grupo, count(*) OVER (PARTITION BY min(origen)) AS miembros
FROM reached
GROUP BY numero_ruc

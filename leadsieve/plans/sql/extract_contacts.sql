-- uses: contact_combinations
SELECT *
FROM contact_combinations
QUALIFY row_number() OVER (
    PARTITION BY numero_ruc
    ORDER BY telefono_representante, email_representante, direccion_completa,
             cedula_representante_legal, telefono
) = 1

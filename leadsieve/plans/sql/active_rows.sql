-- uses: consolidated_base
SELECT *, 0.2::DOUBLE AS tolerancia
FROM consolidated_base
WHERE id_establecimiento IS NOT NULL

-- uses: billing_histories
SELECT * REPLACE (unnest([5, 10, 20, 30, 50]) / 100 AS tolerancia)
FROM billing_histories

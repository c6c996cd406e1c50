-- Sale rows per sale month.
SELECT strftime(date_mutation, '%Y-%m') AS sale_month, CAST(COUNT(*) AS BIGINT) AS row_count
FROM vente GROUP BY 1 ORDER BY 1

SELECT offercode, ldc, product, CASE WHEN e_type = 5 THEN 'variable' WHEN e_type <> 5 THEN 'fixed' END AS pricing
FROM offers LEFT JOIN utilities USING (ldc) LEFT JOIN products USING (rto, product)

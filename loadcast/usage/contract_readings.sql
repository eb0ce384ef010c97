SELECT * FROM usage_profile JOIN contracts USING (row_id) WHERE kwh IS NOT NULL AND mo BETWEEN 1 AND 12

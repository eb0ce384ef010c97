SELECT * REPLACE (0 AS recalc) FROM contracts

SELECT * FROM $dated_contracts WHERE account IS NOT NULL AND effective_end > startdate

SELECT DISTINCT offercode, DATE '2099-12-31' AS dropdate FROM $hedged_load

SELECT * FROM forecast ANTI JOIN $refresh_forecast refreshed USING (offercode, yr, mo)

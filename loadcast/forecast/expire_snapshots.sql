SELECT * FROM forecast_history ANTI JOIN $expired_rows expired USING (snapshot_name)

SELECT * FROM $snapshot_forecast history ANTI JOIN $expired_rows expired USING (snapshot_name)

SELECT load_id, make_timestamp(epoch_us(started_at)) AS started_at FROM load_runs

SELECT run_id, target_table, row_key, reason, field FROM masked_errors

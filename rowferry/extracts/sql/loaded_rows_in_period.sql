SELECT target_table, sum((year(row_date) = 2024)::INT)::BIGINT AS target_rows FROM target_row GROUP BY target_table

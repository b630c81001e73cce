SELECT table_name, n_rows, NULL::VARCHAR AS error FROM ${table_sizes}

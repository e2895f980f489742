-- with: dump_files
SELECT *, if(accepted, n_lines - n_malformed, 0) AS n_loaded FROM dump_files
